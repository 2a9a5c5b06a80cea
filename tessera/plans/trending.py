"""Trending-video jobs: CSV exports with dirty headers, region joins and stacks, daily views.

``trending`` holds typed rows; ``trending_csv`` holds the raw export files as
physical lines (file_name, line_no, line), which is what ``csv_lines``
produces from a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import wrangle as W
from tessera.session import materialize, run_path
from tessera.sources import csv_files
from tessera.sources.tables import load_table

EXPORT_SCHEMA = (
    "video_id string, trending_date string, title string, channel_title string, category_id bigint, "
    "publish_time timestamp_ntz, tags string, views bigint, likes bigint, dislikes bigint, "
    "comment_count bigint, description string"
)


def trending(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "trending")


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "trending_csv")


def trend_day(col: str = "trending_date"):
    """The raw 'yy.dd.mm' text as the date 20yy-mm-dd."""
    c = F.col(col)
    return F.make_date(
        F.lit(2000) + F.substring(c, 1, 2).cast("int"), F.substring(c, 7, 2).cast("int"), F.substring(c, 4, 2).cast("int")
    )


# ---------------------------------------------------------------- CSV exports


def ingest_exports(lines: DataFrame) -> DataFrame:
    """Typed records of every export, columns matched by header name, with the source file."""
    return csv_files.typed_columns(csv_files.parse_csv_lines(lines), EXPORT_SCHEMA)


def csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read every export into one typed table (written, then read back) with file name and record number."""
    path = run_path(spark, "trending_exports")
    ingest_exports(export_lines(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def csv_infer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export column's inferred type (bigint, double or string) and missing count."""
    return csv_files.infer_types(csv_files.parse_csv_lines(export_lines(spark, base_dir), keep_empty_files=True))


def folder_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all exports without a declared schema; per column its type, number of values and range.

    The combined table is written with the inferred types.
    """
    table, types = csv_files.typed_records(export_lines(spark, base_dir), dates=["publish_time"])

    def facts(name: str, kind: str):
        value = F.col(f"`{name}`")
        number = value.cast("double") if kind in ("bigint", "double") else F.lit(None).cast("double")
        time = value if kind == "timestamp" else F.lit(None).cast("timestamp_ntz")
        return F.struct(
            F.lit(name).alias("name"),
            F.lit(kind).alias("type"),
            F.count(value).alias("n_values"),
            (F.count(F.lit(1)) - F.count(value)).alias("n_missing"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.min(time).alias("min_time"),
            F.max(time).alias("max_time"),
        )

    # Aliased by column position, since the aggregates of one pass stand side by side.
    wide = table.agg(*[facts(name, kind).alias(f"c{i}") for i, (name, kind) in enumerate(types.items())])
    return wide.select(F.explode(F.array(*wide.columns)).alias("c")).select("c.*")


def export_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of the exports, edited ones included, that fail their declared types; written and read back."""
    found = [
        csv_files.failing_fields(csv_files.parse_csv_lines(load_table(spark, base_dir, source)), EXPORT_SCHEMA).select(
            F.lit(source).alias("source"), "*"
        )
        for source in ("trending_csv", "trending_csv_edited")
    ]
    return materialize(found[0].union(found[1]), "export_quarantine")


def csv_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports written with a blank-named positional index column, keyed by that index."""
    parsed = csv_files.parse_csv_lines(export_lines(spark, base_dir))
    indexed = parsed.where(F.col("header")[0] == "")
    first = F.try_element_at(F.col("fields"), F.lit(1))
    first = F.when(first.isin(csv_files.DEFAULT_NA_VALUES), F.lit(None)).otherwise(first)
    return indexed.select(
        "file_name",
        first.try_cast("bigint").alias("row_index"),
        csv_files.field("video_id").alias("video_id"),
        csv_files.field("views").try_cast("bigint").alias("views"),
    )


# ---------------------------------------------------------------- typed rows


def daily_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and trending day: rows, distinct videos, total and largest views."""
    return daily_views_frame(trending(spark, base_dir))


def daily_views_frame(df: DataFrame) -> DataFrame:
    return df.groupBy("region", trend_day().alias("trend_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("video_id").alias("n_videos"),
        F.sum("views").alias("total_views"),
        F.max("views").alias("max_views"),
    )


DAILY_VIEWS_SQL = """
SELECT region, make_date(2000 + CAST(substr(trending_date, 1, 2) AS INT), CAST(substr(trending_date, 7, 2) AS INT),
                         CAST(substr(trending_date, 4, 2) AS INT)) AS trend_day,
       count(*) AS n_rows, count(DISTINCT video_id) AS n_videos, CAST(sum(views) AS BIGINT) AS total_views,
       max(views) AS max_views
FROM trending GROUP BY ALL
"""


JOIN_KEYS = ["title", "trending_date"]


def region_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canadian rows left-joined to British rows on (title, trending_date), suffixes on clashing columns."""
    df = trending(spark, base_dir)
    left = df.where(F.col("region") == "CA").drop("region")
    right = df.where(F.col("region") == "GB").drop("region")
    joined = W.join_with_suffixes(left, right, JOIN_KEYS, ("_CAN", "_UK"), how="left")
    others = [c for c in df.columns if c not in JOIN_KEYS and c != "region"]
    return joined.select(*JOIN_KEYS, *[f"{c}_CAN" for c in others], *[f"{c}_UK" for c in others])


def _join_sql() -> str:
    others = [
        "video_id", "channel_title", "category_id", "publish_time", "tags", "views", "likes", "dislikes",
        "comment_count", "comments_disabled", "ratings_disabled", "video_error_or_removed", "description", "captured_at",
    ]
    sel = ", ".join([f"l.{c} AS {c}_CAN" for c in others] + [f"r.{c} AS {c}_UK" for c in others])
    return f"""
SELECT l.title, l.trending_date, {sel}
FROM (SELECT * FROM trending WHERE region = 'CA') l
LEFT JOIN (SELECT * FROM trending WHERE region = 'GB') r
  ON l.title IS NOT DISTINCT FROM r.title AND l.trending_date IS NOT DISTINCT FROM r.trending_date
"""


REGION_JOIN_SQL = _join_sql()


def region_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canadian and British rows stacked by column name, duplicates kept, tagged with their source."""
    df = trending(spark, base_dir).select("video_id", "trending_date", "title", "views", "region", "captured_at")
    parts = [df.where(F.col("region") == r) for r in ("CA", "GB")]
    stacked = W.concat_rows(parts, source_col="source", sources=["CA", "GB"])
    return stacked.select("source", "video_id", "trending_date", "title", "views", "region", "captured_at")


REGION_STACK_SQL = """
SELECT region AS source, video_id, trending_date, title, views, region, captured_at FROM trending WHERE region IN ('CA', 'GB')
"""


def video_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each video trended per region: distinct days, first and last day, peak views."""
    df = trending(spark, base_dir).withColumn("trend_day", trend_day())
    return df.groupBy("video_id", "region").agg(
        F.count_distinct("trend_day").alias("n_days"),
        F.min("trend_day").alias("first_day"),
        F.max("trend_day").alias("last_day"),
        F.max("views").alias("peak_views"),
    )


VIDEO_DAYS_SQL = """
WITH t AS (SELECT *, make_date(2000 + CAST(substr(trending_date, 1, 2) AS INT), CAST(substr(trending_date, 7, 2) AS INT),
                               CAST(substr(trending_date, 4, 2) AS INT)) AS d FROM trending)
SELECT video_id, region, count(DISTINCT d) AS n_days, min(d) AS first_day, max(d) AS last_day, max(views) AS peak_views
FROM t GROUP BY ALL
"""


def region_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pair of regions, how many (title, trending day) keys they share, and the share of all their keys."""
    keys = trending(spark, base_dir).select("region", *JOIN_KEYS).distinct()
    sizes = keys.groupBy("region").count()
    # The regions of a key are few, so its pairs are, too.
    regions = keys.groupBy(*JOIN_KEYS).agg(F.collect_set("region").alias("found")).where(F.size("found") > 1)
    pairs = regions.select(F.explode("found").alias("region_a"), "found").select("region_a", F.explode("found").alias("region_b"))
    shared = pairs.where("region_a < region_b").groupBy("region_a", "region_b").agg(F.count(F.lit(1)).alias("n_shared"))
    every = sizes.toDF("region_a", "n_a").join(sizes.toDF("region_b", "n_b"), F.col("region_a") < F.col("region_b"))
    n_shared = F.coalesce("n_shared", F.lit(0))
    return every.join(shared, ["region_a", "region_b"], "left").select(
        "region_a", "region_b", "n_a", "n_b", n_shared.alias("n_shared"), (n_shared / (F.col("n_a") + F.col("n_b") - n_shared)).alias("share")
    )


REGION_OVERLAP_SQL = """
WITH k AS (SELECT DISTINCT region, title, trending_date FROM trending),
s AS (SELECT region, count(*) AS n FROM k GROUP BY region),
p AS (SELECT a.region AS region_a, b.region AS region_b, count(*) AS n_shared
      FROM k a JOIN k b ON a.title = b.title AND a.trending_date = b.trending_date AND a.region < b.region GROUP BY ALL)
SELECT a.region AS region_a, b.region AS region_b, a.n AS n_a, b.n AS n_b, coalesce(n_shared, 0) AS n_shared,
       coalesce(n_shared, 0) / (a.n + b.n - coalesce(n_shared, 0)) AS share
FROM s a JOIN s b ON a.region < b.region LEFT JOIN p ON p.region_a = a.region AND p.region_b = b.region
"""


def view_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views that each video won since its previous trending day in the same region.

    The stored counters are cumulative and rows may repeat, so a day's views are
    its largest.  A video has one row a day, so its days fit one window.
    """
    daily = trending(spark, base_dir).groupBy("region", "video_id", trend_day().alias("trend_day")).agg(F.max("views").alias("views"))
    days = Window.partitionBy("region", "video_id").orderBy("trend_day")
    return daily.withColumns(
        {"days": F.date_diff("trend_day", F.lag("trend_day").over(days)), "gain": F.col("views") - F.lag("views").over(days)}
    )


VIEW_GAINS_SQL = """
WITH d AS (
    SELECT region, video_id, strptime('20' || trending_date, '%Y.%d.%m')::DATE AS trend_day, max(views) AS views
    FROM trending GROUP BY ALL
)
SELECT *, CAST(trend_day - lag(trend_day) OVER w AS INT) AS days, views - lag(views) OVER w AS gain
FROM d WINDOW w AS (PARTITION BY region, video_id ORDER BY trend_day)
"""

# Size of the stored quantile sketches: about 0.4% of rank at worst, some kilobytes each.
SKETCH_SIZE = 800


def write_view_summaries(rows: DataFrame) -> DataFrame:
    """One written row per region and trending day: ``n`` and a mergeable quantile sketch of the views."""
    daily = rows.groupBy("region", trend_day().alias("trend_day"))
    return materialize(daily.agg(F.count("views").alias("n"), F.kll_sketch_agg_bigint("views", SKETCH_SIZE).alias("views")), "daily_view_sketches")


def view_quartiles(summaries: DataFrame, by: list) -> DataFrame:
    """Row count and quartiles of views over the days of each group, from their summaries alone."""
    merged = summaries.groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("views", SKETCH_SIZE).alias("views"))
    quartiles = {f"q{int(100 * share)}": F.kll_sketch_get_quantile_bigint("views", F.lit(share)).cast("double") for share in (0.25, 0.5, 0.75)}
    return merged.withColumns(quartiles).drop("views")


def monthly_view_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of trending views per region and month, drawn from stored daily summaries."""
    month = F.trunc("trend_day", "month").alias("month")
    return view_quartiles(write_view_summaries(trending(spark, base_dir)), ["region", month])
