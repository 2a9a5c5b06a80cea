"""Wine-review wrangling jobs: selection, filters, cleaning, summaries, grouping and sorting.

Every job reads the ``reviews`` table of a data folder; ``review_id`` is the
row label.  Text comparisons are exact (case, blanks and code points).
"""

from __future__ import annotations

import unicodedata
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import ratio
from tessera.operators import summarize as S
from tessera.operators import wrangle as W
from tessera.operators.custom import apply_groups, map_rows, map_values, table_function
from tessera.operators.ordering import head, ordered_index, slice_by_position
from tessera.operators.windows import center
from tessera.session import materialize, run_path
from tessera.sources import csv_files
from tessera.sources.tables import load_table

KEY = "review_id"
SCHEMA = (
    "review_id bigint, country string, description string, designation string, points bigint, price double, "
    "province string, region_1 string, region_2 string, title string, variety string, winery string"
)


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "reviews")


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """review_id, country, points and price, unchanged."""
    return W.select_columns(reviews(spark, base_dir), [KEY, "country", "points", "price"])


SELECT_COLUMNS_SQL = "SELECT review_id, country, points, price FROM reviews"


def select_by_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The columns at schema positions 0 and 1."""
    return W.select_by_ordinal(reviews(spark, base_dir), [0, 1])


SELECT_BY_ORDINAL_SQL = "SELECT review_id, country FROM reviews"


def drop_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column except the long description text."""
    return W.drop_columns(reviews(spark, base_dir), ["description"])


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (description) FROM reviews"


def lookup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country, winery and points of review 0."""
    return W.lookup(reviews(spark, base_dir), KEY, 0, ["country", "winery", "points"])


LOOKUP_SQL = "SELECT review_id, country, winery, points FROM reviews WHERE review_id = 0"


def slice_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews with 0 <= review_id <= 2 (both ends included)."""
    return W.slice_by_label(reviews(spark, base_dir), KEY, 0, 2).select(KEY, "country")


SLICE_BY_LABEL_SQL = "SELECT review_id, country FROM reviews WHERE review_id BETWEEN 0 AND 2"


def filter_italy_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews from Italy or with at least 90 points, flagging those meeting both."""
    italy = F.col("country") == "Italy"
    high = F.col("points") >= 90
    kept = W.filter_rows(reviews(spark, base_dir), any_of=[italy, high])
    both = F.coalesce(italy & high, F.lit(False))
    return kept.select(KEY, "country", "points", both.alias("both"))


FILTER_ITALY_POINTS_SQL = """
SELECT review_id, country, points, coalesce(country = 'Italy' AND points >= 90, false) AS both
FROM reviews WHERE coalesce(country = 'Italy', false) OR points >= 90
"""


def filter_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews whose country is exactly 'Italy' or 'France'."""
    return W.filter_in(reviews(spark, base_dir), "country", ["Italy", "France"]).select(KEY, "country")


FILTER_COUNTRIES_SQL = "SELECT review_id, country FROM reviews WHERE country IN ('Italy', 'France')"


def filter_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews lacking a price or a country, with flags saying which."""
    df = reviews(spark, base_dir)
    missing = W.filter_rows(df, any_of=[F.col("price").isNull(), F.col("country").isNull()])
    return missing.select(KEY, F.col("price").isNull().alias("price_missing"), F.col("country").isNull().alias("country_missing"))


FILTER_MISSING_SQL = """
SELECT review_id, price IS NULL AS price_missing, country IS NULL AS country_missing
FROM reviews WHERE price IS NULL OR country IS NULL
"""


def key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether title identifies the reviews."""
    return W.key_check(reviews(spark, base_dir), "title")


KEY_CHECK_SQL = """
SELECT 'title' AS key, count(*) AS n_rows,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_keys,
       count(*) = count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS "unique"
FROM reviews
"""


def impute_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing prices filled with the global median, and alternatively with the variety's median."""
    df = reviews(spark, base_dir).select(KEY, "variety", "price")
    glob = W.impute_median(df, "price", name="price_global")
    both = W.impute_median(glob, "price", by=["variety"], name="price_by_variety")
    return both.select(KEY, "price_global", "price_by_variety")


IMPUTE_PRICE_SQL = """
WITH g AS (SELECT median(price) AS m FROM reviews),
v AS (SELECT variety, median(price) AS m FROM reviews GROUP BY variety)
SELECT r.review_id, coalesce(r.price, g.m) AS price_global, coalesce(r.price, v.m, g.m) AS price_by_variety
FROM reviews r CROSS JOIN g LEFT JOIN v ON r.variety IS NOT DISTINCT FROM v.variety
"""


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape and column types of the reviews table."""
    return S.table_profile(reviews(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of points and price."""
    return S.describe_numeric(reviews(spark, base_dir), ["points", "price"], exact=True)


def describe_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``describe_numeric`` with sketch quartiles (rank error well under 1%) for very large inputs."""
    return S.describe_numeric(reviews(spark, base_dir), ["points", "price"], exact=False, accuracy=1000)


DESCRIBE_NUMERIC_SQL = """
SELECT col AS "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT 'points' AS col, CAST(points AS DOUBLE) AS x FROM reviews
      UNION ALL SELECT 'price', price FROM reviews) WHERE x IS NOT NULL GROUP BY col
"""


def column_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean points and mean price, skipping missing values."""
    return S.column_means(reviews(spark, base_dir), ["points", "price"], ["mean_points", "mean_price"])


COLUMN_MEAN_SQL = "SELECT avg(points) AS mean_points, avg(price) AS mean_price FROM reviews"


def distinct_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct countries (missing included) in order of first appearance."""
    return S.distinct_in_first_seen_order(reviews(spark, base_dir), "country", KEY, "first_review_id")


DISTINCT_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY first_review_id) - 1 AS pos, country, first_review_id
FROM (SELECT country, min(review_id) AS first_review_id FROM reviews GROUP BY country)
"""


def country_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review frequency per country, most frequent first."""
    return S.value_counts(reviews(spark, base_dir), "country", "n").select("pos", "country", "n")


COUNTRY_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, country COLLATE "C") - 1 AS pos, country, n
FROM (SELECT country, count(*) AS n FROM reviews WHERE country IS NOT NULL GROUP BY country)
"""


def keyword_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews whose description contains 'tropical' (case-sensitive)."""
    return S.count_containing(reviews(spark, base_dir), "description", "tropical", "n_tropical")


KEYWORD_COUNT_SQL = "SELECT count(*) AS n_tropical FROM reviews WHERE contains(description, 'tropical')"


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in each review column."""
    return S.count_missing(reviews(spark, base_dir))


def best_bargain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The review with the most points per unit of price (smallest review_id on ties)."""
    df = reviews(spark, base_dir).select(KEY, "winery", "points", "price")
    best = S.argmax_row(df, ratio("points", "price"), [KEY])
    return best.select(KEY, "winery", "points", "price", F.col("__score").alias("ratio"))


BEST_BARGAIN_SQL = """
SELECT review_id, winery, points, price, points / price AS ratio FROM reviews
WHERE price IS NOT NULL AND price <> 0 ORDER BY points / price DESC, review_id LIMIT 1
"""


def min_price_per_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.group_extreme(reviews(spark, base_dir), ["points"], "price", "min", "min_price")


MIN_PRICE_PER_POINTS_SQL = "SELECT points, min(price) AS min_price FROM reviews GROUP BY points"


def max_points_per_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.group_extreme(reviews(spark, base_dir), ["price"], "points", "max", "max_points")


MAX_POINTS_PER_PRICE_SQL = "SELECT price, max(points) AS max_points FROM reviews WHERE price IS NOT NULL GROUP BY price"


def first_price_per_winery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price of each winery's first review, even when it is missing."""
    out = S.group_first(reviews(spark, base_dir), ["winery"], "price", [KEY], "first_price")
    return out.select("winery", F.col(KEY).alias("first_review_id"), "first_price")


FIRST_PRICE_PER_WINERY_SQL = """
SELECT winery, min(review_id) AS first_review_id, arg_min_null(price, review_id) AS first_price
FROM reviews GROUP BY winery
"""


def best_per_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest-scoring review per (country, province), smallest review_id on ties."""
    return S.group_argmax(
        reviews(spark, base_dir), ["country", "province"], "points", [KEY], [KEY, "points", "price", "title", "winery"]
    )


BEST_PER_PROVINCE_SQL = """
SELECT country, province, review_id, points, price, title, winery FROM (
  SELECT *, row_number() OVER (PARTITION BY country, province ORDER BY points DESC, review_id) AS rn
  FROM reviews WHERE country IS NOT NULL AND province IS NOT NULL) WHERE rn = 1
"""


def price_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.group_summary(
        reviews(spark, base_dir),
        ["country"],
        [F.count(F.lit(1)).alias("n"), F.min("price").alias("min_price"), F.max("price").alias("max_price")],
    )


PRICE_BY_COUNTRY_SQL = """
SELECT country, count(*) AS n, min(price) AS min_price, max(price) AS max_price
FROM reviews WHERE country IS NOT NULL GROUP BY country
"""


def price_extremes_by_variety(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.group_summary(
        reviews(spark, base_dir), ["variety"], [F.min("price").alias("min_price"), F.max("price").alias("max_price")]
    )


PRICE_EXTREMES_BY_VARIETY_SQL = """
SELECT variety, min(price) AS min_price, max(price) AS max_price FROM reviews WHERE variety IS NOT NULL GROUP BY variety
"""


def reviews_per_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews per (country, province), positioned by country, count and province."""
    sizes = S.group_size(reviews(spark, base_dir), ["country", "province"], "n_reviews")
    return _position_by_country(sizes)


def _position_by_country(sizes: DataFrame) -> DataFrame:
    ranked = ordered_index(sizes, ["country", "n_reviews", "province"], name="pos")
    return ranked.select("pos", "country", "province", "n_reviews")


REVIEWS_PER_PROVINCE_SQL = """
SELECT row_number() OVER (ORDER BY country COLLATE "C", n_reviews, province COLLATE "C") - 1 AS pos,
       country, province, n_reviews
FROM (SELECT country, province, count(*) AS n_reviews FROM reviews
      WHERE country IS NOT NULL AND province IS NOT NULL GROUP BY ALL)
"""


def review_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five reviews with the smallest review_id, with positions."""
    df = reviews(spark, base_dir)
    return head(df, [KEY], 5).select("pos", *df.columns)


REVIEW_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY review_id) - 1 AS pos, * FROM reviews ORDER BY review_id LIMIT 5
"""


def slice_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions 0..2 ('head') and the last three positions ('tail') under review_id order."""
    df = reviews(spark, base_dir).select(KEY, "country")
    first = slice_by_position(df, [KEY], 0, 3).withColumn("part", F.lit("head"))
    last = slice_by_position(df, [KEY], -3, None).withColumn("part", F.lit("tail"))
    return first.unionByName(last).select("part", "pos", KEY, "country")


SLICE_BY_POSITION_SQL = """
WITH r AS (SELECT review_id, country, row_number() OVER (ORDER BY review_id) - 1 AS pos, count(*) OVER () AS n FROM reviews)
SELECT 'head' AS part, pos, review_id, country FROM r WHERE pos < 3
UNION ALL SELECT 'tail', pos, review_id, country FROM r WHERE pos >= n - 3
"""


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points descending, price ascending with missing last, review_id; with positions."""
    df = reviews(spark, base_dir).select(KEY, "points", "price")
    return ordered_index(df, [("points", "desc"), "price", KEY], name="pos").select("pos", KEY, "points", "price")


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY points DESC, price ASC NULLS LAST, review_id) - 1 AS pos, review_id, points, price
FROM reviews
"""


def center_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points minus the mean points of all reviews."""
    out = center(reviews(spark, base_dir).select(KEY, "points"), ["points"], suffix="_centered")
    return out.select(KEY, "points_centered")


CENTER_POINTS_SQL = "SELECT review_id, points - avg(points) OVER () AS points_centered FROM reviews"


def tropical_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of reviews per country whose description contains 'tropical'."""
    return S.share_containing(reviews(spark, base_dir), ["country"], "description", "tropical", "n_tropical")


TROPICAL_BY_COUNTRY_SQL = """
SELECT country, count(*) AS n, count(*) FILTER (WHERE contains(description, 'tropical')) AS n_tropical,
       count(*) FILTER (WHERE contains(description, 'tropical')) / count(*) AS share
FROM reviews WHERE country IS NOT NULL GROUP BY country
"""


def cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points as a float score, missing or 'Unknown' countries as the text 'NA'; written and read back."""
    df = reviews(spark, base_dir)
    cleaned = W.fill_missing(df, {"country": "Unknown"})
    cleaned = W.replace_values(cleaned, "country", {"Unknown": "NA"})
    cleaned = W.cast_columns(cleaned, {"points": "double"})
    cleaned = W.rename_columns(cleaned, {"points": "score"})
    path = run_path(spark, "reviews_clean")
    cleaned.write.parquet(path)
    return spark.read.parquet(path)


CLEANUP_SQL = """
SELECT review_id, CASE WHEN coalesce(country, 'Unknown') = 'Unknown' THEN 'NA' ELSE country END AS country,
       description, designation, CAST(points AS DOUBLE) AS score, price, province, region_1, region_2,
       title, variety, winery
FROM reviews
"""


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the reviews as a headed CSV folder keyed by review_id, and read it back with the schema."""
    df = reviews(spark, base_dir)
    path = run_path(spark, "reviews_csv")
    csv_files.write_csv(df.select(KEY, *[c for c in df.columns if c != KEY]), path)
    return csv_files.read_csv(spark, path, schema=SCHEMA, multiline=True)


CSV_ROUNDTRIP_SQL = "SELECT * FROM reviews"


def _has_tropical(text: str) -> bool:
    return "tropical" in text


def tropical_flag_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's function applied to each description: does it contain 'tropical'."""
    df = reviews(spark, base_dir).select(KEY, "description")
    return map_values(df, "description", _has_tropical, "boolean", "tropical").select(KEY, "tropical")


TROPICAL_FLAG_UDF_SQL = "SELECT review_id, contains(description, 'tropical') AS tropical FROM reviews"


def remean_rows_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's row function replacing points by points minus the table mean (computed once)."""
    df = reviews(spark, base_dir).select(KEY, "winery", "points")
    mean = df.agg(F.avg("points")).collect()[0][0]

    def remean(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(points=batch["points"].astype("float64") - mean)

    return map_rows(df, remean, "review_id bigint, winery string, points double")


REMEAN_ROWS_UDF_SQL = "SELECT review_id, winery, points - avg(points) OVER () AS points FROM reviews"


def _first_price(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"winery": pdf["winery"].iloc[:1], "first_price": pdf["price"].iloc[:1]})


def _first_of_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.iloc[:1]


def first_price_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's group function: per winery, the price of the group's first row by review_id."""
    df = reviews(spark, base_dir).select("winery", KEY, "price")
    return apply_groups(
        df, ["winery"], [KEY], _first_price, "winery string, first_price double", combine=_first_of_chunks
    )


FIRST_PRICE_UDF_SQL = "SELECT winery, arg_min_null(price, review_id) AS first_price FROM reviews GROUP BY winery"


class ScoreRecords:
    """Rows of one winery that score higher than all before them."""

    def __init__(self):
        self.count, self.best = 0, None

    def eval(self, row):
        if self.best is None or row["points"] > self.best:
            gain = None if self.best is None else row["points"] - self.best
            self.count, self.best = self.count + 1, row["points"]
            yield row["winery"], row["review_id"], self.count, row["points"], gain


def score_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """A caller's table function: each winery's reviews that set a new record, and by how many points."""
    df = reviews(spark, base_dir).select("winery", KEY, "points")
    return table_function(df, ScoreRecords, "winery string, review_id bigint, record_no int, points bigint, gain bigint", ["winery"], [KEY])


SCORE_RECORDS_SQL = """
WITH b AS (
    SELECT winery, review_id, points,
           max(points) OVER (PARTITION BY winery ORDER BY review_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM reviews
)
SELECT winery, review_id, CAST(row_number() OVER (PARTITION BY winery ORDER BY review_id) AS INT) AS record_no,
       points, points - best AS gain
FROM b WHERE best IS NULL OR points > best
"""


def drop_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each different review, with the number of its copies.

    Reviews are copies if all their columns but the id are equal.  The one with
    the smallest id stays; it is written with all its columns.
    """
    df = reviews(spark, base_dir)
    content = [c for c in df.columns if c != KEY]
    kept = materialize(df.groupBy(*content).agg(F.min(KEY).alias(KEY), F.count(F.lit(1)).alias("n_copies")), "different_reviews")
    return kept.select(KEY, "n_copies", "title", "points", "price")


DROP_REPEATS_SQL = """
SELECT min(review_id) AS review_id, count(*) AS n_copies, title, points, price
FROM reviews
GROUP BY country, province, description, designation, region_1, region_2, points, price, title, variety, winery
"""


def word_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word of the descriptions with the number, mean points and mean price of the reviews that use it.

    Words are runs of letters and their accents in lower case; accents count the
    same whether they are stored with their letter or behind it.
    """

    df = map_values(reviews(spark, base_dir), "description", partial(unicodedata.normalize, "NFC"), "string", "composed")
    words = F.regexp_extract_all(F.lower("composed"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    used = df.select("points", "price", F.explode(F.array_distinct(words)).alias("word"))
    return used.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("points").alias("mean_points"), F.avg("price").alias("mean_price")
    )


WORD_SCORES_SQL = r"""
WITH w AS (
    SELECT points, price, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(description)), '[\p{L}\p{M}]+'))) AS word
    FROM reviews
)
SELECT word, count(*) AS n_reviews, avg(points) AS mean_points, avg(price) AS mean_price FROM w GROUP BY word
"""
