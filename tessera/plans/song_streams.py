"""Daily song-stream jobs over a wide table (one column per song): line series, heat cells, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.charts import min_max_intensity, wide_to_long
from tessera.sources.tables import load_table

SONGS = ["paper_lanterns", "neon_tide", "quiet_engine", "glass_harbor", "slow_comet"]


def daily_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "daily_streams")


def line_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (date, song): mean streams over the markets with a value, and how many markets."""
    long = wide_to_long(daily_streams(spark, base_dir), ["stream_date", "market"], SONGS, "song")
    return long.groupBy("stream_date", "song").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_markets"))


def _long_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT stream_date, market, '{s}' AS song, {s} AS v FROM daily_streams WHERE {s} IS NOT NULL" for s in SONGS
    )


LINE_SERIES_SQL = f"SELECT stream_date, song, avg(v) AS value, count(*) AS n_markets FROM ({_long_sql()}) GROUP BY ALL"


def monthly_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (month, song): mean daily streams, with min-max scaled intensity."""
    long = wide_to_long(daily_streams(spark, base_dir), ["stream_date"], SONGS, "song")
    cells = long.groupBy(F.trunc("stream_date", "month").alias("month"), "song").agg(F.avg("value").alias("value"))
    return min_max_intensity(cells, "value")


MONTHLY_HEATMAP_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', stream_date) AS DATE) AS month, song, avg(v) AS value FROM ({_long_sql()}) GROUP BY ALL),
m AS (SELECT min(value) AS lo, max(value) AS hi FROM c)
SELECT month, song, value, CASE WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity FROM c CROSS JOIN m
"""


def market_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (market, song): total streams, the day of the peak (earliest on ties) and days with a value."""
    long = wide_to_long(daily_streams(spark, base_dir), ["market", "stream_date"], SONGS, "song")
    peak = F.max_by(F.col("stream_date"), F.struct(F.col("value"), -F.unix_date(F.col("stream_date"))))
    return long.groupBy("market", "song").agg(
        F.sum("value").alias("total"), peak.alias("peak_date"), F.count(F.lit(1)).alias("n_days")
    )


MARKET_TOTALS_SQL = f"""
SELECT market, song, sum(v) AS total, arg_max(stream_date, (v, -epoch(stream_date))) AS peak_date, count(*) AS n_days
FROM ({_long_sql()}) GROUP BY ALL
"""
