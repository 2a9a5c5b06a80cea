"""Insurance-policy jobs: chart tables, confidence intervals, tests and text clean-up.

Every job reads the ``policies`` table.  Smoker values are taken as stored
(so 'yes', 'Yes' and ' yes' are different hues) unless a job cleans them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import unicode_trim
from tessera.operators import bootstrap, charts
from tessera.operators import inference as I
from tessera.operators.custom import map_columns
from tessera.sources.literal import table_from_columns
from tessera.sources.tables import load_table

KEY = "policy_id"


def policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "policies")


def regression_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of charges on bmi with a 95% band on a 100-point grid."""
    return charts.regression_band(policies(spark, base_dir), "bmi", "charges", grid=100, min_rows=3)


def regression_lines_by_smoker(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line and band per smoker value (groups below three rows omitted)."""
    df = policies(spark, base_dir).where(F.col("smoker").isNotNull())
    return charts.regression_band(df, "bmi", "charges", by=["smoker"], grid=100, min_rows=3)


def scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """bmi-charges points per smoker hue (missing is a hue), at most 5,000 per hue."""
    df = policies(spark, base_dir).where(F.col("bmi").isNotNull())
    return charts.scatter_points(df, KEY, ["bmi", "charges"], hue="smoker", max_points=5000).select(
        KEY, "smoker", "bmi", "charges"
    )


SCATTER_SQL = """
SELECT policy_id, smoker, bmi, charges FROM (
  SELECT *, row_number() OVER (PARTITION BY smoker ORDER BY
           (CAST(policy_id AS UHUGEINT) * CAST('11400714819323198485' AS UHUGEINT)) % CAST('18446744073709551616' AS UHUGEINT)) AS rn
  FROM policies WHERE bmi IS NOT NULL) WHERE rn <= 5000
"""


def charge_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies per smoker value in each of 50 charge bands (a swarm chart's width)."""
    return charts.category_spread(policies(spark, base_dir), "smoker", "charges", 50)


CHARGE_SPREAD_SQL = """
WITH k AS (SELECT smoker, charges FROM policies WHERE smoker IS NOT NULL AND charges IS NOT NULL),
m AS (SELECT min(charges) AS lo, max(charges) AS hi FROM k),
b AS (SELECT smoker, CAST(CASE WHEN hi = lo THEN 1 ELSE least(greatest(floor((charges - lo) * 50 / (hi - lo)) + 1, 1), 50) END AS INT) AS band, lo, hi
      FROM k CROSS JOIN m)
SELECT smoker, band, lo + (band - 1) * (hi - lo) / 50 AS lo, lo + band * (hi - lo) / 50 AS hi, count(*) AS n
FROM b GROUP BY smoker, band, b.lo, b.hi
"""


def bar_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean charges per region with a Student t 95% interval."""
    return charts.bar_means(policies(spark, base_dir), "region", "charges", 0.975)


def charges_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freedman-Diaconis histogram of charges."""
    return charts.auto_histogram(policies(spark, base_dir), "charges", (), 50)


def charges_histogram_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Freedman-Diaconis histogram of charges per region."""
    return charts.auto_histogram(policies(spark, base_dir), "charges", ["region"], 50)


def _hist_sql(by: str) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    join = f"JOIN s ON v.{by} = s.{by}" if by else "CROSS JOIN s"
    join_g = f"LEFT JOIN c ON g.{by} = c.{by} AND g.bin = c.bin" if by else "LEFT JOIN c ON g.bin = c.bin"
    return f"""
WITH v AS (SELECT {sel} charges AS x FROM policies WHERE charges IS NOT NULL),
s0 AS (SELECT {sel} count(*) AS n, min(x) AS mn, max(x) AS mx, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v {grp}),
s AS (SELECT {sel} n, CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi,
        CAST(greatest(1, CASE WHEN iqr > 0 THEN least(50, ceil((mx - mn) / (2 * iqr * pow(n, -1.0/3))))
                              ELSE least(50, floor(sqrt(n))) END) AS INT) AS bins FROM s0),
c AS (SELECT {"v." + by + ", " if by else ""}CAST(least(greatest(floor((x - lo) * bins / (hi - lo)) + 1, 1), bins) AS INT) AS bin, count(*) AS cnt
      FROM v {join} GROUP BY ALL),
g AS (SELECT {sel} n, lo, hi, bins, CAST(b AS INT) AS bin FROM s, range(1, 51) t(b) WHERE b <= bins)
SELECT {"g." + by + ", " if by else ""}g.bin, lo + (g.bin - 1) * (hi - lo) / bins AS lo, lo + g.bin * (hi - lo) / bins AS hi,
       coalesce(cnt, 0) AS count, coalesce(cnt, 0) / (n * (hi - lo) / bins) AS density
FROM g {join_g}
"""


CHARGES_HISTOGRAM_SQL = _hist_sql("")
CHARGES_HISTOGRAM_BY_REGION_SQL = _hist_sql("region")


def bmi_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of bmi on a 100-point grid."""
    return charts.density(policies(spark, base_dir), "bmi", (), 100)


def _kde_sql(value: str, by: str, where: str = "", min_rows: int = 1) -> str:
    sel = f"{by}, " if by else ""
    grp = f"GROUP BY {by}" if by else ""
    on = f"ON v.{by} = g.{by}" if by else "ON true"
    return f"""
WITH v AS (SELECT {sel} {value} AS x FROM policies WHERE {value} IS NOT NULL {where}),
s AS (SELECT {sel} count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM v {grp}
      HAVING count(*) >= {min_rows}),
g AS (SELECT {sel} n, h, CAST(k AS INT) AS k, (mn - 3 * h) + k * ((mx + 3 * h) - (mn - 3 * h)) / 99 AS gx FROM s, range(0, 100) t(k))
SELECT {"g." + by + ", " if by else ""}g.k, g.gx AS x, sum(exp(-0.5 * ((g.gx - v.x) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.h AS bandwidth
FROM g JOIN v {on} GROUP BY {"g." + by + ", " if by else ""}g.k, g.gx, g.n, g.h
"""


BMI_DENSITY_SQL = _kde_sql("bmi", "")


def charges_density_by_smoker(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Gaussian kernel density of charges per smoker value with at least two rows."""
    df = policies(spark, base_dir).where(F.col("smoker").isNotNull())
    return charts.density(df, "charges", ["smoker"], 100, min_rows=2)


CHARGES_DENSITY_BY_SMOKER_SQL = _kde_sql("charges", "smoker", "AND smoker IS NOT NULL", 2)


def joint_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """2-D density of bmi and charges on a 50 x 50 grid, with both marginals."""
    df = policies(spark, base_dir).where(F.col("bmi").isNotNull())
    return charts.joint_density(df, "bmi", "charges", 50)


def mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, bounds for mean charges with normal and t quantiles at 0.95, 0.975 and 0.99."""
    return I.mean_intervals(policies(spark, base_dir), "charges", ["region"], [0.95, 0.975, 0.99])


def mean_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, z and t statistics of mean charges against 13,000 with lower-tail probabilities."""
    return I.mean_test(policies(spark, base_dir), "charges", ["region"], 13000.0)


def normalize_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trim Unicode white space and lower-case sex, smoker and region."""
    df = policies(spark, base_dir).select(KEY, "sex", "smoker", "region", "charges")
    return map_columns(df, ["sex", "smoker", "region"], lambda c: F.lower(unicode_trim(c)))


def charges_by_smoker_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal probability plot of charges per smoker value, with each group's fitted line and correlation."""
    df = policies(spark, base_dir).select(KEY, "smoker", "charges").where("smoker is not null")
    points, line = I.normal_qq(df, "charges", KEY, ["smoker"])
    some = F.col("n") >= 2
    fitted = line.select(
        "smoker",
        F.when(some, F.col("slope")).alias("qq_slope"),
        F.when(some, F.col("intercept")).alias("qq_intercept"),
        F.when(some, F.col("r")).alias("qq_r"),
    )
    return points.join(fitted, "smoker").select(
        KEY, "smoker", "rank", "quantile", "charges", "qq_slope", "qq_intercept", "qq_r"
    )


def charges_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares model of charges on age, bmi, children and smoking, with its full summary."""
    smoker = F.lower(unicode_trim("smoker"))
    smokes = F.when(smoker == "yes", 1).when(smoker == "no", 0)
    return I.least_squares(
        policies(spark, base_dir).withColumn("smoker_yes", smokes), "charges", ["age", "bmi", "children", "smoker_yes"]
    )


def bootstrap_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bootstrap 95% intervals of mean charges per region, and of the line of charges on bmi at 100 places."""
    df = policies(spark, base_dir).select(KEY, "region", "bmi", "charges")
    bars = bootstrap.mean_intervals(df, KEY, "charges", ["region"]).select(
        F.lit("bar").alias("chart"), "region", F.lit(0).alias("k"), F.lit(None).cast("double").alias("x"), "estimate", "lower", "upper"
    )
    line = bootstrap.line_intervals(df, KEY, "bmi", "charges")
    return bars.union(line.select(F.lit("line"), F.lit("all"), "k", "x", "estimate", "lower", "upper"))


def labelled_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age and children of every policy, labelled by policy_id."""
    return table_from_columns(policies(spark, base_dir), {"age": "age", "children": "children"}, labels=KEY)


LABELLED_TABLE_SQL = "SELECT CAST(policy_id AS VARCHAR) AS label, age, children FROM policies"
