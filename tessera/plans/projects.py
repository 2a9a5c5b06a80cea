"""Crowdfunding-project jobs: outcome label, ordered splits, encodings and time features.

Every job reads the ``projects`` table of a data folder.  Undecided ('live')
projects are dropped with an inequality that keeps a missing state, the
outcome is 1 for 'successful' and 0 otherwise, and the ordered split puts the
first N - 2v rows by project_id in train, the next v in valid and the last v
in test (v = floor(0.1 N)).
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import (
    binary_label,
    datetime_parts,
    hours_between,
    interaction,
    is_not,
    log_transform,
    ratio,
    sqrt_transform,
)
from tessera.operators import charts
from tessera.operators.custom import transform_groups
from tessera.operators.encoding import CategoryStats, LabelCodes, ordered_target_encode
from tessera.operators.ordering import ordered_index, ordered_split, running_sums
from tessera.operators.modeling import roc_auc
from tessera.operators.windows import time_since_previous, trailing_count
from tessera.operators.wrangle import attach_features
from tessera.session import materialize, run_path, saved_path
from tessera.sources.tables import load_table

KEY = "project_id"
CATEGORICAL = ["category", "currency", "country"]
LABEL = "outcome"


def projects(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "projects")


def decided(df: DataFrame) -> DataFrame:
    """Projects whose state is not exactly 'live' (a missing state is kept), with the 0/1 outcome."""
    return df.where(is_not("state", "live")).withColumn(LABEL, binary_label("state", "successful"))


def split_projects(df: DataFrame, valid_fraction: float = 0.1) -> DataFrame:
    """Decided projects with their ordered 'train' / 'valid' / 'test' split."""
    return ordered_split(decided(df), KEY, valid_fraction)


# ---------------------------------------------------------------- splits


def split_outcome_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of successful projects in each ordered split after dropping live projects."""
    split = split_projects(projects(spark, base_dir).select(KEY, "state"))
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(LABEL).cast("double")).alias("rate")
    )


SPLIT_OUTCOME_RATES_SQL = """
WITH r AS (
  SELECT CAST(coalesce(state = 'successful', false) AS INT) AS outcome,
         row_number() OVER (ORDER BY project_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM projects WHERE state IS DISTINCT FROM 'live')
SELECT CASE WHEN pos < n - 2 * floor(n * 0.1) THEN 'train'
            WHEN pos < n - floor(n * 0.1) THEN 'valid' ELSE 'test' END AS split,
       count(*) AS n_rows, avg(outcome) AS rate
FROM r GROUP BY 1
"""


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based position of every project under project_id order."""
    return ordered_index(projects(spark, base_dir).select(KEY), [KEY], name="pos")


POSITIONS_SQL = "SELECT project_id, row_number() OVER (ORDER BY project_id) - 1 AS pos FROM projects"


# ---------------------------------------------------------------- model table and codes


def model_table_frame(df: DataFrame, codes_path: str | None = None) -> tuple[DataFrame, LabelCodes]:
    """Goal, launch date parts, label-coded categories, outcome and split per decided project.

    Codes are fitted on all decided rows: distinct non-missing values in
    code-point order get 0..k-1 and a missing value gets k.  With
    ``codes_path`` the lookup is saved there and the saved copy is applied.
    """
    split = split_projects(df.select(KEY, "goal", "launched", "state", *CATEGORICAL))
    codes = LabelCodes.fit(split, CATEGORICAL, null_value="last")
    if codes_path:
        codes = codes.save(codes_path)
    coded = codes.transform(split, CATEGORICAL)
    table = coded.select(
        KEY,
        "goal",
        *[v.alias(k) for k, v in datetime_parts("launched").items()],
        *CATEGORICAL,
        F.col(LABEL).cast("int").alias(LABEL),
        "split",
    )
    return table, codes


def model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the model-ready table and each column's code lookup; return the written table."""
    table, _ = model_table_frame(projects(spark, base_dir), run_path(spark, "project_label_codes"))
    path = run_path(spark, "project_model_table")
    table.write.parquet(path)
    return spark.read.parquet(path)


MODEL_TABLE_SQL = """
WITH k AS (
  SELECT *, CAST(coalesce(state = 'successful', false) AS INT) AS outcome,
         row_number() OVER (ORDER BY project_id) - 1 AS pos, count(*) OVER () AS n
  FROM projects WHERE state IS DISTINCT FROM 'live'),
cat AS (SELECT category AS v, row_number() OVER (ORDER BY category COLLATE "C") - 1 AS code
        FROM (SELECT DISTINCT category FROM k WHERE category IS NOT NULL)),
cur AS (SELECT currency AS v, row_number() OVER (ORDER BY currency COLLATE "C") - 1 AS code
        FROM (SELECT DISTINCT currency FROM k WHERE currency IS NOT NULL)),
cty AS (SELECT country AS v, row_number() OVER (ORDER BY country COLLATE "C") - 1 AS code
        FROM (SELECT DISTINCT country FROM k WHERE country IS NOT NULL))
SELECT k.project_id, k.goal, hour(k.launched) AS hour, day(k.launched) AS day,
       month(k.launched) AS month, year(k.launched) AS year,
       coalesce(cat.code, (SELECT count(*) FROM cat)) AS category,
       coalesce(cur.code, (SELECT count(*) FROM cur)) AS currency,
       coalesce(cty.code, (SELECT count(*) FROM cty)) AS country,
       k.outcome,
       CASE WHEN pos < n - 2 * floor(n * 0.1) THEN 'train'
            WHEN pos < n - floor(n * 0.1) THEN 'valid' ELSE 'test' END AS split
FROM k LEFT JOIN cat ON k.category = cat.v LEFT JOIN cur ON k.currency = cur.v
       LEFT JOIN cty ON k.country = cty.v
"""


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes fitted on train rows only (missing counted as a value, sorted last); unseen values get -1."""
    split = split_projects(projects(spark, base_dir).select(KEY, "state", *CATEGORICAL))
    codes = LabelCodes.fit(split.where(F.col("split") == "train"), CATEGORICAL, null_value="observed")
    codes = codes.save(run_path(spark, "project_train_label_codes"))
    return codes.transform(split, CATEGORICAL, unseen=-1).select(KEY, "split", *CATEGORICAL)


def category_interaction_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of category_country fitted on train rows (missing counted as a value, sorted last); unseen values get -1."""
    split = split_projects(projects(spark, base_dir).select(KEY, "state", "category", "country"))
    split = split.withColumn("interaction", interaction(["category", "country"]))
    codes = LabelCodes.fit(split.where(F.col("split") == "train"), ["interaction"], null_value="observed")
    codes = codes.save(run_path(spark, "interaction_codes"))
    return codes.transform(split, ["interaction"], suffix="_code").select(KEY, "split", "interaction", "interaction_code")


CATEGORY_INTERACTION_CODES_SQL = """
WITH k AS (SELECT project_id, category || '_' || country AS interaction,
                  row_number() OVER (ORDER BY project_id) - 1 AS pos, count(*) OVER () AS n
           FROM projects WHERE state IS DISTINCT FROM 'live'),
s AS (SELECT *, CASE WHEN pos < n - 2 * floor(n * 0.1) THEN 'train'
                     WHEN pos < n - floor(n * 0.1) THEN 'valid' ELSE 'test' END AS split FROM k),
c AS (SELECT v, row_number() OVER (ORDER BY v COLLATE "C" NULLS LAST) - 1 AS code
      FROM (SELECT DISTINCT interaction AS v FROM s WHERE split = 'train'))
SELECT project_id, split, interaction, CAST(coalesce(code, -1) AS INT) AS interaction_code
FROM s LEFT JOIN c ON s.interaction IS NOT DISTINCT FROM c.v
"""


def _train_codes_sql(col: str) -> str:
    return f"""{col}_codes AS (
  SELECT v, row_number() OVER (ORDER BY v COLLATE "C" NULLS LAST) - 1 AS code
  FROM (SELECT DISTINCT {col} AS v FROM s WHERE split = 'train'))"""


LABEL_ENCODE_SQL = (
    """
WITH k AS (SELECT *, row_number() OVER (ORDER BY project_id) - 1 AS pos, count(*) OVER () AS n
           FROM projects WHERE state IS DISTINCT FROM 'live'),
s AS (SELECT *, CASE WHEN pos < n - 2 * floor(n * 0.1) THEN 'train'
                     WHEN pos < n - floor(n * 0.1) THEN 'valid' ELSE 'test' END AS split FROM k),
"""
    + ",\n".join(_train_codes_sql(c) for c in CATEGORICAL)
    + """
SELECT s.project_id, s.split,
       CAST(coalesce(a.code, -1) AS INT) AS category,
       CAST(coalesce(b.code, -1) AS INT) AS currency,
       CAST(coalesce(c.code, -1) AS INT) AS country
FROM s LEFT JOIN category_codes a ON s.category IS NOT DISTINCT FROM a.v
       LEFT JOIN currency_codes b ON s.currency IS NOT DISTINCT FROM b.v
       LEFT JOIN country_codes c ON s.country IS NOT DISTINCT FROM c.v
"""
)


def encoded_splits_frame(split: DataFrame, stats_path: str | None = None) -> tuple[DataFrame, CategoryStats]:
    """Count, target and CatBoost encodings fitted on the train split, applied to every split.

    With ``stats_path`` the fitted statistics are saved there and the saved copy is applied.
    """
    stats = CategoryStats.fit(split.where(F.col("split") == "train"), CATEGORICAL, LABEL)
    if stats_path:
        stats = stats.save(stats_path)
    return stats.transform(split, CATEGORICAL), stats


def encoded_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    split = split_projects(projects(spark, base_dir).select(KEY, "state", *CATEGORICAL))
    encoded, _ = encoded_splits_frame(split, run_path(spark, "project_category_stats"))
    cols = [f"{c}_{kind}" for kind in ("count", "target", "cb") for c in CATEGORICAL]
    return encoded.select(KEY, "split", *cols)


def _encoding_sql() -> str:
    parts = []
    for c in CATEGORICAL:
        parts.append(
            f"""{c}_st AS (SELECT {c} AS v, count(*) AS n, sum(outcome) AS s FROM s
      WHERE split = 'train' GROUP BY {c})"""
        )
    sel = []
    for c in CATEGORICAL:
        sel.append(f"coalesce({c}_st.n, 0) AS {c}_count")
    for c in CATEGORICAL:
        lam = f"(1.0 / (1.0 + exp(-({c}_st.n - 20.0) / 10.0)))"
        sel.append(
            f"CASE WHEN {c}_st.n IS NULL THEN p.prior ELSE {lam} * {c}_st.s / {c}_st.n + (1 - {lam}) * p.prior END AS {c}_target"
        )
    for c in CATEGORICAL:
        sel.append(
            f"CASE WHEN {c}_st.n IS NULL OR {c}_st.n = 1 THEN p.prior ELSE ({c}_st.s + p.prior) / ({c}_st.n + 1) END AS {c}_cb"
        )
    joins = " ".join(f"LEFT JOIN {c}_st ON s.{c} IS NOT DISTINCT FROM {c}_st.v" for c in CATEGORICAL)
    return (
        """
WITH k AS (SELECT *, CAST(coalesce(state = 'successful', false) AS INT) AS outcome,
                  row_number() OVER (ORDER BY project_id) - 1 AS pos, count(*) OVER () AS n
           FROM projects WHERE state IS DISTINCT FROM 'live'),
s AS (SELECT *, CASE WHEN pos < n - 2 * floor(n * 0.1) THEN 'train'
                     WHEN pos < n - floor(n * 0.1) THEN 'valid' ELSE 'test' END AS split FROM k),
p AS (SELECT avg(outcome) AS prior FROM s WHERE split = 'train'),
"""
        + ",\n".join(parts)
        + "\nSELECT s.project_id, s.split, "
        + ", ".join(sel)
        + f"\nFROM s CROSS JOIN p {joins}"
    )


ENCODED_SPLITS_SQL = _encoding_sql()


def ordered_category_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered CatBoost-style encoding of category: earlier rows by project_id only."""
    kept = decided(projects(spark, base_dir).select(KEY, "state", "category"))
    out = ordered_target_encode(kept, "category", LABEL, [KEY], name="category_ordered")
    return out.select(KEY, "category_ordered")


ORDERED_TARGET_ENCODE_SQL = """
WITH k AS (SELECT project_id, category, CAST(coalesce(state = 'successful', false) AS INT) AS outcome
           FROM projects WHERE state IS DISTINCT FROM 'live'),
p AS (SELECT avg(outcome) AS prior FROM k),
r AS (SELECT project_id,
        coalesce(count(*) OVER w, 0) AS n, coalesce(sum(outcome) OVER w, 0) AS s
      FROM k WINDOW w AS (PARTITION BY category ORDER BY project_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT project_id, (s + prior) / (n + 1) AS category_ordered FROM r CROSS JOIN p
"""


# ---------------------------------------------------------------- time features


def launch_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches in the preceding seven days, hours since the category's previous launch, category_country."""
    kept = decided(projects(spark, base_dir).select(KEY, "state", "launched", "category", "country"))
    return launch_activity_frame(kept).select(KEY, "count_7_days", "hours_since_prev", "interaction")


def launch_activity_frame(kept: DataFrame) -> DataFrame:
    counted = trailing_count(kept, "launched", KEY, name="count_7_days")
    gaps = time_since_previous(counted, "launched", KEY, by=["category"], fill="global_median")
    return gaps.withColumn("interaction", interaction(["category", "country"]))


LAUNCH_ACTIVITY_SQL = """
WITH k AS (SELECT project_id, launched, category, country,
                  epoch_us(launched) AS us FROM projects WHERE state IS DISTINCT FROM 'live'),
c AS (SELECT project_id,
        count(*) OVER (ORDER BY us RANGE BETWEEN 604799999999 PRECEDING AND 1 PRECEDING)
        + row_number() OVER (PARTITION BY us ORDER BY project_id) - 1 AS count_7_days
      FROM k),
g AS (SELECT project_id, category, country,
        (us - lag(us) OVER (PARTITION BY category ORDER BY us, project_id)) / 3.6e9 AS gap FROM k),
m AS (SELECT median(gap) AS med FROM g)
SELECT g.project_id, c.count_7_days, coalesce(g.gap, m.med) AS hours_since_prev,
       g.category || '_' || g.country AS interaction
FROM g JOIN c USING (project_id) CROSS JOIN m
"""


def hours_since_prev_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours since the previous launch in the category; first launches take the category's median gap."""
    kept = decided(projects(spark, base_dir).select(KEY, "state", "launched", "category"))
    out = time_since_previous(kept, "launched", KEY, by=["category"], fill="group_median")
    return out.select(KEY, "hours_since_prev")


HOURS_SINCE_PREV_GROUP_MEDIAN_SQL = """
WITH k AS (SELECT project_id, category, epoch_us(launched) AS us
           FROM projects WHERE state IS DISTINCT FROM 'live'),
g AS (SELECT project_id, category,
        (us - lag(us) OVER (PARTITION BY category ORDER BY us, project_id)) / 3.6e9 AS gap FROM k),
gm AS (SELECT category, median(gap) AS med FROM g GROUP BY category),
m AS (SELECT median(gap) AS med FROM g)
SELECT g.project_id, coalesce(g.gap, gm.med, m.med) AS hours_since_prev
FROM g LEFT JOIN gm ON g.category IS NOT DISTINCT FROM gm.category CROSS JOIN m
"""


def _gap_hours(pdf):
    """Hours between consecutive rows of one group (the rows arrive in launch order)."""
    gaps = pdf["launched"].diff().dt.total_seconds() / 3600.0
    return pdf.assign(gap_hours=gaps)[["project_id", "category", "gap_hours"]]


def gap_hours_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-group pandas transform: hours between consecutive launches within each category."""
    kept = decided(projects(spark, base_dir).select(KEY, "state", "launched", "category"))
    return transform_groups(
        kept.select(KEY, "category", "launched"),
        by=["category"],
        order=["launched", KEY],
        fn=_gap_hours,
        schema="project_id bigint, category string, gap_hours double",
        context_rows=1,
    )


GAP_HOURS_UDF_SQL = """
SELECT project_id, category,
       (epoch_us(launched) - lag(epoch_us(launched)) OVER (PARTITION BY category ORDER BY launched, project_id)) / 3.6e9
         AS gap_hours
FROM projects WHERE state IS DISTINCT FROM 'live'
"""


def duration_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign length in fractional hours from launch to deadline."""
    df = projects(spark, base_dir)
    return df.select(KEY, hours_between("launched", "deadline").alias("hours"))


DURATION_HOURS_SQL = "SELECT project_id, (epoch_us(deadline) - epoch_us(launched)) / 3.6e9 AS hours FROM projects"


def goal_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Square root and natural log of the goal, and the funded ratio pledged / goal."""
    df = projects(spark, base_dir)
    return df.select(
        KEY,
        sqrt_transform("goal").alias("sqrt_goal"),
        log_transform("goal").alias("log_goal"),
        ratio("pledged", "goal").alias("funded_ratio"),
    )


GOAL_TRANSFORMS_SQL = """
SELECT project_id,
       CASE WHEN goal >= 0 THEN sqrt(goal) END AS sqrt_goal,
       CASE WHEN goal > 0 THEN ln(goal) END AS log_goal,
       CASE WHEN goal <> 0 THEN pledged / goal END AS funded_ratio
FROM projects
"""


def goal_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """50-bin histograms of goal on raw [0, 1e5], square-root [0, 400] and log [0, 25] scales."""
    df = projects(spark, base_dir)
    scaled = df.select(
        F.col("goal").alias("raw"), sqrt_transform("goal").alias("sqrt"), log_transform("goal").alias("log")
    )
    return charts.fixed_histograms(scaled, {"raw": (0.0, 100000.0), "sqrt": (0.0, 400.0), "log": (0.0, 25.0)}, 50)


GOAL_HISTOGRAMS_SQL = """
WITH v AS (
  SELECT 'raw' AS scale, goal AS x, 0.0 AS lo, 100000.0 AS hi FROM projects
  UNION ALL SELECT 'sqrt', CASE WHEN goal >= 0 THEN sqrt(goal) END, 0.0, 400.0 FROM projects
  UNION ALL SELECT 'log', CASE WHEN goal > 0 THEN ln(goal) END, 0.0, 25.0 FROM projects),
b AS (SELECT scale, CAST(least(floor((x - lo) * 50 / (hi - lo)) + 1, 50) AS INT) AS bin
      FROM v WHERE x >= lo AND x <= hi),
grid AS (SELECT s.scale, CAST(g.bin AS INT) AS bin, s.lo, s.hi
         FROM (VALUES ('raw', 0.0, 100000.0), ('sqrt', 0.0, 400.0), ('log', 0.0, 25.0)) s(scale, lo, hi),
              range(1, 51) g(bin))
SELECT grid.scale, grid.bin, grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / 50 AS lo,
       grid.lo + grid.bin * (grid.hi - grid.lo) / 50 AS hi, count(b.bin) AS count
FROM grid LEFT JOIN b ON grid.scale = b.scale AND grid.bin = b.bin
GROUP BY ALL
"""


def launch_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch counts per main category and calendar month, with min-max scaled intensity."""
    df = projects(spark, base_dir)
    cells = df.groupBy("main_category", F.month("launched").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return charts.min_max_intensity(cells, "n")


LAUNCH_HEATMAP_SQL = """
WITH c AS (SELECT main_category, CAST(month(launched) AS INT) AS month, count(*) AS n
           FROM projects GROUP BY ALL),
m AS (SELECT min(n) AS lo, max(n) AS hi FROM c)
SELECT main_category, month, n,
       CASE WHEN hi = lo THEN 0.0 ELSE (n - lo) / (hi - lo) END AS intensity FROM c CROSS JOIN m
"""


# ---------------------------------------------------------------- scoring and checks


def outcome_auc_by_main_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of the score -goal against the outcome, per main category."""
    kept = decided(projects(spark, base_dir).select(KEY, "state", "main_category", "goal"))
    scored = kept.withColumn("score", -F.col("goal"))
    return roc_auc(scored, LABEL, "score", by=["main_category"])


OUTCOME_AUC_SQL = """
WITH k AS (SELECT main_category, -goal AS score, CAST(coalesce(state = 'successful', false) AS INT) AS y
           FROM projects WHERE state IS DISTINCT FROM 'live'),
c AS (SELECT main_category, score, sum(y) AS pos, sum(1 - y) AS neg FROM k GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY main_category ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c)
SELECT main_category, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY main_category
"""


INTAKE_SCHEMA = (
    "project_id bigint, name string, category string, main_category string, currency string, "
    "deadline timestamp_ntz, goal double, launched timestamp_ntz, pledged double, state string, "
    "backers bigint, country string, usd_pledged double, captured_at timestamp_ntz"
)
KNOWN_STATES = ["successful", "failed", "canceled", "live", "suspended", "undefined"]


def intake_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rows that break what the outcome jobs assume, one row per project and broken rule.

    The table is read with a declared schema; flagged rows are written to a
    quarantine table and the counts per reason to a small report table.
    """
    import os

    df = spark.read.schema(INTAKE_SCHEMA).parquet(os.path.join(base_dir, "projects.parquet"))
    rules = [
        ("state_missing", F.col("state").isNull()),
        ("state_unknown", F.col("state").isNotNull() & ~F.col("state").isin(KNOWN_STATES)),
        ("goal_not_positive", F.col("goal") <= 0),
        ("deadline_before_launch", F.col("deadline") < F.col("launched")),
        ("country_missing", F.col("country").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    flagged = df.select(KEY, F.explode(reasons).alias("reason"))
    path = run_path(spark, "project_quarantine")
    flagged.write.parquet(path)
    written = spark.read.parquet(path)
    written.groupBy("reason").count().write.parquet(run_path(spark, "project_quarantine_counts"))
    return written


INTAKE_VALIDATION_SQL = """
SELECT project_id, 'state_missing' AS reason FROM projects WHERE state IS NULL
UNION ALL SELECT project_id, 'state_unknown' FROM projects
  WHERE state IS NOT NULL AND state NOT IN ('successful', 'failed', 'canceled', 'live', 'suspended', 'undefined')
UNION ALL SELECT project_id, 'goal_not_positive' FROM projects WHERE goal <= 0
UNION ALL SELECT project_id, 'deadline_before_launch' FROM projects WHERE deadline < launched
UNION ALL SELECT project_id, 'country_missing' FROM projects WHERE country IS NULL
"""


# ---------------------------------------------------------------- feature selection and models

FEATURES = ["goal", "hour", "day", "month", "year", "category", "currency", "country"]


def _train_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    table, _ = model_table_frame(projects(spark, base_dir), run_path(spark, "label_codes"))
    return table.where(F.col("split") == "train")


def kbest_features(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """ANOVA F of each model-table feature against the outcome on train rows, and the k best."""
    from tessera.operators.modeling import anova_f_scores, select_k_best

    return select_k_best(anova_f_scores(_train_rows(spark, base_dir), FEATURES, LABEL), k)


def kbest_masked(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Train rows with the k best features kept (as double) and the others set to 0.0."""
    from tessera.operators.modeling import anova_f_scores, mask_unselected, select_k_best

    train = _train_rows(spark, base_dir)
    chosen = [r["feature"] for r in select_k_best(anova_f_scores(train, FEATURES, LABEL), k).where("selected").collect()]
    return mask_unselected(train, FEATURES, chosen, [KEY])


def nonconstant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample variance of each model-table feature over train rows, and whether it varies."""
    from tessera.operators.modeling import nonconstant_columns

    return nonconstant_columns(_train_rows(spark, base_dir), FEATURES)


def l1_features(spark: SparkSession, base_dir: str, C: float = 1e-5, threshold: float = 1e-5) -> DataFrame:
    """L1-penalised logistic regression on train rows (intercept penalised too); keep |coef| >= threshold."""
    from tessera.operators.modeling import fit_l1_logistic

    fit = fit_l1_logistic(_train_rows(spark, base_dir), FEATURES, LABEL, C)
    rows = [(f, c, abs(c) >= threshold) for f, c in zip(fit["features"], fit["coefficients"])]
    return spark.createDataFrame(rows, "feature string, coefficient double, selected boolean")


def _fit_outcome_model(table: DataFrame, features: list[str], max_rounds: int = 1000):
    from tessera.operators.modeling import train_boosted_trees

    train = table.where(F.col("split") == "train")
    valid = table.where(F.col("split") == "valid")
    return train_boosted_trees(train, valid, features, LABEL, max_rounds=max_rounds, patience=10)


def _score_test(model, rounds: int, table: DataFrame, features: list[str]) -> DataFrame:
    from tessera.operators.modeling import predict_probability

    test = table.where(F.col("split") == "test")
    return predict_probability(model, test, features, [KEY, LABEL], rounds)


def _saved_models(spark: SparkSession, base_dir: str) -> str:
    """Where the folders of a data folder's outcome models are noted."""
    return saved_path(spark, "outcome_models", hashlib.sha256(base_dir.encode()).hexdigest()[:16])


def outcome_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on goal, launch date parts and label codes, early-stopped on valid AUC.

    Saves the model with the code lookups it was trained on, its rounds, curve
    and test AUC in one folder, notes that folder for later scoring,
    and returns one probability per test project.
    """
    folder = run_path(spark, "outcome_model")
    table, _ = model_table_frame(projects(spark, base_dir), f"{folder}/label_codes")
    table = table.persist()
    model, best_round, curve = _fit_outcome_model(table, FEATURES)
    model.write().save(f"{folder}/model")
    spark.createDataFrame([(best_round,)], "kept_rounds int").write.parquet(f"{folder}/rounds")
    spark.createDataFrame(
        [(r, a, r == best_round) for r, a in curve], "round int, valid_auc double, kept boolean"
    ).write.parquet(f"{folder}/curve")
    _score_test(model, best_round, table, FEATURES).write.parquet(f"{folder}/scores")
    table.unpersist()
    scored = spark.read.parquet(f"{folder}/scores")
    roc_auc(scored, LABEL, "probability").write.parquet(f"{folder}/test_auc")
    noted = spark.range(1).select(F.current_timestamp().alias("saved_at"), F.lit(folder).alias("folder"))
    noted.write.mode("append").parquet(_saved_models(spark, base_dir))
    return scored


def boosting_validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation AUC after each boosting round of the outcome model, and the round kept."""
    table, _ = model_table_frame(projects(spark, base_dir), run_path(spark, "label_codes"))
    table = table.persist()
    _, best_round, curve = _fit_outcome_model(table, FEATURES)
    table.unpersist()
    return spark.createDataFrame(
        [(r, a, r == best_round) for r, a in curve], "round int, valid_auc double, kept boolean"
    )


ENGINEERED = [f"{c}_{kind}" for kind in ("count", "target", "cb") for c in CATEGORICAL] + [
    "count_7_days",
    "hours_since_prev",
    "interaction_code",
]


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every engineered feature attached to its project; written and read back.

    Base features come first, then the encodings and interaction codes fitted on
    train rows, and the launch activity.
    """
    table, _ = model_table_frame(projects(spark, base_dir), run_path(spark, "label_codes"))
    for features in (encoded_splits, launch_activity, category_interaction_codes):
        new = features(spark, base_dir)
        table = attach_features(table, new.select(KEY, *[c for c in new.columns if c in ENGINEERED]), [KEY])
    columns = [KEY, "split", LABEL, *FEATURES, *ENGINEERED]
    return materialize(table.select(*columns), "feature_table")


def full_feature_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The boosted-tree outcome model on base features plus encodings, launch activity and interaction codes."""
    table = feature_table(spark, base_dir)
    features = FEATURES + ENGINEERED
    model, best_round, _ = _fit_outcome_model(table, features)
    scored = materialize(_score_test(model, best_round, table, features), "full_feature_scores")
    roc_auc(scored, LABEL, "probability").write.parquet(run_path(spark, "project_full_feature_test_auc"))
    return scored


def feature_set_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test AUC of the outcome model on each family of engineered features.

    Every family is added to the base features, and ``kbest`` has only the six
    best of those.  The best validation AUC marks the family to keep; ties go
    to the first name.
    """
    from tessera.operators.modeling import anova_f_scores, predict_probability, select_k_best

    table = feature_table(spark, base_dir)
    ranked = select_k_best(anova_f_scores(table.where(F.col("split") == "train"), FEATURES, LABEL))
    families = {
        "activity": [*FEATURES, "count_7_days", "hours_since_prev", "interaction_code"],
        "base": FEATURES,
        "catboost": [*FEATURES, *[f"{c}_cb" for c in CATEGORICAL]],
        "count": [*FEATURES, *[f"{c}_count" for c in CATEGORICAL]],
        "kbest": [r["feature"] for r in ranked.where("selected").collect()],
        "target": [*FEATURES, *[f"{c}_target" for c in CATEGORICAL]],
    }

    def measure(features: list[str]) -> dict[str, float | None]:
        model, rounds, _ = _fit_outcome_model(table, features)
        held_out = table.where(F.col("split") != "train")
        scored = predict_probability(model, held_out, features, ["split", LABEL], rounds)
        return {r["split"]: r["auc"] for r in roc_auc(scored, LABEL, "probability", by=["split"]).collect()}

    # The models do not depend on each other, so their jobs share the cluster.
    with ThreadPoolExecutor(len(families)) as pool:
        aucs = dict(zip(families, pool.map(measure, families.values())))
    best = max(families, key=lambda name: -1.0 if aucs[name]["valid"] is None else aucs[name]["valid"])
    rows = [(name, len(f), aucs[name]["valid"], aucs[name]["test"], name == best) for name, f in families.items()]
    return spark.createDataFrame(rows, "feature_set string, n_features int, valid_auc double, test_auc double, best boolean")


def score_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score live projects with the latest saved outcome model and its own code lookups (unseen values coded -1).

    A data folder without a saved model gets one first.
    """
    from pyspark.errors import AnalysisException
    from pyspark.ml.classification import GBTClassificationModel

    from tessera.operators.modeling import predict_probability

    try:
        noted = spark.read.parquet(_saved_models(spark, base_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        outcome_model(spark, base_dir)
        noted = spark.read.parquet(_saved_models(spark, base_dir))
    folder = noted.orderBy(F.desc("saved_at")).first()["folder"]
    model = GBTClassificationModel.load(f"{folder}/model")
    rounds = spark.read.parquet(f"{folder}/rounds").first()["kept_rounds"]
    codes = LabelCodes.load(spark, f"{folder}/label_codes")
    live = projects(spark, base_dir).where(F.col("state") == "live").select(KEY, "goal", "launched", *CATEGORICAL)
    feats = codes.transform(live, CATEGORICAL, unseen=-1).select(
        KEY, "goal", *[v.alias(k) for k, v in datetime_parts("launched").items()], *CATEGORICAL
    )
    path = run_path(spark, "project_live_scores")
    predict_probability(model, feats, FEATURES, [KEY], rounds).write.parquet(path)
    return spark.read.parquet(path)


def success_by_goal_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success rate of decided projects per decile of goal.

    Decile edges e1..e9 are the exact interpolated 10%..90% percentiles of
    goal; decile d holds goals in (e(d-1), e(d)], with e0 = -inf and
    e10 = +inf.  Per decile: projects, successes, rate and the goal range.
    """
    from tessera.operators.quantiles import exact_percentiles

    kept = decided(projects(spark, base_dir).select(KEY, "state", "goal")).where(F.col("goal").isNotNull())
    probs = [i / 10 for i in range(1, 10)]
    # Nine edge values: a bounded result.
    edges = sorted(r["value"] for r in exact_percentiles(kept, "goal", probs).collect())
    decile = F.lit(1)
    for e in edges:
        decile = decile + (F.col("goal") > F.lit(float(e))).cast("int")
    return kept.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(LABEL).cast("bigint").alias("n_success"),
        F.avg(F.col(LABEL).cast("double")).alias("rate"),
        F.min("goal").alias("min_goal"),
        F.max("goal").alias("max_goal"),
    )


SUCCESS_BY_GOAL_DECILE_SQL = """
WITH k AS (SELECT goal, CAST(coalesce(state = 'successful', false) AS INT) AS y
           FROM projects WHERE state IS DISTINCT FROM 'live' AND goal IS NOT NULL),
e AS (SELECT unnest(quantile_cont(goal, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edge FROM k),
b AS (SELECT k.goal, k.y, CAST(1 + (SELECT count(*) FROM e WHERE k.goal > e.edge) AS INT) AS decile FROM k)
SELECT decile, count(*) AS n, CAST(sum(y) AS BIGINT) AS n_success, avg(y) AS rate, min(goal) AS min_goal, max(goal) AS max_goal
FROM b GROUP BY decile
"""


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far projects still live differ from the training rows, for each feature of the outcome model.

    For numbers the distance is the largest gap between the two shares of values up
    to some value; for texts it is half the sum of the gaps between the shares of
    each value.  Both are 0 for equal distributions and at most 1.
    """
    numbers, texts = ["goal", "hour", "day", "month", "year"], ["category", "currency", "country"]
    df = projects(spark, base_dir).withColumns(datetime_parts("launched", numbers[1:])).select(KEY, "state", *numbers, *texts)
    train = split_projects(df).where("split = 'train'").select(F.lit(0).alias("live"), *numbers, *texts)
    sides = train.union(df.where("state = 'live'").select(F.lit(1), *numbers, *texts))
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in numbers]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
    long = sides.select("live", F.explode(F.array(*values)).alias("v")).select("live", "v.*")
    counts = materialize(long.groupBy("feature", "number", "text").agg(F.sum("live").alias("n_live"), F.sum(1 - F.col("live")).alias("n_train")), "feature_values")
    totals = counts.groupBy("feature").agg(F.sum("n_train").alias("all_train"), F.sum("n_live").alias("all_live"))

    def gap(rows: DataFrame) -> DataFrame:
        share = F.col("n_train") / F.nullif("all_train", F.lit(0)) - F.col("n_live") / F.nullif("all_live", F.lit(0))
        return rows.join(totals, "feature").withColumn("gap", F.abs(share)).groupBy("feature", "all_train", "all_live")

    of_numbers = running_sums(
        counts.where(F.col("feature").isin(numbers)).select("feature", "number", F.col("n_train").alias("t"), F.col("n_live").alias("l")),
        ["number"], {"n_train": "t", "n_live": "l"}, by=["feature"],
    )
    distances = gap(of_numbers).agg(F.max("gap").alias("distance")).union(
        gap(counts.where(F.col("feature").isin(texts))).agg((F.sum("gap") / 2).alias("distance"))
    )
    return distances.select("feature", F.col("all_train").alias("n_train"), F.col("all_live").alias("n_live"), "distance")
