"""Allow and block rules for URLs, matched through hashed host and path expressions.

A rule is a host followed by a path prefix, such as ``example.com/en/``.  It
covers the host and all its subdomains, wherever the URL's path starts with the
rule's.  Every URL is expanded into the expressions that a rule could equal:
its host suffixes, each with a prefix of its path.  Expressions meet rules in an
equi-join on a short hash prefix, and the full digest confirms each meeting.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.texts import column
from tessera.sources.tables import load_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hexadecimal digits of the SHA-256 digest that the join compares first.
HASH_PREFIX_DIGITS = 8

# Verdict and expression of each rule that the page job applies.
PAGE_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _rule_table(rules: DataFrame) -> DataFrame:
    """One row per expression; where verdicts clash, ``block`` stands."""
    split = F.locate("/", "rule")
    return (
        rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull())
        .groupBy("rule")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("host", F.when(split > 0, F.substring("rule", F.lit(1), split - 1)).otherwise(F.col("rule")))
        .withColumn("labels", F.size(F.split("host", r"\.", -1)))
        .withColumn("path_length", F.length("rule") - F.length("host"))
        .withColumn("digest", F.sha2("rule", 256))
    )


def apply_url_rules(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row of ``urls`` by its longest fitting rule.

    Returns the columns of ``urls`` followed by ``host``, ``path``, ``rule`` and
    ``verdict``; columns of ``urls`` that have one of these names are replaced.
    ``rules`` has the columns ``rule`` and ``verdict`` (``allow`` or ``block``).

    * No rule fits, or ``rules`` is empty: ``rule`` is null, ``verdict`` is ``default``.
    * A null URL, or one without ``://``, has an empty host and path.
    * Equal rows each keep their place in the result.
    * Two verdicts for one rule: ``block`` stands.

    Rows are grouped once, on all their columns, after the join, so pass only
    the columns that are wanted.  Spark broadcasts the rules only when their
    measured size is below its threshold.
    """
    table = _rule_table(rules)
    # The forms in which rules occur: labels of the host, characters of the path.
    # Their number is bounded by the longest host and path of a rule, not by the data.
    forms = [tuple(r) for r in table.select("labels", "path_length").distinct().collect()]
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(column(url))
    rows = urls.select(F.struct(*map(column, kept)).alias("row"), host.alias("host"), path.alias("path"))

    labels = F.split("host", r"\.", -1)
    expressions = [
        F.when(
            (F.size(labels) >= n) & (F.length("path") >= length) & (F.col("host") != ""),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, length)),
        )
        for n, length in forms
    ]
    digest = F.sha2("expression", 256)
    expanded = rows.withColumn("expression", F.explode(F.array(*expressions or [F.lit(None).cast("string")])))
    expanded = expanded.select("row", "host", "path", digest.alias("digest"))
    short = F.substring("digest", 1, HASH_PREFIX_DIGITS).alias("short")
    # Rules whose digests start alike come as one row, so that each expression meets one row at most.
    alike = table.groupBy(short).agg(F.collect_list(F.struct("digest", "rule", F.col("verdict").alias("found"))).alias("rules"))
    met = expanded.select("*", short).join(alike, "short", "left")
    confirmed = F.get(F.filter("rules", lambda r: r["digest"] == F.col("digest")), F.lit(0))
    found = met.select("row", "host", "path", confirmed.alias("rule")).select("row", "host", "path", "rule.rule", "rule.found")
    # Each row was expanded into as many expressions as there are forms, and an
    # expression equals one rule at most: the count tells how often a row occurs.
    judged = found.groupBy("row", "host", "path").agg(
        F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "rule", "found"))).alias("best"),
        (F.count(F.lit(1)) / max(1, len(forms))).cast("int").alias("copies"),
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.found", F.lit(default)).alias("verdict"),
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, rule string")
    pages = load_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select("page_id", "host", "path", "rule", "verdict")


JUDGE_PAGES_SQL = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT row_number() OVER () AS n, page_id,
           coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
           coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), fits AS (
    SELECT n, r.host || r.path AS rule, verdict
    FROM parts p JOIN rules r
      ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN (
    SELECT n, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict FROM fits GROUP BY n
) USING (n)
"""
