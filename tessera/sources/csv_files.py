"""CSV sources and sinks.

Two readers cover two kinds of input:

* ``read_csv`` reads a file or folder with Spark's CSV source (declared or
  inferred schema, a list of missing-value tokens, optional multi-line
  records).  All files must share one header layout.
* ``csv_lines`` + ``parse_csv_lines`` handle folders whose files disagree on
  column order or carry a blank index column: every physical line is read
  with its file and line number, records are rebuilt from open quotes, Spark's
  own CSV parser splits their fields, and columns are matched by header
  name, never by position.  Everything runs as Spark SQL expressions and
  windows partitioned by file, so files are parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ordering import BUCKET, ordered_index, with_order_buckets
from tessera.session import materialize

# The missing-value tokens recognised by default, as in common data-frame
# CSV readers (matched against the whole field, exact and case-sensitive).
DEFAULT_NA_VALUES = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
    "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Stands for a quoted empty field while reading, so that it stays distinct
# from a missing value (an unquoted empty field).
_EMPTY_MARK = "\u0001empty\u0001"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder (RFC 4180 quoting); missing values are empty, empty strings are ``""``."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType | None = None,
    na_values: Sequence[str] | None = None,
    multiline: bool = False,
    dates: dict[str, str] | None = None,
    source_col: str | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``schema`` the types are declared; without it each column becomes a
    bigint, double or string column, whichever its values allow.  ``na_values`` tokens become
    missing; by default only an unquoted empty field is missing.  ``dates``
    parses named columns as zone-less timestamps with the given patterns.
    ``multiline`` allows quoted newlines (such files cannot be split).
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", _EMPTY_MARK)
        .option("mode", "PERMISSIVE")
    )
    declared = None
    if schema is not None:
        declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in declared.fields])
        df = reader.schema(text_schema).csv(path)
    else:
        df = reader.option("inferSchema", False).csv(path)
    if source_col:
        df = df.withColumn(source_col, F.col("_metadata.file_name"))
    tokens = list(na_values) if na_values is not None else []
    text_cols = [c for c in df.columns if c != source_col]

    def clean(c: str) -> Column:
        v = F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`"))
        if tokens:
            v = F.when(v.isin(tokens), F.lit(None).cast("string")).otherwise(v)
        return v

    df = df.withColumns({c: clean(c) for c in text_cols})
    if declared is not None:
        df = df.select(
            *[typed(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in declared.fields],
            *([source_col] if source_col else []),
        )
    else:
        untyped = [c for c in text_cols if c not in (dates or {})]
        facts = [F.struct(*[_FACTS[k](F.col(f"`{c}`")).alias(k) for k in _FACTS]).alias(str(i)) for i, c in enumerate(untyped)]
        found = df.agg(*facts).first() if untyped else []
        df = df.withColumns({c: F.col(f"`{c}`").try_cast(_type_name(**f.asDict())) for c, f in zip(untyped, found)})
    if dates:
        df = df.withColumns({c: F.to_timestamp_ntz(F.col(c), F.lit(fmt)) for c, fmt in dates.items()})
    return df


def typed(text: Column, dtype: T.DataType) -> Column:
    """Convert a text column to ``dtype``; text that does not convert becomes missing."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampNTZType):
        # ISO text such as 2020-03-05T19:18:50.000Z is read as wall time; a zone suffix is ignored.
        return F.regexp_replace(text, "(Z|[+-][0-9]{2}:?[0-9]{2})$", "").try_cast("timestamp_ntz")
    return text.try_cast(dtype)


# ---------------------------------------------------------------- line-level reading


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line of the files under ``path``: (file_name, line_no, line)."""
    return numbered_lines(spark.read.option("lineSep", "\n").text(path).select("value", *line_place()))


def line_place() -> list[Column]:
    """What tells a line's file, and the place of its split in the file."""
    return [F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("__start")]


def numbered_lines(read: DataFrame) -> DataFrame:
    """Lines (``value``) read by the text source with their ``line_place``, numbered from 1 within their file.

    Splits are ordered by their start offset and rows within a split by their
    read order.  Positions are ranked in order buckets, so a large file is
    numbered in many tasks.
    """
    raw = read.select(
        "file_name", "__start", F.monotonically_increasing_id().alias("__seq"), F.regexp_replace("value", "\r$", "").alias("line")
    )
    numbered = ordered_index(raw, ["__start", "__seq"], by=["file_name"], name="__pos")
    return numbered.select("file_name", (F.col("__pos") + 1).alias("line_no"), "line")


# Whether a line ends inside a quoted field, when it starts outside of one and
# when it starts inside.  A quote opens a field only as its first character.
_QUOTED = '(?:[^"]++|"")*+'
_ENDS_QUOTED = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED}\z'
_OPENS = "^" + _ENDS_QUOTED
_STAYS_OPEN = rf'^{_QUOTED}(?:\z|"[^,]*+,{_ENDS_QUOTED})'


def _state(base: Column, turns: Column, start: Column) -> Column:
    """Whether a quoted field is open after turning the latest sure state, or else that at the start, so many times."""
    return (F.coalesce(base, start) + turns) % 2 == 1


def records_from_lines(lines: DataFrame) -> DataFrame:
    """Group physical lines into CSV records: (file_name, record_index, record).

    A record ends at a line that does not end inside a quoted field;
    record_index 0 is the header.  Each line maps what was before it, inside or
    outside of quotes, to what is behind it: some lines end alike wherever they
    start, some keep what was before, and some turn it round.  These maps are
    put together within order buckets, for both starts; one row per file and
    bucket then tells where each bucket really starts.  So the lines are dealt
    out once, and a large file is not one task.
    """
    after_outside, after_inside = F.col("line").rlike(_OPENS).cast("int"), F.col("line").rlike(_STAYS_OPEN).cast("int")
    bucketed, n_buckets = with_order_buckets(lines.select("file_name", "line_no", "line"), ["file_name", "line_no"])
    part = Window.partitionBy("file_name", BUCKET).orderBy("line_no")
    marked = bucketed.withColumns({"sure": F.when(after_outside == after_inside, after_outside), "turn": (after_outside > after_inside).cast("int")})
    marked = marked.withColumn("turns", F.sum("turn").over(part))
    marked = marked.withColumn("base", F.last(F.col("sure") + F.col("turns"), ignorenulls=True).over(part))
    # Empty lines outside of quotes are no records.
    ends = {f"end{s}": (~_state(F.col("base"), F.col("turns"), F.lit(s)) & (F.col("line") != "")).cast("int") for s in (0, 1)}
    before = part.rowsBetween(Window.unboundedPreceding, -1)
    marked = marked.withColumns(ends).withColumns({f"index{s}": F.coalesce(F.sum(f"end{s}").over(before), F.lit(0)) for s in (0, 1)})
    if n_buckets == 1:
        placed = marked.withColumns({"start": F.lit(0), "first": F.lit(0)})
    else:
        of_file = Window.partitionBy("file_name").orderBy(BUCKET)
        last = F.max_by(F.struct("base", "turns"), "line_no")
        parts = marked.groupBy("file_name", BUCKET).agg(last.alias("last"), *[F.sum(f"end{s}").alias(f"ends{s}") for s in (0, 1)])
        parts = parts.withColumn("all_turns", F.sum("last.turns").over(of_file))
        # A bucket's sure state counts its own turns; those of later buckets are added by the difference.
        sure = F.last(F.col("last.base") + F.col("last.turns") + F.col("all_turns"), ignorenulls=True).over(of_file)
        parts = parts.withColumn("after", _state(sure, F.col("all_turns"), F.lit(0)).cast("int"))
        parts = parts.withColumn("start", F.coalesce(F.lag("after").over(of_file), F.lit(0)))
        ended = F.when(F.col("start") == 1, F.col("ends1")).otherwise(F.col("ends0"))
        first = F.coalesce(F.sum(ended).over(of_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        placed = marked.join(parts.select("file_name", BUCKET, "start", first.alias("first")), ["file_name", BUCKET])
    kept = placed.where((F.col("line") != "") | _state(F.col("base"), F.col("turns"), F.col("start")))
    index = F.col("first") + F.when(F.col("start") == 1, F.col("index1")).otherwise(F.col("index0"))
    grouped = kept.groupBy("file_name", index.cast("bigint").alias("record_index")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    )
    record = F.array_join(F.transform("parts", lambda p: p["line"]), "\n")
    return grouped.select("file_name", "record_index", record.alias("record"))


def split_fields(records: DataFrame, width: int) -> DataFrame:
    """Add ``fields``, the first ``width`` fields of each CSV ``record`` as texts; fields that it lacks are empty."""
    options = {"escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    # As a column of its own, a record is parsed once and not anew for each field.
    split = records.withColumn("__split", F.from_csv("record", ", ".join(f"f{n} string" for n in range(width)), options))
    fields = F.array(*[F.coalesce(F.col(f"__split.f{n}"), F.lit("")) for n in range(width)])
    return split.withColumn("fields", F.when(F.col("record").isNotNull(), fields)).drop("__split")


def parse_csv_lines(lines: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """CSV records of every file with the header's names: (file_name, record_no, header, fields).

    ``record_no`` is 1-based among the file's data records; empty lines are no
    records.  Files may list their columns in different orders; use ``field`` to
    pick a column by name.  ``fields`` is as wide as the widest header.  With
    ``keep_empty_files`` a file that has only a header gives one row, whose record
    is missing.
    """
    recs = materialize(records_from_lines(lines), "csv_records")
    first, commas = recs.where(F.col("record_index") == 0), F.length("record") - F.length(F.translate("record", ",", ""))
    width = (first.agg(F.max(commas)).first()[0] or 0) + 1
    count = F.length(F.regexp_replace("record", r'"(?:[^"]++|"")*+"|[^,]', "")) + 1
    header = split_fields(first, width).select("file_name", F.slice("fields", F.lit(1), count).alias("header"))
    data = split_fields(recs.where(F.col("record_index") > 0), width)
    # One header row per file: the lookup grows with the number of files only.
    joined = data.join(header, "file_name", "right" if keep_empty_files else "inner")
    return joined.select("file_name", F.col("record_index").alias("record_no"), "header", "fields", "record")


def field(name: str, na_values: Sequence[str] | None = DEFAULT_NA_VALUES) -> Column:
    """The text of column ``name`` in each parsed record (missing if absent or a missing-value token)."""
    # An absent column has position 0, and there is no field before the first.
    value = F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))
    return _without_tokens(value, na_values)


def _without_tokens(value: Column, na_values: Sequence[str] | None) -> Column:
    return F.when(value.isin(list(na_values)), F.lit(None).cast("string")).otherwise(value) if na_values else value


_INT_RE = r"^[+-]?[0-9]+\z"
_NUM_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"


def is_time(text: Column) -> Column:
    """Whether a text is a real date and time written like 2020-03-05T19:18:50.000Z."""
    return text.rlike(_TIME_RE) & typed(text, T.TimestampNTZType()).isNotNull()


# What a column's type follows from: counts over its texts, missing ones left out.
_FACTS = {
    "present": lambda v: F.count(v),
    "not_int": lambda v: F.count_if(v.isNotNull() & ~(v.rlike(_INT_RE) & v.try_cast("bigint").isNotNull())),
    "not_num": lambda v: F.count_if(~v.rlike(_NUM_RE)),
    "not_time": lambda v: F.count_if(v.isNotNull() & ~is_time(v)),
}


def _type_name(present: int, not_int: int, not_num: int, not_time: int, is_date: bool = False) -> str:
    """'timestamp' for a date column of times only; 'bigint', 'double' or 'string' by what all texts are."""
    if not present:
        return "string"
    if is_date and not not_time:
        return "timestamp"
    return "string" if not_num else "double" if not_int else "bigint"


def _cells(parsed: DataFrame, na_values: Sequence[str]) -> DataFrame:
    """One row per record and header column, missing values as null."""
    value = F.try_element_at("fields", (F.col("ordinal") + 1).cast("int"))
    return parsed.select("file_name", F.posexplode("header").alias("ordinal", "name"), "fields").select(
        "file_name", "ordinal", "name", F.when(~value.isin(list(na_values)), value).alias("v"), F.col("fields").isNotNull().alias("real")
    )


def infer_types(parsed: DataFrame, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Per file and header column: ordinal, name, inferred type and missing count.

    'bigint' when every non-missing field is a base-10 integer that fits 64
    bits, else 'double' when every one is a decimal or exponent number, else
    'string'; a column with no value is 'string'.  Parse with
    ``keep_empty_files`` to have the columns of files without records too.
    """
    value = F.col("v")
    stats = _cells(parsed, na_values).groupBy("file_name", "ordinal", "name").agg(
        F.count_if(F.col("real") & value.isNull()).alias("n_missing"),
        *[_FACTS[k](value).alias(k) for k in ("present", "not_int", "not_num")],
    )
    kind = (
        F.when((F.col("present") == 0) | (F.col("not_num") > 0), F.lit("string"))
        .when(F.col("not_int") > 0, F.lit("double"))
        .otherwise(F.lit("bigint"))
    )
    return stats.select("file_name", F.col("ordinal").cast("int").alias("ordinal"), "name", kind.alias("type"), "n_missing")


def typed_records(
    lines: DataFrame, dates: Sequence[str] = (), na_values: Sequence[str] = DEFAULT_NA_VALUES
) -> tuple[DataFrame, dict[str, str]]:
    """The records of all files as one written table, and the type of each column.

    Columns are matched by header name and typed over all files; one without a
    name is left out.  A column named in ``dates`` becomes a timestamp if all its
    values are times.
    """
    parsed = materialize(parse_csv_lines(lines, keep_empty_files=True), "parsed_records")
    value = F.col("v")
    stats = _cells(parsed, na_values).where("name <> ''").groupBy("name").agg(*[_FACTS[k](value).alias(k) for k in _FACTS])
    types = {}
    for row in sorted(stats.collect(), key=lambda r: r["name"]):
        facts = row.asDict()
        name = facts.pop("name")
        types[name] = _type_name(**facts, is_date=name in dates)
    kinds = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "timestamp": T.TimestampNTZType()}
    schema = T.StructType([T.StructField(name, kinds[kind]) for name, kind in types.items()])
    return materialize(typed_columns(parsed.where("record_no is not null"), schema, na_values), "typed_records"), types


def read_csv_folder(spark: SparkSession, path: str, dates: Sequence[str] = ()) -> DataFrame:
    """One typed table from a folder of CSV files whose headers may differ, with file name and record number."""
    return typed_records(csv_lines(spark, path), dates)[0]


def failing_fields(parsed: DataFrame, schema: str | T.StructType, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Fields that are not what ``schema`` declares: (file_name, record_no, column, value).

    Integers may have spaces around them; times are written like
    2020-03-05T19:18:50.000Z.  Missing fields and text columns never fail.
    """
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    checked = []
    for f in declared.fields:
        text = field(f.name, na_values)
        if isinstance(f.dataType, T.TimestampNTZType):
            right = is_time(text)
        elif isinstance(f.dataType, T.LongType):
            right = F.trim(text).rlike(_INT_RE) & F.trim(text).try_cast("bigint").isNotNull()
        else:
            continue
        checked.append(F.when(text.isNotNull() & ~right, F.struct(F.lit(f.name).alias("column"), text.alias("value"))))
    failing = F.explode(F.filter(F.array(*checked), lambda x: x.isNotNull()))
    return parsed.select("file_name", "record_no", failing.alias("f")).select("file_name", "record_no", "f.column", "f.value")


def typed_columns(parsed: DataFrame, schema: str | T.StructType, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Pick the declared columns from parsed records by header name and convert their types."""
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    # Texts are looked up first, as the conversions name them several times.
    texts = parsed.select("file_name", "record_no", *[field(f.name, None).alias(f"__{n}") for n, f in enumerate(declared.fields)])
    return texts.select(
        "file_name",
        "record_no",
        *[typed(_without_tokens(F.col(f"__{n}"), na_values), f.dataType).alias(f.name) for n, f in enumerate(declared.fields)],
    )
