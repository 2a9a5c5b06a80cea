"""Reading text columns inside Arrow functions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts turned into strings at a time, so that a batch is not held twice.
_SLICE = 256


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The strings of a column, in order; bytes that are not UTF-8 become U+FFFD."""
    for start in range(0, len(column), _SLICE):
        piece = column.slice(start, _SLICE)
        try:
            values = piece.to_pylist()
        except UnicodeDecodeError:
            raw = piece.cast(pa.large_binary()).to_pylist()
            values = [None if x is None else x.decode("utf-8", "replace") for x in raw]
        yield from values


def each_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a column as they are stored, in order."""
    for start in range(0, len(column), _SLICE):
        yield from column.slice(start, _SLICE).cast(pa.large_binary()).to_pylist()


def column(name: str) -> Column:
    """The column with exactly this name, dots and quotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, lengthened until no column has that name (names ignore case)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
