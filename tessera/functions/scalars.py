"""Column expressions used across the operators.

Undefined results are SQL NULL, never NaN or infinity: ANSI mode raises on a
division by zero, so divisions and logs are guarded here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F



def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Unicode White_Space characters, trimmed by ``unicode_trim``.
_WHITE_SPACE = (
    "\\u0009\\u000A\\u000B\\u000C\\u000D\\u0020\\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(c: str | Column, positive: str) -> Column:
    """1 where the value equals ``positive``, else 0 (missing values give 0)."""
    return col(c).eqNullSafe(F.lit(positive)).cast("int")


def is_not(c: str | Column, value) -> Column:
    """Inequality that keeps missing values (``IS DISTINCT FROM``)."""
    return ~col(c).eqNullSafe(F.lit(value))


def datetime_parts(ts: str | Column, parts: Sequence[str] = ("hour", "day", "month", "year")) -> dict[str, Column]:
    """Hour, day of month, month and year of a timestamp, as int columns."""
    fns = {"hour": F.hour, "day": F.dayofmonth, "month": F.month, "year": F.year}
    return {p: fns[p](col(ts)).cast("int") for p in parts}


def interaction(cols: Sequence[str | Column], sep: str = "_") -> Column:
    """Categories joined by ``sep``; missing if any part is missing (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col(c))
    return F.concat(*pieces)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den``; missing when the denominator is zero or missing."""
    return F.when(col(den) != 0, col(num) / col(den))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end``; negative when ``end`` is earlier."""
    return micros_between(start, end) / F.lit(3.6e9)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", _ntz_epoch(), col(ts))


def sqrt_transform(c: str | Column) -> Column:
    """Square root; missing for negative values."""
    return F.when(col(c) >= 0, F.sqrt(col(c)))


def log_transform(c: str | Column) -> Column:
    """Natural log (not log1p); missing for values that are not positive."""
    return F.when(col(c) > 0, F.log(col(c)))


def unicode_trim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode White_Space characters."""
    return F.regexp_replace(col(c), f"^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$", "")


def contains_literal(c: str | Column, fragment: str) -> Column:
    """Case-sensitive literal substring test; missing text gives missing."""
    return F.instr(col(c), fragment) > 0


def spread_hash(key: str | Column) -> Column:
    """Fibonacci hash of a 64-bit key as an unsigned value: ``key * 11400714819323198485 mod 2^64``.

    Multiplying by an odd constant is a bijection on 64-bit integers, so
    distinct keys get distinct hashes; it spreads dense ids evenly and gives a
    reproducible sample order.
    """
    def dec(v: int) -> Column:
        return F.lit(str(v)).cast("decimal(38,0)")

    const = 11400714819323198485
    two32, two64 = dec(2**32), dec(2**64)
    c_lo, c_hi = dec(const % 2**32), dec(const // 2**32)
    # The full product overflows decimal(38), so multiply in 32-bit halves.
    u = F.pmod(col(key).cast("decimal(38,0)"), two64)
    a_lo = F.pmod(u, two32)
    a_hi = F.floor(u / two32).cast("decimal(38,0)")
    cross = F.pmod(a_hi * c_lo + a_lo * c_hi, two32)
    return F.pmod(a_lo * c_lo + cross * two32, two64).cast("decimal(20,0)")
