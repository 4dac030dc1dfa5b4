"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double is NULL or NaN (providers use both for 'no value')."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that aggregates and comparisons treat it as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def delivery_rank(pulled_at: str | Column = "pulled_at", batch_id: str | Column = "batch_id") -> Column:
    """One orderable number per delivery: later ``pulled_at`` wins, then larger ``batch_id``.

    The pair is packed into a DECIMAL(38,0) (microseconds * 10^20 + batch id shifted
    to be non-negative). A decimal is a fixed-width aggregation buffer, so
    ``max_by(value, delivery_rank())`` runs as a hash aggregate with map-side
    combining, where a struct ordering would force a sort-based aggregate.
    """
    micros = F.unix_micros(col_of(pulled_at)).cast("decimal(38,0)")
    shifted_batch = col_of(batch_id).cast("decimal(20,0)") + F.expr("CAST(9223372036854775808 AS DECIMAL(20,0))")
    return (micros * F.expr("CAST(100000000000000000000 AS DECIMAL(21,0))") + shifted_batch).cast(
        "decimal(38,0)"
    )


def month_index(d: str | Column) -> Column:
    """12 * year + month: months between two dates ignoring the day."""
    d = col_of(d)
    return F.year(d) * 12 + F.month(d)


def whole_months_between(start: str | Column, end: str | Column) -> Column:
    """Largest m with ``add_months(start, m)`` on or before end: whole months completed.

    Adding months clamps to the month's last day, so 31 January plus one month is
    29 February and counts as one month on that day.
    """
    start, end = col_of(start), col_of(end)
    m = month_index(end) - month_index(start)
    return F.when(F.add_months(start, m) <= end, m).otherwise(m - 1)


def to_decimal_half_up(c: str | Column, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` places and cast; NULL and NaN give NULL."""
    c = nan_to_null(c)
    return F.round(c.try_cast("decimal(38,18)"), scale).try_cast(f"decimal({precision},{scale})")


def sigmoid(margin: str | Column) -> Column:
    """Logistic function 1 / (1 + exp(-margin)); IEEE doubles saturate to 0 or 1 without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(margin)))


def sign_int(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c > 0, F.lit(1)).when(c < 0, F.lit(-1)).otherwise(F.lit(0))


def parse_partial_date_start(text: str) -> str:
    """First day covered by a partial date: ``1990`` -> 1990-01-01, ``2020-06`` -> 2020-06-01."""
    parts = text.strip().split("-")
    year = int(parts[0])
    month = int(parts[1]) if len(parts) > 1 else 1
    day = int(parts[2]) if len(parts) > 2 else 1
    return f"{year:04d}-{month:02d}-{day:02d}"


def parse_partial_date_end(text: str) -> str:
    """Last day covered by a partial date: ``1990`` -> 1990-12-31, ``2020-06`` -> 2020-06-30."""
    import calendar

    parts = text.strip().split("-")
    year = int(parts[0])
    if len(parts) == 1:
        return f"{year:04d}-12-31"
    month = int(parts[1])
    if len(parts) == 2:
        return f"{year:04d}-{month:02d}-{calendar.monthrange(year, month)[1]:02d}"
    return f"{year:04d}-{month:02d}-{int(parts[2]):02d}"
