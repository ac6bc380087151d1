"""Column expressions shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation. Exact decimal steps are done in integer units: a share of
DECIMAL(10,5) becomes a count of 0.00001 units, and truncation toward zero
is integer division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewpay.config import OPEN_DATE, RULES, Rules, Span

SHARE_TYPE = "decimal(10,5)"
MEASURE_TYPE = "decimal(25,10)"
MONEY_TYPE = "decimal(12,2)"

# 0.00001 units per share point, as a multiplier back to DECIMAL(10,5).
_SHARE_UNIT = Decimal("0.00001")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(c: str | Column) -> Column:
    """Trimmed text read as an INT when it is all digits and fits, else NULL."""
    t = F.trim(col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def parse_month_day_year(c: str | Column) -> Column:
    """Parse ``M/d/yyyy`` text (one- or two-digit month and day, four-digit
    year) into a DATE; anything else, impossible dates included, gives NULL."""
    t = col(c)
    return F.when(
        t.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.try_to_date(t, "M/d/yyyy"),
    )


def is_live(c: str | Column = "removed_date") -> Column:
    return col(c) == F.lit(OPEN_DATE)


def share_units(c: str | Column = "share") -> Column:
    """A DECIMAL(10,5) share as a BIGINT count of 0.00001 units (exact)."""
    return (col(c) * F.lit(100000)).cast("bigint")


def units_to_share(c: str | Column) -> Column:
    """Inverse of ``share_units``; exact, as the multiplier is a power of ten."""
    return (col(c).cast("decimal(20,0)") * F.lit(_SHARE_UNIT)).cast(SHARE_TYPE)


def truncate_decimal(c: str | Column, scale: int, precision: int = 12) -> Column:
    """Reduce a decimal to ``scale`` digits by truncating toward zero."""
    x = col(c)
    reduced = F.when(x >= 0, F.floor(x, F.lit(scale))).otherwise(F.ceil(x, F.lit(scale)))
    return reduced.cast(f"decimal({precision},{scale})")


def is_placeholder(c: str | Column = "employee_id", rules: Rules = RULES) -> Column:
    return col(c).contains(rules.placeholder_marker)


def set_number(txn_id: str | Column = "txn_id", employee_id: str | Column = "employee_id") -> Column:
    """Characters 11 to 18 of the transaction id followed by the employee id."""
    return F.concat(F.substring(col(txn_id).cast("string"), 11, 8), col(employee_id))


def pad_short_store(c: str | Column) -> Column:
    """Left-pad store text shorter than four characters with zeros; longer
    text is kept whole (``lpad`` alone would cut it)."""
    x = col(c)
    return F.when(F.length(x) < 4, F.lpad(x, 4, "0")).otherwise(x)


def period_code(name: str | Column = "name") -> Column:
    """Characters 16-17 of the trimmed period name, zero-padded to four."""
    return F.lpad(F.substring(F.trim(col(name)), 16, 2), 4, "0")


def span_dates(spark: SparkSession, span: Span, name: str = "work_date") -> DataFrame:
    """One row per date of the span. Its size is fixed by the span's length,
    so joins may broadcast it."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(span.start), F.lit(span.end))).alias(name)
    )


def explode_days(start: Column, end_exclusive: Column, span: Span) -> Column:
    """Dates of ``[start, end_exclusive)`` clipped to the span, as an array
    to explode. Turns a validity range join into an equi-join on the date;
    the clip bounds each array by the span's length."""
    lo = F.greatest(start, F.lit(span.start))
    hi = F.least(F.date_sub(end_exclusive, 1), F.lit(span.end))
    known = start.isNotNull() & end_exclusive.isNotNull()
    return F.when(known & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def span_array(span: Span) -> Column:
    """All dates of the span as an array literal, to explode against a
    table instead of a cross join."""
    return F.sequence(F.lit(span.start), F.lit(span.end))


def explode_days_inclusive(start: Column, end_inclusive: Column, span: Span) -> Column:
    """Dates of ``[start, end_inclusive]`` clipped to the span. A NULL bound
    covers no date (``least`` alone would skip the NULL)."""
    lo = F.greatest(start, F.lit(span.start))
    hi = F.least(end_inclusive, F.lit(span.end))
    known = start.isNotNull() & end_inclusive.isNotNull()
    return F.when(known & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def q2(c: str | Column, precision: int = 12) -> Column:
    """Money reduced to two decimals by truncation toward zero."""
    return truncate_decimal(c, 2, precision)


def half_up2(col: str | Column, precision: int = 12) -> Column:
    """Round to two decimals, halves away from zero."""
    value = F.col(col) if isinstance(col, str) else col
    return F.round(value, 2).cast(f"decimal({precision},2)")


def in_time(at: Column, day: Column) -> Column:
    """Whether something came in before the second midnight after its day."""
    return at < F.date_add(day, 2).cast("timestamp_ntz")
