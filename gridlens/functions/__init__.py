"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that denotes a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), an optional exponent, blanks around it allowed.
# 'NaN', 'Infinity', 'n/a', '--' and the like do not match.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

ISO_DATE = "yyyy-MM-dd"
MONTH_KEY = "yyyy-MM"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, in binary floating point.

    Scales, rounds to the nearest integer (ties to even) and unscales, which is
    what NumPy-style rounding does; ``F.round`` rounds half up instead.
    """
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


_TENTHS = 1e4


def exact_sums(x) -> tuple[Column, Column]:
    """Two aggregates that together hold the exact sum of ``x``, whatever the summation order.

    Values below a billion with at most 4 decimals are added as whole ten-thousandths, in
    integers that hold totals up to 9e14; all others as decimals.  ``exact_total`` joins the two; both can be
    summed again first.
    """
    x = col(x)
    tenths = F.rint(x * F.lit(_TENTHS))
    short = (tenths / F.lit(_TENTHS) == x) & (F.abs(x) < 1e9)
    return F.sum(F.when(short, tenths.cast("long"))), F.sum(F.when(~short, x.try_cast("decimal(38,16)")))


def exact_total(short: Column, long: Column, count=1) -> Column:
    """The sum held by a pair of ``exact_sums``, divided by ``count``; null when both are null."""
    count = F.lit(count) if isinstance(count, int) else count
    both = (F.coalesce(short, F.lit(0.0)) / F.lit(_TENTHS) + long.cast("double"))
    return F.coalesce(F.try_divide(both, count), F.try_divide(short, count * F.lit(_TENTHS)))


def mean_exact(x) -> Column:
    """Mean of the non-null values of ``x``, independent of how Spark splits the rows.

    Null when every value is null.
    """
    return exact_total(*exact_sums(x), F.count(col(x)))


def rounded_mean(x, digits: int = 2) -> Column:
    """``mean_exact`` rounded half to even at ``digits`` decimals."""
    return rnd(mean_exact(x), digits)


MAX_DOUBLE = 1.7976931348623157e308


def parse_number(c) -> Column:
    """The number a text denotes, or null ('n/a', '--', 'NaN', '', 'x'); a number too
    large for a double is null rather than infinite."""
    c = col(c)
    d = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(d) <= F.lit(MAX_DOUBLE)), d)


def parse_whole(c) -> Column:
    """A unit id: the number a text denotes when it is whole ('2.0' is 2), else null."""
    d = parse_number(c)
    return F.when(d == F.floor(d), d.try_cast("long"))


def try_iso_date(c) -> Column:
    """An ISO ``YYYY-MM-DD`` text as a date, null when it is not one."""
    return F.try_to_date(col(c), ISO_DATE)


def iso_date_or_fail(c) -> Column:
    """An ISO date; a non-null text that is not one fails the whole job."""
    c = col(c)
    parsed = try_iso_date(c)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable period: "), c))).otherwise(parsed)


def day_text(c) -> Column:
    """A date as 'YYYY-MM-DD' text."""
    return F.date_format(col(c), ISO_DATE)


def month_key(c) -> Column:
    """The 'YYYY-MM' month of a date."""
    return F.date_format(col(c), MONTH_KEY)


def offline(outage="outage") -> Column:
    """A row is offline when its outage is positive, partial outages included."""
    return col(outage) > 0


def online(outage="outage") -> Column:
    """A row is online when its outage is exactly zero; null and negative are neither."""
    return col(outage) == 0


def severity_band(pct="percentOutage") -> Column:
    """'hi' from 50 %, 'mid' from 10 %, 'lo' from 0 %, null below 0 or when null."""
    p = col(pct)
    return F.when(p >= 50, "hi").when(p >= 10, "mid").when(p >= 0, "lo")


def share_pct(part, whole, digits: int) -> Column:
    """``part / whole * 100`` rounded half to even; null when part is null."""
    return rnd(F.try_divide(col(part), col(whole)) * F.lit(100.0), digits)


def first_in_order(*order) -> Column:
    """The smallest struct of ``order`` (ascending, nulls first), as one aggregate.

    Used to pick "the first row in order of ..." per group without a sort.
    """
    return F.min(F.struct(*[col(c) for c in order]))


def sum_exact(x) -> Column:
    """Sum of the non-null values of ``x``, independent of partitioning; null when all are null."""
    return exact_total(*exact_sums(x))


def banded_columns(columns) -> list[str]:
    """Columns a severity band applies to: percentOutage and any column whose name
    contains 'pct' or 'contribution'."""
    return [c for c in columns if c == "percentOutage" or "pct" in c or "contribution" in c]


def with_severity_bands(df):
    """Add ``<column>_band`` beside every percentage column of a result."""
    for c in banded_columns(df.columns):
        df = df.withColumn(f"{c}_band", severity_band(c))
    return df


def first_value_nulls_first(c) -> Column:
    """The value of ``c`` on the first row in ascending order of ``c`` with nulls first
    (whatever later sort keys decide): null if any row's value is null, else the
    smallest.  A plain hash aggregation, unlike an aggregate over a struct."""
    c = col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))
