"""Exact money arithmetic: revenue is summed in cents, returned as double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.schemas import CENTS

# Larger amounts count as this much: sums of a million of them still fit DECIMAL(38, 2).
LARGEST = 1e30


def cents(revenue: Column) -> Column:
    """A revenue double as an exact DECIMAL(38, 2), within -LARGEST to LARGEST."""
    return F.greatest(F.least(revenue, F.lit(LARGEST)), F.lit(-LARGEST)).cast(CENTS)


def sum_cents(revenue: Column) -> Column:
    """Exact sum of revenue doubles, as DECIMAL(38, 2); 0 for no rows."""
    return F.coalesce(F.sum(cents(revenue)), F.lit(0).cast(CENTS))


def as_money(total: Column) -> Column:
    """An exact cent total back to double."""
    return total.cast("double")


def round_half_up(x: Column, scale: int) -> Column:
    """Round half-up to ``scale`` places, keeping NULL.

    Spark rounds a double through its shortest decimal text, so a double
    such as 2.675 rounds as written, to 2.68."""
    return F.round(x, scale)
