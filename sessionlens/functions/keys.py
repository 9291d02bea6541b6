"""The session key ``ssid``: ``<visitor>:<site>:<start epoch seconds>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer with an optional sign, as accepted in ssid parts and
# quoted ad codes.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def ssid_parts(ssid: Column) -> Column:
    """All ':'-separated parts of a key, trailing empty parts kept."""
    return F.split(ssid, ":", -1)


def is_valid_ssid(ssid: Column) -> Column:
    """True when the key has exactly three parts and the last two are
    base-10 integers that fit a bigint. NULL keys are not valid."""
    return are_valid_parts(ssid_parts(ssid))


def are_valid_parts(parts: Column) -> Column:
    """The same test for a key that is already split into its parts."""
    site = F.try_element_at(parts, F.lit(2))
    start = F.try_element_at(parts, F.lit(3))
    ok = (
        (F.size(parts) == 3)
        & site.rlike(INTEGER_TEXT)
        & start.rlike(INTEGER_TEXT)
        & site.try_cast("bigint").isNotNull()
        & start.try_cast("bigint").isNotNull()
    )
    return F.coalesce(ok, F.lit(False))


def visitor_of(ssid: Column) -> Column:
    """Text before the first ':' of a key, verbatim."""
    return F.substring_index(ssid, ":", 1)


def site_of(ssid: Column) -> Column:
    """Second part of a key as an int; NULL when it does not fit."""
    return F.try_element_at(ssid_parts(ssid), F.lit(2)).try_cast("int")


def start_of(ssid: Column) -> Column:
    """Third part of a key as a bigint; NULL when it does not fit."""
    return F.try_element_at(ssid_parts(ssid), F.lit(3)).try_cast("bigint")
