"""Hour and date labels from epoch seconds, independent of the session time zone.

An epoch second is turned into a zone-free wall-clock timestamp
(TIMESTAMP_NTZ), shifted into the wanted zone with ``convert_timezone``, and
printed by casting to text. None of these steps consults
``spark.sql.session.timeZone``, so a label never changes with the machine or
session that runs the job, and daylight-saving gaps are those of ``tz``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(epoch_s: Column, tz: str = "UTC") -> Column:
    """Local wall-clock TIMESTAMP_NTZ in ``tz`` of an epoch second."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    utc = F.timestamp_add("SECOND", epoch_s, epoch)
    if tz == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def hour_label(epoch_s: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:00`` of the hour in ``tz`` that holds an epoch second."""
    text = wall_clock(epoch_s, tz).cast("string")
    return F.concat(F.substring(text, 1, 13), F.lit(":00"))


def date_label(epoch_s: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the day in ``tz`` that holds an epoch second."""
    return F.substring(wall_clock(epoch_s, tz).cast("string"), 1, 10)


def date_of_hour(hour: Column) -> Column:
    """The date part of an hour label."""
    return F.substring(hour, 1, 10)


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a TIMESTAMP (an instant), floored to the second."""
    return F.unix_seconds(ts)
