"""Scalar column helpers used across jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time with a UTC offset ('Z', '+01:00', '-05:00'), optional fraction.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# The rarer forms: no seconds, up to nine fraction digits, offsets like '+0100' and '+01'.
ISO_RARE = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]"
ENDS_WITH_OFFSET = r"T.*(Z|[+-]\d{2}(:?\d{2})?)$"


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset to a UTC timestamp; absent or unreadable text gives null."""
    c = F.col(c) if isinstance(c, str) else c
    rare = F.when(c.rlike(ENDS_WITH_OFFSET), F.try_to_timestamp(c, F.lit(ISO_RARE)))
    return F.coalesce(F.try_to_timestamp(c, F.lit(ISO_WITH_OFFSET)), rare)


def utc_days_crossed(start: Column, end: Column) -> Column:
    """Calendar midnights (UTC session) crossed from start to end: 1 Jan 23:59 to 4 Jan 00:01 is 3."""
    return F.datediff(F.to_date(end), F.to_date(start))


def event_label(start: Column, name: Column) -> Column:
    """'MM/dd/yyyy name' from the UTC start date; null if either part is null."""
    return F.concat(F.date_format(start, "MM/dd/yyyy"), F.lit(" "), name)


def team_label(team_name: Column, organization: Column) -> Column:
    """'team name - organisation'; null if either part is null."""
    return F.concat(team_name, F.lit(" - "), organization)


def display_time(c: Column) -> Column:
    """'4 Oct 2025, 5:00 AM' rendering of a UTC timestamp; null stays null."""
    return F.date_format(c, "d MMM yyyy, h:mm a")
