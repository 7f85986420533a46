"""Strict parsing of the card feed's text times and dates."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CARD_DATE_FORMAT = "yyyy-MM-dd"


def parse_time_strict(col: Column, fmt: str = CARD_TIME_FORMAT) -> Column:
    """Timestamp from text in exactly ``fmt``; anything else is null.

    ``try_to_timestamp`` alone accepts some near misses, so the text is
    also required to print back to itself.
    """
    ts = F.try_to_timestamp(col, F.lit(fmt))
    return F.when(F.date_format(ts, fmt) == col, ts)


def parse_card_time(col: Column) -> Column:
    """The card feed's ``trans_date_trans_time`` as a UTC timestamp."""
    return parse_time_strict(col, CARD_TIME_FORMAT)


def parse_date_strict(col: Column, fmt: str = CARD_DATE_FORMAT) -> Column:
    """Date from text in exactly ``fmt``; impossible dates are null."""
    d = F.try_to_date(col, fmt)
    return F.when(F.date_format(d, fmt) == col, d)


def utc_literal(instant: datetime) -> Column:
    """A timestamp literal that means the same instant on every machine.

    A datetime without time zone is taken as UTC; Spark itself would read it in
    the machine's zone.
    """
    aware = instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((aware - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))
