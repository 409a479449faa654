"""Date expressions."""

from pyspark.sql import Column, functions as F

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def month_start(col: Column) -> Column:
    """First day of the month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(col, "month")


def utc_date(stamp: Column) -> Column:
    """The stamp's calendar date in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(stamp) / 86400).cast("int"))


def parse_iso_date(text: Column) -> Column:
    """An ISO yyyy-mm-dd calendar date, or NULL when the text is not one
    (2021-13-45 and 2022-02-30 are rejected)."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
