"""Date and timestamp functions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tablewright.functions.columns import string_array

# English month names, as they are written in dates such as 'June 5, 2026'.
MONTHS = "January February March April May June July August September October November December".split()

ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
LONG_DATE = rf"({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"

_DATE_FORMS = {
    "iso_time": f"{ISO_DATE}T{_TIME_OF_DAY}{_UTC_OFFSET}",
    "iso_date": ISO_DATE,
    "words": LONG_DATE,
    "epoch_seconds": "[0-9]{10}",
    "epoch_millis": "[0-9]{13}",
}
_HOUR_SECONDS, _DAY_SECONDS = 3_600, 86_400


def date_form(text: Column) -> Column:
    """Return the name of the date format matching the whole string, or NULL. The date itself is not validated."""
    return coalesce(
        *(
            when(text.rlike(rf"^{pattern}\z"), name)
            for name, pattern in _DATE_FORMS.items()
        )
    )


def to_instant(text: Column, format_name: Column) -> Column:
    """Parse a timestamp in the format detected by `date_form`, or return NULL for an invalid date.

    Dates without a time are interpreted as midnight UTC.
    """
    month, day, year = (regexp_extract(text, LONG_DATE, group) for group in (1, 2, 3))
    month_number = array_position(string_array(MONTHS), month)
    return (
        when(format_name == "epoch_seconds", timestamp_seconds(text.try_cast("bigint")))
        .when(format_name == "epoch_millis", timestamp_millis(text.try_cast("bigint")))
        .when(text.startswith("0000-") | text.endswith(", 0000"), None)
        .when(format_name == "iso_time", text.try_cast("timestamp_ltz"))
        .when(format_name == "iso_date", _utc_midnight(text))
        .when(
            format_name == "words",
            _utc_midnight(concat_ws("-", year, month_number, day)),
        )
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(_HOUR_SECONDS)))


def _utc_midnight(date: Column) -> Column:
    return concat(date, lit("T00:00:00Z")).try_cast("timestamp_ltz")
