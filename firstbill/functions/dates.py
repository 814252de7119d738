"""Column expressions for dates and timezone-naive timestamps (``timestamp_ntz``).

Stores record local time without a time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert
such values through the session time zone, which shifts those in a daylight-saving gap. These functions avoid that.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    datediff,
    day,
    expr,
    format_string,
    lit,
    minute,
    month,
    second,
    substring,
    substring_index,
    timestamp_seconds,
    translate,
    when,
)

_DAY_AND_MONTH = "[0-9]{2}/[0-9]{2}/"
_YEAR = "(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"


def _to_iso_date(text: Column, year: Column) -> Column:
    return concat_ws("-", year, substring(text, 4, 2), substring(text, 1, 2))


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``dd/MM/yyyy`` format. Return null for invalid input."""
    iso = _to_iso_date(text, substring(text, 7, 4))
    return when(text.rlike(rf"\A{_DAY_AND_MONTH}{_YEAR}\z"), iso.try_cast("date"))


def parse_short_date(text: Column) -> Column:
    """Parse a date in strict ``dd/MM/yy`` format, assuming years 2000-2099. Return null for invalid input."""
    iso = _to_iso_date(text, concat(lit("20"), substring(text, 7, 2)))
    return when(text.rlike(rf"\A{_DAY_AND_MONTH}[0-9]{{2}}\z"), iso.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp in strict ``dd/MM/yyyy HH:mm:ss.SSS`` format. Return null for invalid input."""
    iso = concat(_to_iso_date(text, substring(text, 7, 4)), substring(text, 11, 13))
    return when(
        text.rlike(rf"\A{_DAY_AND_MONTH}{_YEAR} {_TIME}\z"),
        iso.try_cast("timestamp_ntz"),
    )


def format_instant(moment: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm:ss.SSS``."""
    milliseconds = (F.extract(lit("SECOND"), moment) * 1000).cast("int") % 1000
    parts = (
        extract(moment) for extract in (day, month, F.year, F.hour, minute, second)
    )
    return format_string("%02d/%02d/%04d %02d:%02d:%02d.%03d", *parts, milliseconds)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``moment``."""
    return lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def one_hour() -> Column:
    return expr("INTERVAL 1 HOUR")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + one_hour() * F.hour(moment)


def run_stamp(hour: Column) -> Column:
    """Return the ``yyyyMMdd_HH`` timestamp of the run that loads ``hour``, which executes in the following hour."""
    date_and_hour = substring_index((hour + one_hour()).cast("string"), ":", 1)
    return translate(date_and_hour, " -", "_")


def days_overdue(arrears_start: Column, as_of: date) -> Column:
    return datediff(lit(as_of), arrears_start)


def as_event_time(moment: Column) -> Column:
    """Interpret a timezone-naive timestamp as UTC, since watermarks do not support ``timestamp_ntz``."""
    return timestamp_seconds(
        (moment - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    )
