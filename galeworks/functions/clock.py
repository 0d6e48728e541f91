"""Helpers for UTC timestamps, local dates and local months.

Tables store UTC timestamps as ``timestamp_ntz``; days and months use the power grid's local
time zone. Nothing here depends on the session time zone.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    date_part,
    expr,
    floor,
    from_utc_timestamp,
    length,
    lit,
    minute,
    regexp_replace,
    substring,
    substring_index,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    unix_timestamp,
    when,
)

from galeworks.functions import ColumnLike, as_column
from galeworks.functions.text import matches, trim_whitespace

LOCAL_TIMEZONE = "America/Sao_Paulo"
HOUR = timedelta(hours=1)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex patterns for the components of an ISO 8601 timestamp.
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_DATETIME_PATTERN = rf"{ISO_DATE_PATTERN}T\d\d:\d\d:\d\d"
UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def local_today() -> date:
    """Return today's date in the local time zone."""
    return datetime.now(ZoneInfo(LOCAL_TIMEZONE)).date()


def local_midnight_utc(day: date) -> datetime:
    """Return the start of a local day as a naive UTC datetime."""
    return (
        datetime.combine(day, time(), ZoneInfo(LOCAL_TIMEZONE))
        .astimezone(UTC)
        .replace(tzinfo=None)
    )


def utc_literal(moment: datetime) -> Column:
    """Build a UTC timestamp literal. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


@dataclass(frozen=True)
class Period:
    """A half-open UTC time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    @property
    def local_days(self) -> tuple[date, date]:
        """The first and last local dates that overlap the period."""
        first_day, last_day = (
            moment.replace(tzinfo=UTC).astimezone(ZoneInfo(LOCAL_TIMEZONE)).date()
            for moment in (self.start, self.end - timedelta.resolution)
        )
        return first_day, last_day

    def with_lead_in(self, lookback: timedelta) -> "Period":
        """Return the period with its start moved back by ``lookback``."""
        return Period(self.start - lookback, self.end)

    def contains(self, moment: ColumnLike) -> Column:
        """Return whether the timestamp falls within the period."""
        moment = as_column(moment)
        return (moment >= utc_literal(self.start)) & (moment < utc_literal(self.end))


@dataclass(frozen=True, order=True)
class Month:
    """A local calendar month."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"A month must be between 1 and 12, not {self.month}.")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a ``yyyy-MM`` string."""
        year, month = text.split("-")
        return cls(int(year), int(month))

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    def shifted(self, months: int) -> "Month":
        """Return this month offset by ``months``, which may be negative."""
        year, month = divmod(self.year * 12 + self.month - 1 + months, 12)
        return Month(year, month + 1)

    def through(self, end_month: "Month") -> Period:
        """Return the period from this month through ``end_month``, inclusive."""
        return Period(self.start, end_month.shifted(1).start)

    def up_to(self, end_month: "Month") -> list["Month"]:
        """List the months from this one through ``end_month``; empty if that is earlier."""
        num_months = (
            (end_month.year - self.year) * 12 + end_month.month - self.month + 1
        )
        return [*map(self.shifted, range(num_months))]

    @property
    def slug(self) -> str:
        """The month formatted as ``yyyy_MM``, for use in dataset names."""
        return str(self).replace("-", "_")

    @property
    def start(self) -> datetime:
        """The start of the month, in UTC."""
        return local_midnight_utc(date(self.year, self.month, 1))

    @property
    def period(self) -> Period:
        """The period covering the whole month."""
        return self.through(self)

    @property
    def last_hour(self) -> datetime:
        """The start of the month's last hour, in UTC."""
        return self.period.end - HOUR


def epoch_seconds(moment: ColumnLike) -> Column:
    """Convert to whole epoch seconds. Spark applies no time zone to a ``timestamp_ntz`` here."""
    return unix_timestamp(as_column(moment).cast("timestamp_ntz"))


def from_epoch_seconds(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return expr(EPOCH) + as_column(seconds).cast("interval second")


def to_utc_ntz(moment: ColumnLike) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return expr(EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        as_column(moment)
    )


def add_hours(moment: ColumnLike, hours: int) -> Column:
    """Add ``hours``, which may be negative, to a timestamp."""
    return as_column(moment) + expr(f"INTERVAL '{hours}' HOUR")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("interval hour").cast("bigint")


def is_full_hour(moment: ColumnLike) -> Column:
    """Return whether the timestamp is exactly on the hour, to sub-second precision."""
    moment = as_column(moment)
    return (minute(moment) == 0) & (date_part(lit("second"), moment) == 0)


def local_to_utc(local_ts: ColumnLike) -> Column:
    """Convert a local wall-clock time to UTC, with second precision.

    Converting via epoch seconds lets Spark resolve the time zone once instead of once per row.
    """
    local_as_utc = timestamp_seconds(epoch_seconds(local_ts))
    return from_epoch_seconds(
        unix_seconds(to_utc_timestamp(local_as_utc, LOCAL_TIMEZONE))
    )


def local_day(moment: ColumnLike) -> Column:
    """Return the local date of a UTC timestamp."""
    local_ts = from_utc_timestamp(
        timestamp_seconds(epoch_seconds(moment)), LOCAL_TIMEZONE
    )
    return date_from_unix_date(
        floor(unix_seconds(local_ts) / SECONDS_PER_DAY).cast("int")
    )


def local_month(moment: ColumnLike) -> Column:
    """Return the local month of a UTC timestamp, as the date of its first day."""
    return trunc(local_day(moment), "month")


def format_month(day: ColumnLike) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(as_column(day).cast("string"), "-", 2)


def month_start(month: ColumnLike) -> Column:
    """Return the UTC start of a local month, given the date of its first day."""
    return local_to_utc(as_column(month).cast("timestamp_ntz"))


def month_last_hour(month: ColumnLike) -> Column:
    """Return the UTC start of a local month's last hour, given the date of its first day."""
    return add_hours(month_start(add_months(as_column(month), 1)), -1)


def format_iso_utc(moment: ColumnLike) -> Column:
    """Format a UTC timestamp as ISO 8601, e.g. ``2026-09-03T00:00:00+00:00``."""
    return concat(translate(as_column(moment).cast("string"), " ", "T"), lit("+00:00"))


def parse_timestamp(text: ColumnLike, pattern: str) -> Column:
    """Parse an ISO-like string as ``timestamp_ntz``; null if invalid or not matching ``pattern``."""
    return when(matches(text, pattern), as_column(text)).try_cast("timestamp_ntz")


def parse_iso_instant(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional ``Z`` or offset into a UTC timestamp."""
    text = as_column(text)
    naive_ts = substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = when(length(text) > 20, substring(text, 20, 6)).otherwise("0:00")
    return when(
        matches(text, f"{ISO_DATETIME_PATTERN}(?:Z|{UTC_OFFSET_PATTERN})?"),
        naive_ts - offset.try_cast("interval hour to minute"),
    )


def parse_day(text: ColumnLike) -> Column:
    """Parse a ``dd/MM/yyyy`` or ``yyyy-MM-dd`` date; null for invalid dates or other formats."""
    iso_date = regexp_replace(
        trim_whitespace(text), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1"
    )
    return when(matches(iso_date, ISO_DATE_PATTERN), iso_date).try_cast("date")
