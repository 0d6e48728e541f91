"""Default date ranges for queries when the caller does not specify any."""

from datetime import UTC, date, datetime

from galeworks.functions.clock import Month

OOT_MONTH = Month(2026, 8)
MONITORED_MONTH = Month(2026, 9)
INGEST_MONTH = Month(2026, 11)
BACKFILL_FIRST = Month(2026, 1)
BACKFILL_LAST = Month(2026, 12)
WINDOW_FIRST_DAY = date(2026, 10, 1)
WINDOW_LAST_DAY = date(2026, 10, 4)
DECIDED_AT = datetime(2026, 9, 3, tzinfo=UTC)
SEED = 42

# Fixed as-of date, so that query results don't depend on the system clock.
AS_OF = date(2027, 1, 1)
