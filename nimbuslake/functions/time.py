"""Time handling with an explicit zone.

Epoch seconds are turned into local wall-clock values through TIMESTAMP_NTZ
arithmetic and ``convert_timezone``, so results never depend on the session
time zone. Instants are compared as epochs, never as local text, because
local text repeats when clocks go back.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbuslake import DEFAULT_TZ

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _timestampadd(unit: str, amount: Column) -> Column:
    return F.timestamp_add(unit, amount, F.expr(_NTZ_EPOCH))


def epoch_to_local_ntz(epoch_seconds, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of an epoch-seconds column in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _timestampadd("SECOND", _col(epoch_seconds)))


def epoch_to_local_text(epoch_seconds, tz: str = DEFAULT_TZ) -> Column:
    """Local time text ``yyyy-MM-dd HH:mm:ss``; NULL stays NULL."""
    return epoch_to_local_ntz(epoch_seconds, tz).cast("string")


def local_day(epoch_seconds, tz: str = DEFAULT_TZ) -> Column:
    return epoch_to_local_ntz(epoch_seconds, tz).cast("date")


def local_hour(epoch_seconds, tz: str = DEFAULT_TZ) -> Column:
    return F.hour(epoch_to_local_ntz(epoch_seconds, tz)).cast("int")


def instant_to_local_ntz(ts, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time of a TIMESTAMP instant, independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _timestampadd("MICROSECOND", F.unix_micros(_col(ts))))


def instant_local_date(ts, tz: str = DEFAULT_TZ) -> Column:
    return instant_to_local_ntz(ts, tz).cast("date")


def instant_epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a TIMESTAMP, truncated toward the past."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def local_text_to_epoch(text, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds of zone-less local text such as ``2026-03-01T00:10:59``.

    Text that is not a valid time gives NULL instead of failing the job."""
    local = _col(text).try_cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    return F.timestamp_diff("SECOND", F.expr(_NTZ_EPOCH), utc).cast("bigint")


def epoch_to_timestamp(epoch_seconds) -> Column:
    """Epoch seconds as a TIMESTAMP instant (for event-time windows and watermarks)."""
    return F.timestamp_seconds(_col(epoch_seconds))


def landed_later_than(dt: Column, seconds: int) -> Column:
    """Whether ``landed_at`` is more than ``seconds`` after the epoch time ``dt``, to the microsecond."""
    return F.unix_micros("landed_at") - dt * 1_000_000 > seconds * 1_000_000
