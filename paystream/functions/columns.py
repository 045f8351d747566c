"""Column expressions: time arithmetic, value parsing, distance, codes.

All expressions are built-in Spark functions, so they stay inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """Start of the Unix epoch as a timestamp without time zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

# Decline reasons kept as they are; anything else becomes "other".
DECLINE_REASON_CODES = ("insufficient_funds", "do_not_honor", "expired_card", "fraud_suspected")

EARTH_RADIUS_KM = 6371.0


def ms_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds to the same instant as UTC wall time."""
    return F.timestamp_add("MILLISECOND", ms, epoch_ntz())


def micros_to_ntz(us: Column) -> Column:
    """Epoch microseconds to the same instant as UTC wall time."""
    return F.timestamp_add("MICROSECOND", us, epoch_ntz())


def ntz_to_ms(ts: Column) -> Column:
    """UTC wall time to epoch milliseconds, independent of the session zone."""
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), ts)


def ntz_to_micros(ts: Column) -> Column:
    """UTC wall time to epoch microseconds, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def ntz_to_seconds(ts: Column) -> Column:
    """UTC wall time to whole epoch seconds (floor)."""
    return F.floor(ntz_to_micros(ts) / F.lit(1_000_000)).cast("bigint")


def window_start_from_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding an epoch-ms time."""
    return ms_to_ntz(ms - F.pmod(ms, F.lit(size_ms)))


def window_start_ntz(ts: Column, size_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window holding a UTC wall time."""
    if size_seconds == 60:
        return F.date_trunc("minute", ts).cast("timestamp_ntz")
    us = ntz_to_micros(ts)
    return micros_to_ntz(us - F.pmod(us, F.lit(size_seconds * 1_000_000)))


def iso_to_ntz(text: Column) -> Column:
    """Parse ISO-8601 text to UTC wall time.

    Text with ``Z`` or an offset is converted to UTC; text without a zone is
    taken as UTC. ``T`` or a blank may separate date and time. Impossible
    times and times without a date give NULL, never an error. The result does not depend on the
    session time zone.
    """
    trimmed = F.trim(text)
    zoned = F.when(trimmed.rlike(r"(Z|z|[+-]\d\d(:?\d\d)?)$"), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    instant = F.when(trimmed.rlike(r"^\d{4}-\d\d?-\d\d?"), zoned).try_cast("timestamp")
    return micros_to_ntz(F.unix_micros(instant))


def parse_amount(text: Column) -> Column:
    """Amount text (a JSON number or numeric string) to decimal(12,2).

    Rounds half away from zero; more than 10 integer digits, or text that is
    not a number, gives NULL.
    """
    return F.trim(text).try_cast("decimal(12,2)")


def parse_double(text: Column) -> Column:
    return F.trim(text).try_cast("double")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km, with the arcsine argument clamped to 1."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def decline_reason_code(reason: Column) -> Column:
    """Map free-text decline reasons to a closed set of codes.

    Lower-cases and trims spaces and tabs at both ends; known codes are kept,
    any other text (empty included) becomes ``other``; NULL stays NULL.
    """
    cleaned = F.lower(F.regexp_replace(reason, r"^[ \t]+|[ \t]+$", ""))
    return (
        F.when(reason.isNull(), F.lit(None).cast("string"))
        .when(cleaned.isin(*DECLINE_REASON_CODES), cleaned)
        .otherwise(F.lit("other"))
    )


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """Ratio as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
