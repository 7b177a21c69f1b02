"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity rather than zero."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(in_range, seconds))


def epoch_hour(instant: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor_div(F.unix_micros(instant), MICROS_PER_HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def format_month(date: Column) -> Column:
    """Format a date as year and month, e.g. `2025-12`."""
    return F.substring_index(date.cast("string"), "-", 2)


def utc_iso(instant: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. `2025-10-01T08:30:00.250000`, omitting a zero fraction."""
    micros = F.unix_micros(instant)
    utc_timestamp = (
        F.lit("1970-01-01").cast("timestamp_ntz")
        + F.expr("INTERVAL 1 MICROSECOND") * micros
    )
    iso_string = F.replace(utc_timestamp.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.rpad(iso_string, len("2025-10-01T08:30:00.250000"), "0")
    return F.when(micros % MICROS_PER_SECOND == 0, iso_string).otherwise(padded)


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict `yyyy-MM-dd` format; return null otherwise."""
    is_well_formed = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_well_formed, text.try_cast("date"))


def explode_periods(date: Column) -> Column:
    """Explode a date into three (`grain`, `period`) rows: day, month and all time."""
    periods = {
        "day": date.cast("string"),
        "month": format_month(date),
        "all": F.lit("all"),
    }
    period_by_grain = F.map_from_arrays(
        F.lit(list(periods)), F.array(*periods.values())
    )
    return F.explode(period_by_grain).alias("grain", "period")
