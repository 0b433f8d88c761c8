"""Calendar expressions in UTC, independent of the session time zone, and log-time parsing.

Timestamps are instants; the calendar parts below are computed from microseconds
since the epoch, so a report gives the same days and months whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# English month names, January first; a report shows these regardless of locale.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# A log time: year-month-day with 1-2 digit month and day, optionally a space and
# hour:minute:second with 1-2 digits each and a decimal fraction.
LOG_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def truncate_micros(ts: Column | str, unit_micros: int) -> Column:
    """Instant truncated to a multiple of ``unit_micros`` since the epoch (hours, minutes...)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour(ts: Column | str) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def month_name(month_number: Column | str) -> Column:
    """English month name of a month number 1-12; null otherwise."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = _col(month_number)
    return F.when(m.between(1, 12), F.element_at(names, m))


def months_apart(earlier: Column, later: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later`` (dates)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark has no let-expression; without this, every use of an intermediate value
    inside a larger expression re-evaluates it (here: a regular-expression
    replace and a split).
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_log_time(text: Column | str) -> Column:
    """Parse a log time string as a UTC instant; null when it is not a real date and time.

    White space around the value is ignored.  Dates such as 2017-02-30, hours above
    23 and minutes or seconds above 59 are invalid.  Fractions beyond microseconds
    are truncated.  One regular-expression test checks the shape; the fields are
    then cut apart with a single split and checked with integer casts.
    """

    def from_parts(parts: Column) -> Column:
        has_time = F.size(parts) == 6

        def field(i: int) -> Column:
            return F.element_at(parts, i).cast("int")

        hour = F.when(has_time, field(4)).otherwise(F.lit(0))
        minute = F.when(has_time, field(5)).otherwise(F.lit(0))
        sec_text = F.when(has_time, F.element_at(parts, 6)).otherwise(F.lit("0"))
        whole = F.substring_index(sec_text, ".", 1)
        fraction = F.when(
            F.instr(sec_text, ".") > 0, F.substring(F.substring_index(sec_text, ".", -1), 1, 6)
        ).otherwise(F.lit("0"))
        seconds = F.concat(whole, F.lit("."), fraction).cast("decimal(8,6)")
        valid_clock = (hour <= 23) & (minute <= 59) & (whole.cast("int") <= 59)
        ts = F.try_make_timestamp(field(1), field(2), field(3), hour, minute, seconds, F.lit("UTC"))
        return F.when(valid_clock, ts)

    def from_trimmed(s: Column) -> Column:
        return F.when(s.rlike(LOG_TIME_PATTERN), _bind(F.split(s, "[-: ]"), from_parts))

    return _bind(F.regexp_replace(_col(text), r"^\s+|\s+$", ""), from_trimmed)
