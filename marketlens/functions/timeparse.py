"""Text-to-instant parsing for the layouts found in the raw tables.

Every parser picks one pattern per value by its length and separator and parses
it with an explicit zone, so the instant never depends on the session time
zone.  Impossible dates (``2024-02-30``, ``0000-00-00``) and any layout not
listed give null.  Calendar labels (day, week, month) are taken from the UTC
instant through whole-day arithmetic, again independent of the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "yyyy-MM-dd HH:mm:ssXXX"
_TEE = "yyyy-MM-dd'T'HH:mm:ssXXX"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _parse(text: Column, layouts: set[str]) -> Column:
    """Parse ``text`` in one of the allowed layouts, choosing the pattern by length and
    separator so that each value is parsed once.  Layout names:

    ``date``        ``YYYY-MM-DD`` (midnight UTC)
    ``space``       ``YYYY-MM-DD HH:MM:SS`` (UTC)
    ``space_zone``  ``YYYY-MM-DD HH:MM:SS`` then ``Z`` or ``+HH:MM``/``-HH:MM``
    ``t``           ``YYYY-MM-DDTHH:MM:SS`` (UTC)
    ``t_z``         ``YYYY-MM-DDTHH:MM:SSZ``
    ``t_zone``      ``YYYY-MM-DDTHH:MM:SS`` then ``Z`` or ``+HH:MM``/``-HH:MM``

    Every pattern carries an explicit zone, so no session time zone is involved;
    impossible dates and wrong digit counts give null.
    """
    n = F.length(text)
    sep = F.substring(text, 11, 1)
    zoned = (n == 20) | (n == 25)
    out = None

    def branch(cond: Column, value: Column) -> None:
        nonlocal out
        out = F.when(cond, value) if out is None else out.when(cond, value)

    if "date" in layouts:
        branch(n == 10, F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00Z")), F.lit(_SPACE)))
    if "space" in layouts:
        branch((n == 19) & (sep == " "), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_SPACE)))
    if "space_zone" in layouts:
        branch(zoned & (sep == " "), F.try_to_timestamp(text, F.lit(_SPACE)))
    if "t" in layouts:
        branch((n == 19) & (sep == "T"), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_TEE)))
    if "t_zone" in layouts:
        branch(zoned & (sep == "T"), F.try_to_timestamp(text, F.lit(_TEE)))
    elif "t_z" in layouts:
        branch((n == 20) & (sep == "T") & text.endswith("Z"), F.try_to_timestamp(text, F.lit(_TEE)))
    return out


def parse_transaction_time(text: Column) -> Column:
    """Purchase dates: ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DDTHH:MM:SSZ``, all UTC."""
    return _parse(text, {"date", "space", "t_z"})


def parse_created_time(text: Column) -> Column:
    """Lead creation times: ``YYYY-MM-DD``, optionally a space or ``T`` and ``HH:MM:SS``,
    optionally ``Z`` or ``+HH:MM``/``-HH:MM`` after the time; UTC when no zone is given."""
    return _parse(text, {"date", "space", "space_zone", "t", "t_zone"})


def parse_event_time(text: Column) -> Column:
    """Activity times: ``YYYY-MM-DD HH:MM:SS`` (UTC) or ``YYYY-MM-DDTHH:MM:SS`` followed by
    ``Z`` or an offset, converted to UTC."""
    return _parse(text, {"space", "t_zone"})


def parse_iso_date(text: Column) -> Column:
    """A valid ``YYYY-MM-DD`` calendar date, else null."""
    return F.when(F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("int"))


def utc_month(ts: Column) -> Column:
    """``YYYY-MM`` label of the UTC month of an instant."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_week_monday(ts: Column) -> Column:
    """``YYYY-MM-DD`` of the Monday starting the ISO week of an instant, in UTC."""
    return F.date_format(F.trunc(utc_date(ts), "week"), "yyyy-MM-dd")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def instant_micros(value: datetime | str) -> int:
    """Microseconds since the epoch of a naive-UTC or aware datetime or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(value: datetime | str) -> Column:
    """A timestamp literal for an instant given as UTC text or datetime."""
    return F.timestamp_micros(F.lit(instant_micros(value)))


def whole_days_between(earlier: Column, later_micros: Column | int) -> Column:
    """Elapsed time from ``earlier`` to ``later`` floored to whole days (negative if later is before)."""
    later = F.lit(later_micros) if isinstance(later_micros, int) else later_micros
    diff = later - F.unix_micros(earlier)
    return F.floor(diff / F.lit(float(MICROS_PER_DAY))).cast("int")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
