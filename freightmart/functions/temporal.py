"""Parsing of document dates and times, and date-time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freightmart.functions.text import strip_whitespace

_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME_SHAPE = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(value: Column | str, fallback: Column | str | None = None) -> Column:
    """Midnight timestamp (no zone) of a ``d/M/yyyy`` text, else NULL.

    ``fallback`` is used when ``value`` is missing or empty (not when it is
    blank or invalid).  Whitespace is stripped; ``31/02/2021`` gives NULL.
    """
    v = _col(value)
    if fallback is not None:
        v = F.coalesce(F.nullif(v, F.lit("")), _col(fallback))
    s = strip_whitespace(v)
    parsed = F.try_to_date(s, "d/M/yyyy")
    return F.when(s.rlike(_DATE_SHAPE), parsed.cast("timestamp_ntz"))


def parse_hhmmss(value: Column | str) -> Column:
    """``HH:MM:SS`` from exactly six stripped digits forming a valid time of day,
    else NULL (hour 25 and five-digit times are NULL)."""
    s = strip_whitespace(_col(value))
    return F.when(
        s.rlike(_TIME_SHAPE),
        F.concat_ws(":", F.substring(s, 1, 2), F.substring(s, 3, 2), F.substring(s, 5, 2)),
    )


def at_time_of_day(day: Column | str, hhmmss: Column | str) -> Column:
    """The day's date at the ``HH:MM:SS`` time; a NULL time counts as midnight,
    a NULL day gives NULL.  No zone shift (timestamp without time zone)."""
    d = _col(day)
    t = _col(hhmmss)
    seconds = (
        F.coalesce(F.substring(t, 1, 2).cast("int"), F.lit(0)) * 3600
        + F.coalesce(F.substring(t, 4, 2).cast("int"), F.lit(0)) * 60
        + F.coalesce(F.substring(t, 7, 2).cast("int"), F.lit(0))
    )
    midnight = F.to_timestamp_ntz(F.to_date(d))
    return F.when(d.isNotNull(), midnight + F.make_dt_interval(secs=seconds))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double, NULL if either is NULL.

    Both are read as wall-clock times without a zone, so clock changes don't count.
    """
    span = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    days, hours, minutes, seconds = (F.extract(F.lit(unit), span).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return days * 24 + hours + minutes / 60 + seconds / 3600
