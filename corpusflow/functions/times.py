"""Time parsing and formatting that do not depend on the session time zone.

All instants are TIMESTAMP_NTZ in UTC, so every function here works on the
wall-clock fields directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time: date, 'T' or space, time with optional seconds and
# fraction, then an optional zone: Z, +HH:MM, +HHMM or +HH.
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
# The basic form has no separators within the date and the time.
_BASIC, _BASIC_SECONDS = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})", r"^(.{16})(\d{2})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly these wall-clock fields.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_iso_utc(col: Column | str) -> Column:
    """ISO 8601 text to a UTC TIMESTAMP_NTZ; an offset is applied, naive text is UTC.

    Null when the text is not an ISO date-time (including impossible dates).
    """
    c = _c(col)
    extended = F.regexp_replace(F.regexp_replace(c, _BASIC, "$1-$2-$3T$4:$5"), _BASIC_SECONDS, "$1:$2")
    c = F.when(c.rlike(_BASIC), extended).otherwise(c)
    date = F.regexp_extract(c, _ISO, 1)
    clock = F.regexp_extract(c, _ISO, 2)
    zone = F.regexp_extract(c, _ISO, 3)
    # Fractions beyond microseconds are cut to six digits.
    clock = F.regexp_replace(clock, r"(\.\d{6})\d+$", "$1")
    local = F.when(c.rlike(_ISO), F.concat(date, F.lit(" "), clock).try_cast("timestamp_ntz"))
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_s = sign * (hours * 3600 + minutes * 60)
    return F.when(
        local.isNotNull(),
        F.timestamp_add("SECOND", -offset_s, local),
    )


def iso_text(col: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not zero."""
    c = _c(col)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == F.lit("000000"), base
    ).otherwise(F.concat(base, F.lit("."), frac))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds (double, microsecond precision); negative kept."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)).cast("double") / F.lit(1e6)
