"""Text to typed values, the way the vault tables store them.

* Ids: an optional sign and decimal digits, leading zeros allowed, within the 32-bit range.
  Anything else - ``1.5``, ``3000000000``, ``"abc"``, ``""`` - is not an id; nothing is rounded.
* Event time: ISO-8601 ``date T time[.fraction][offset]`` read as wall-clock time. The offset
  is dropped, not applied, so ``10:05+03:00`` is 10:05, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# ISO-8601 date-time: date, 'T', time, optional fraction, optional offset (Z, +hh:mm, +hhmm, +hh).
ISO_DATETIME = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_id(text: Column | str) -> Column:
    """The id's integer value, or NULL when the text is not a valid 32-bit id."""
    t = _col(text)
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(t, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    # More than ten significant digits is out of range; checking the length first keeps
    # the cast from overflowing.
    value = F.when(F.length(digits) <= 10, F.concat(sign, digits).try_cast("bigint"))
    return F.when(
        t.rlike(_DIGITS) & value.between(INT32_MIN, INT32_MAX), value.cast("int")
    )


def is_iso_timestamp(text: Column | str) -> Column:
    """True when the text is an ISO-8601 date-time that names a real calendar moment."""
    return iso_wall_clock(text).isNotNull()


def iso_wall_clock(text: Column | str) -> Column:
    """The date and time as written, at most six fraction digits, offset discarded."""
    t = _col(text)
    date = F.regexp_extract(t, ISO_DATETIME, 1)
    clock = F.regexp_extract(t, ISO_DATETIME, 2)
    frac = F.substring(F.regexp_extract(t, ISO_DATETIME, 3), 1, 7)
    wall = F.concat(date, F.lit(" "), clock, frac)
    return F.when(t.rlike(ISO_DATETIME), wall.try_cast("timestamp_ntz"))


def iso_zone_offset(text: Column | str) -> Column:
    """The offset text of an ISO-8601 date-time (``+00:00``, ``+03:00``, ``Z``), else NULL."""
    t = _col(text)
    off = F.regexp_extract(t, ISO_DATETIME, 4)
    return F.when(t.rlike(ISO_DATETIME) & (off != ""), off)
