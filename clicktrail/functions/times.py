"""Time text to ``timestamp_ntz`` (holding UTC) and back to text.

Raw times arrive as text in a few forms.  Accepted forms:

* ``YYYY-MM-DD HH:MM:SS`` with an optional fraction and an optional `` UTC`` suffix
* ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and a ``+HH:MM`` / ``-HH:MM``
  offset, converted to UTC
* ``YYYY-MM-DD`` alone, read as midnight

Anything else, and impossible dates such as ``2022-02-30`` or ``0000-00-00``,
parses to null.  The parse never consults the session time zone: the fields are
cut out of the text and assembled with ``try_make_timestamp_ntz``, and offsets
are applied as interval arithmetic on the zoneless value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time layouts as one anchored regular expression: a date, then
# optionally a space-separated clock with an optional " UTC", or a
# "T"-separated clock with a +HH:MM / -HH:MM offset.
_CLOCK = r"\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?"
TIME_FORM = rf"^\d{{4}}-\d{{2}}-\d{{2}}( {_CLOCK}( UTC)?|T{_CLOCK}[+-]\d{{2}}:\d{{2}})?$"


def parse_time(col: Column | str) -> Column:
    """Parse one time text column to ``timestamp_ntz`` in UTC; junk gives null.

    The text is checked against the accepted forms once, the zone suffix is
    cut off, and the remaining local text goes through Spark's own string to
    ``timestamp_ntz`` conversion (``try_cast``, so impossible dates become
    null).  An offset is then subtracted as an interval.
    """
    s = F.col(col) if isinstance(col, str) else col
    n = F.length(s)
    with_offset = F.substring(s, 11, 1) == "T"
    local = (
        F.when(with_offset, s.substr(F.lit(1), n - 6))
        .when(s.endswith(" UTC"), s.substr(F.lit(1), n - 4))
        .otherwise(s)
    )
    ts = local.try_cast("timestamp_ntz")
    sign = F.when(F.substring(s, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (
        F.substring(s, -5, 2).try_cast("int") * 60 + F.substring(s, -2, 2).try_cast("int")
    )
    shifted = ts - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes, F.lit(0))
    return F.when(s.rlike(TIME_FORM), F.when(with_offset, shifted).otherwise(ts))


def plain_text(col: Column | str) -> Column:
    """Render a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS[.ffffff]``.

    The fraction appears, with six digits, only when the microseconds are
    non-zero.  Casting a zoneless timestamp to string is independent of the
    session time zone; Spark trims trailing zeros of the fraction, so it is
    padded back to six digits here.
    """
    t = F.col(col) if isinstance(col, str) else col
    text = t.cast("string")
    base = F.substring(text, 1, 19)
    fraction = F.substring(text, 21, 9)
    return F.when(
        t.isNotNull(),
        F.when(fraction == "", base).otherwise(F.concat(base, F.lit("."), F.rpad(fraction, 6, "0"))),
    )


def iso_text(col: Column | str) -> Column:
    """Render a ``timestamp_ntz`` as ISO-8601 ``YYYY-MM-DDTHH:MM:SS[.ffffff]``."""
    return F.regexp_replace(plain_text(col), " ", "T")
