"""Wire encodings of record keys and times.

* Keys are 8-byte big-endian signed longs; null stays null.
* Times are text ``dd-MM-yyyy hh:mm:ss`` in UTC on a 12-hour clock with no
  AM/PM marker, so hour 13 prints as 01 and both 00 and 12 print as 12.
  Decoding reads hour 12 as 0 and accepts 00 and 13-23 as written; a day past
  the end of its month rolls into the next month; a JSON integer is epoch
  milliseconds.  A round trip therefore loses fractions of a second and moves
  afternoon times back by 12 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "dd-MM-yyyy hh:mm:ss"
WIRE_TIME_FORMAT_24H = "dd-MM-yyyy HH:mm:ss"
HALF_DAY_US = 12 * 3600 * 1_000_000
_TIME_TEXT = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})$"


def key_to_bytes(key: Column) -> Column:
    """A long as 8 big-endian bytes (two's complement)."""
    return F.unhex(F.lpad(F.hex(key), 16, "0"))


def key_from_bytes(raw: Column) -> Column:
    """8 big-endian bytes as a signed long; null for null or any other length."""
    return F.when(F.octet_length(raw) == 8, F.conv(F.hex(raw), 16, -10).cast("long"))


def time_to_text(ts: Column, clock: str = "12h") -> Column:
    """The wire text of a timestamp (fractions dropped).

    ``clock="12h"`` is the wire default (no AM/PM marker); ``"24h"`` writes
    hours 00-23 and round-trips exactly to the second.
    """
    return F.date_format(ts, WIRE_TIME_FORMAT_24H if clock == "24h" else WIRE_TIME_FORMAT)


def time_from_text(text: Column, clock: str = "12h", near: Column | None = None) -> Column:
    """Parse wire time text; null when the text is not of the wire form.

    On the 12-hour clock hour 12 means 0; with ``clock="24h"`` hours are
    taken as written.  Hours 01 to 12 may mean either half of the day: given ``near``,
    a time close to the true one, the nearer of the two is taken, the earlier if
    both are equally near.
    """
    ok_form = text.rlike(_TIME_TEXT)
    parts = F.split(F.when(ok_form, text), "[- :]")
    day, month, year, hour, minute, second = [parts.getItem(i).try_cast("int") for i in range(6)]
    ok = (
        ok_form
        & day.between(1, 99)
        & month.between(1, 12)
        & hour.between(0, 23)
        & minute.between(0, 59)
        & second.between(0, 59)
    )
    hour0 = hour if clock == "24h" else F.when(hour == 12, F.lit(0)).otherwise(hour)
    first = F.make_timestamp(year, month, F.lit(1), hour0, minute, second.cast("decimal(8,6)"))
    rolled = F.timestamp_micros(F.unix_micros(first) + (day - 1).cast("long") * F.lit(86_400_000_000))
    if near is not None:
        early, target = F.unix_micros(rolled), F.unix_micros(near)
        late = early + F.lit(HALF_DAY_US)
        later_fits = hour.between(1, 12) & (F.abs(late - target) < F.abs(early - target))
        rolled = F.when(later_fits, F.timestamp_micros(late)).otherwise(rolled)
    return F.when(ok, rolled)


def time_from_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)
