"""Calendar fields, weekday conventions and timestamp text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def hour_of(ts: Column) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(ts).cast("int")


def month_of(ts: Column) -> Column:
    """Month 1-12 of a timestamp."""
    return F.month(ts).cast("int")


def weekday_sunday1(ts: Column) -> Column:
    """Live convention: Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(ts).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """History convention: Monday = 0 ... Sunday = 6."""
    return F.weekday(ts).cast("int")


def monday0_to_sunday1(day: Column) -> Column:
    """Convert a Monday = 0 weekday to Sunday = 1; null stays null."""
    return (F.pmod(day + 1, F.lit(7)) + 1).cast("int")


def weekend_flag(ts: Column) -> Column:
    """True on Saturday and Sunday; a null time gives false, not null."""
    return F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False))


def day_floor(ts: Column) -> Column:
    """Midnight of the timestamp's calendar day, as TIMESTAMP_NTZ."""
    return F.to_date(ts).cast("timestamp_ntz")


# One pass decides whether text has any accepted shape; the parts are then
# taken from fixed positions, which is far cheaper than one regular
# expression per part.
_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?\z"


def _local_clock(text: Column) -> Column:
    def part(pos: int, width: int) -> Column:
        return F.substring(text, pos, width).cast("int")

    second = part(18, 2)
    # make_timestamp would roll a 60th second into the next minute.
    return F.when(
        second < 60,
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), second),
    )


def _offset_interval(text: Column) -> Column:
    """The trailing ``+hh:mm`` or ``-hh:mm`` of 25-character text as a
    day-time interval (zero for a trailing Z)."""
    sign = F.when(F.substring(text, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.coalesce(F.substring(text, 21, 2).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.substring(text, 24, 2).try_cast("int"), F.lit(0))
    return F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))


def parse_clock_text(
    text: Column,
    *,
    plain_space: bool = False,
    space_offset: bool = False,
    t_offset: bool = False,
) -> Column:
    """Parse timestamp text to TIMESTAMP_NTZ, independent of the session zone.

    Accepted forms (each switched on by a flag):

    * ``plain_space``: ``yyyy-MM-dd HH:mm:ss``, kept as wall clock;
    * ``space_offset``: ``yyyy-MM-dd HH:mm:ss+hh:mm``, converted to UTC;
    * ``t_offset``: ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or an offset,
      converted to UTC.

    Anything else, and impossible dates such as February 30, give null.
    """
    shaped = F.coalesce(text.rlike(_SHAPE), F.lit(False))
    sep = F.substring(text, 11, 1)
    n = F.length(text)
    local = _local_clock(text)
    accepted = F.lit(False)
    value = F.lit(None).cast("timestamp_ntz")
    if plain_space:
        cond = (sep == " ") & (n == 19)
        value = F.when(cond, local).otherwise(value)
        accepted = accepted | cond
    if space_offset:
        cond = (sep == " ") & (n == 25)
        value = F.when(cond, local - _offset_interval(text)).otherwise(value)
        accepted = accepted | cond
    if t_offset:
        zulu = (sep == "T") & (n == 20)
        offset = (sep == "T") & (n == 25)
        value = F.when(zulu, local).when(offset, local - _offset_interval(text)).otherwise(value)
        accepted = accepted | zulu | offset
    return F.when(shaped & accepted, value)


def clock_text(ts: Column) -> Column:
    """Wall-clock text ``yyyy-MM-dd HH:mm:ss`` of a TIMESTAMP_NTZ."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
