"""Calendar helpers: month buckets, weekday codes and strict text-to-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.schema import PERIODS, WEEKDAYS

# 'yyyy-MM-dd HH:mm', optionally ':ss', with a space or 'T' between date and time.
_TS_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2})(?::(\d{2}))?\z"
_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a wall-clock timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_label(month: Column) -> Column:
    """'MM/yyyy' label of a month's first day."""
    return F.concat_ws("/", F.lpad(F.month(month).cast("string"), 2, "0"),
                       F.year(month).cast("string"))


def weekday_number(weekday: Column) -> Column:
    """1 (Segunda, Monday) .. 7 (Domingo); 0 for any other spelling."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), weekday).cast("int")


def period_number(period: Column) -> Column:
    """1 (Manha) .. 3 (Noite); 0 for any other spelling."""
    return F.array_position(F.array(*[F.lit(p) for p in PERIODS]), period).cast("int")


def iso_weekday(date: Column) -> Column:
    """1 = Monday .. 7 = Sunday for a date."""
    return (F.weekday(date) + 1).cast("int")


def parse_timestamp(text: Column) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm[:ss]' (space or 'T'), trimmed; NULL when invalid."""
    t = F.trim(text)
    ok = t.rlike(_TS_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _TS_PATTERN, i).cast("int")

    seconds = F.when(F.regexp_extract(t, _TS_PATTERN, 6) == "", F.lit(0)).otherwise(part(6))
    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    return F.when(ok, made)


def parse_date(text: Column) -> Column:
    """Strictly parse 'yyyy-MM-dd'; NULL when invalid."""
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
