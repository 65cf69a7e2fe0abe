"""Column expressions built only from Spark's built-in functions.

Conversions return a pair ``(value, ok)``: ``ok`` is false when a non-null
source value failed to convert, which the contract check counts as a type
violation instead of silently loading a null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of played minutes: ISO-8601 duration "PT34M12.50S",
# clock "34:12" and a plain number "34" or "34.5".  Seconds are dropped.
_MINUTES_RE = r"^(?:PT(\d+)M(?:\d+(?:\.\d+)?S)?|(\d+):\d{1,2}(?:\.\d+)?|(\d+)(?:\.\d+)?)$"


def truthy_id(c: Column) -> Column:
    """An id that is present: neither null nor 0."""
    return c.isNotNull() & (c != 0)


def converted(value: Column, source: Column) -> tuple[Column, Column]:
    """Pair a converted value with the flag 'source null or conversion worked'."""
    return value, source.isNull() | value.isNotNull()


def minutes_whole(text: Column) -> tuple[Column, Column]:
    """Whole minutes from a minutes text; '' and null give null."""
    t = F.trim(text)
    m = [F.regexp_extract(t, _MINUTES_RE, i) for i in (1, 2, 3)]
    digits = F.coalesce(*[F.when(x != "", x) for x in m])
    value = F.when(t.rlike(_MINUTES_RE), digits.cast("bigint"))
    ok = text.isNull() | (t == "") | value.isNotNull()
    return value, ok


def date_from_text(text: Column) -> tuple[Column, Column]:
    """The date in the first ten characters ('YYYY-MM-DD...'), else null."""
    head = F.substring(text, 1, 10)
    value = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    return converted(value, text)


def wall_clock(text: Column) -> tuple[Column, Column]:
    """A wall-clock time; a trailing 'Z' on an Eastern time is ignored."""
    value = F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    return converted(value, text)


def instant(text: Column) -> tuple[Column, Column]:
    """An ISO-8601 instant such as '2024-10-23T23:00:03.432Z'."""
    return converted(F.try_to_timestamp(text), text)


def whole_number(text: Column) -> tuple[Column, Column]:
    """A running score text such as '103' as a bigint."""
    return converted(F.trim(text).try_cast("bigint"), text)


def date_key(d: Column) -> Column:
    """A date as the number YYYYMMDD."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def all_true(flags: list[Column]) -> Column:
    out = F.lit(True)
    for f in flags:
        out = out & F.coalesce(f, F.lit(False))
    return out


def shot_value(action_type: Column) -> Column:
    """Points a made scoring action is worth: 3, 2 or 1; else null."""
    return (
        F.when(action_type == "3pt", 3)
        .when(action_type == "2pt", 2)
        .when(action_type == "freethrow", 1)
    )


def made(shot_result: Column) -> Column:
    return F.coalesce(shot_result == "Made", F.lit(False))


def clock_seconds(clock: Column) -> Column:
    """Seconds left in the period from 'MM:SS' or '00:SS.s' (or 'PTmmMss.ssS')."""
    mmss = F.regexp_extract(clock, r"^(\d+):(\d+(?:\.\d+)?)$", 1)
    ss = F.regexp_extract(clock, r"^(\d+):(\d+(?:\.\d+)?)$", 2)
    iso_m = F.regexp_extract(clock, r"^PT(\d+)M(\d+(?:\.\d+)?)S$", 1)
    iso_s = F.regexp_extract(clock, r"^PT(\d+)M(\d+(?:\.\d+)?)S$", 2)
    return (
        F.when(mmss != "", mmss.cast("double") * 60 + ss.cast("double"))
        .when(iso_m != "", iso_m.cast("double") * 60 + iso_s.cast("double"))
    )


# SQL-text forms of the conversions above, for builders that assemble whole
# projections as expression strings (one call into Spark per column).

def sql_minutes(text: str) -> tuple[str, str]:
    """(value, ok) SQL for whole minutes of the minutes text expression ``text``."""
    rx = _MINUTES_RE.replace("\\", "\\\\")
    t = f"trim({text})"
    groups = ", ".join(f"nullif(regexp_extract({t}, '{rx}', {i}), '')" for i in (1, 2, 3))
    value = f"(CASE WHEN {t} RLIKE '{rx}' THEN CAST(coalesce({groups}) AS BIGINT) END)"
    ok = f"({text} IS NULL OR {t} = '' OR {value} IS NOT NULL)"
    return value, ok


def sql_variant(v: str, path: str, typ: str) -> tuple[str, str]:
    """(value, ok) SQL for a typed value at ``path`` of variant ``v``.

    ok is false when a present, non-null value did not cast.
    """
    raw = f"try_variant_get({v}, '{path}', 'variant')"
    value = f"try_variant_get({v}, '{path}', '{typ}')"
    ok = f"({raw} IS NULL OR is_variant_null({raw}) OR {value} IS NOT NULL)"
    return value, ok


def sql_all(oks: list[str]) -> str:
    return " AND ".join(f"coalesce({o}, false)" for o in oks) if oks else "true"
