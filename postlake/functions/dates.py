"""Dates, instants and the endpoint's time-bound strings.

Two readings of a post's ``created_at`` string are used throughout:

* the *written date*: the calendar date in its first ten characters, which
  ignores the offset and the session time zone (gold tables group by it);
* the *instant*: local time minus the written offset, used by time-window
  filters and hour-level series.

Both are pure column expressions and never raise on malformed input.
Each has a DuckDB twin (``*_SQL``) used by tests as an independent statement
of the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = " \t\n\r\f\u000b"
_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([T ]|$)"
_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{4}|Z)$"
_INSTANT_NUMERIC_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{4}$"

# Weekday abbreviations in date order, Monday first.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def written_date(created_at) -> Column:
    """Date written at the start of ``created_at`` (surrounding white space ignored).

    The first ten characters must read yyyy-MM-dd, form a valid calendar date
    and be followed by end of string, 'T' or a space; anything else is null.
    """
    s = F.trim(_col(created_at), F.lit(_WS))
    return F.when(s.rlike(_DATE_PREFIX), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def weekday(date) -> Column:
    """Three-letter English weekday (Mon..Sun) of a date; null for null."""
    return F.date_format(_col(date), "E")


def post_instant(created_at, allow_zulu: bool = True) -> Column:
    """Instant denoted by ``created_at``: local time minus the written offset.

    Accepts yyyy-MM-ddTHH:mm:ss, an optional fraction of one to six digits and
    an offset +HHMM/-HHMM (or Z when ``allow_zulu``). The offset is part of
    the parsed text, so the session time zone plays no part.
    """
    c = _col(created_at)
    shape = _INSTANT if allow_zulu else _INSTANT_NUMERIC_OFFSET
    return F.when(c.rlike(shape),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XX")))


_DAY_MICROS = 86_400_000_000


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, by arithmetic on epoch microseconds
    (no session time zone, so no daylight-saving gaps are involved)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _DAY_MICROS).cast("int"))


def utc_second_of_day(ts) -> Column:
    """Whole seconds since UTC midnight of an instant (fraction dropped)."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / 1_000_000), F.lit(86400))


def utc_hour(ts) -> Column:
    return F.floor(utc_second_of_day(ts) / 3600).cast("int")


def utc_string(ts, pattern: str) -> Column:
    """A date-only pattern (e.g. yyyyMMdd) applied to an instant's UTC date."""
    return F.date_format(utc_date(ts), pattern)


def window_bound(ts) -> Column:
    """The endpoint's bound string: UTC yyyy-MM-ddTHH:mm:ss plus a literal '.00Z'.

    The fraction of a second is dropped, never rounded.
    """
    sod = utc_second_of_day(ts)

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
                    two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(F.pmod(sod, F.lit(3600)) / 60)),
                    F.lit(":"), two(F.pmod(sod, F.lit(60))), F.lit(".00Z"))


def utc_midnight(date) -> Column:
    """The instant of UTC midnight at the start of a date."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("bigint") * 86400)


def compact_day(ts) -> Column:
    """yyyyMMdd of an instant's UTC date: the silver and gold run-day key."""
    return utc_string(ts, "yyyyMMdd")


def dashed_day(ts) -> Column:
    return utc_string(ts, "yyyy-MM-dd")


def escape_key(key) -> Column:
    """Folder form of a bronze key: every colon written as %3A."""
    return F.replace(_col(key), F.lit(":"), F.lit("%3A"))


def unescape_key(key) -> Column:
    """Raw form of a bronze key: every %3A (either case) written as a colon."""
    return F.regexp_replace(_col(key), "%3[Aa]", ":")


def key_day(extract_data) -> Column:
    """Date written in the first ten characters of a bronze key, either form."""
    return F.try_to_date(F.substring(_col(extract_data), 1, 10), "yyyy-MM-dd")


def run_day_key(date) -> Column:
    """yyyyMMdd string of a date (no time zone involved)."""
    return F.date_format(_col(date), "yyyyMMdd")


# DuckDB twins of the rules above, used by tests as an independent oracle.
def written_date_sql(col: str = "created_at") -> str:
    t = f"trim({col}, ' \t\n\r')"
    return (f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]|$)') "
            f"THEN CAST(try_strptime(left({t}, 10), '%Y-%m-%d') AS DATE) END)")


def post_instant_sql(col: str = "created_at", allow_zulu: bool = True) -> str:
    off = "([+-]\\d{4}|Z)" if allow_zulu else "[+-]\\d{4}"
    shape = f"^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?{off}$"
    local = f"try_strptime(left({col}, 19), '%Y-%m-%dT%H:%M:%S')"
    frac = f"coalesce(CAST(nullif(rpad(regexp_extract({col}, '\\.(\\d+)', 1), 6, '0'), '000000') AS BIGINT), 0)"
    hh = f"CAST(nullif(regexp_extract({col}, '[+-](\\d\\d)\\d\\d$', 1), '') AS INTEGER)"
    mm = f"CAST(nullif(regexp_extract({col}, '[+-]\\d\\d(\\d\\d)$', 1), '') AS INTEGER)"
    sign = f"(CASE WHEN regexp_matches({col}, '-\\d{{4}}$') THEN -1 ELSE 1 END)"
    minutes = f"(CASE WHEN {col} LIKE '%Z' THEN 0 ELSE {sign} * ({hh} * 60 + {mm}) END)"
    valid_off = f"({col} LIKE '%Z' OR ({hh} <= 18 AND {mm} <= 59 AND {hh} * 60 + {mm} <= 1080))"
    return (f"(CASE WHEN regexp_matches({col}, '{shape}') AND {valid_off} THEN "
            f"{local} + to_microseconds({frac}) - to_minutes({minutes}) END)")


WEEKDAY_SQL = "strftime({d}, '%a')"
