"""Date and time rules.

All values are ``timestamp_ntz``: wall-clock readings without a zone. Nothing
here goes through the session time zone, so results are the same whatever
``spark.sql.session.timeZone`` a cluster runs with (formatting an NTZ value
with ``date_format`` would move readings that fall in a daylight-saving gap
of the session zone).

Each rule is a ``*_sql`` builder over SQL text; the function of the same
name without the suffix returns a Column for a column name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.common import as_expr, lit, ref

# ISO date, optional 'T' or space + HH:mm:ss, optional 1-9 fraction digits,
# optional final 'Z'.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?Z?\z"
DAY_FIRST_DATETIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"
DAY_FIRST_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"

# Fixed offset of the service's local wall clock (UTC-3, no daylight saving).
LOCAL_OFFSET_HOURS = 3


def iso_timestamp_sql(x: str, keep_fraction: bool = True) -> str:
    """ISO-8601 text -> ``timestamp_ntz``; anything else gives null.

    Validated against ``ISO_DATETIME_PATTERN`` first (nothing trimmed), then
    cast; the cast rejects dates and times that do not exist. A final ``Z``
    is accepted and the reading kept as is (UTC). Fraction digits beyond
    microseconds are dropped, never rounded; ``keep_fraction=False`` drops
    the whole fraction (whole seconds).
    """
    body = f"regexp_replace({x}, {lit('Z$')}, '')"
    if keep_fraction:
        body = f"regexp_replace({body}, {lit(r'(\.\d{6})\d+$')}, '$1')"
    else:
        body = f"regexp_replace({body}, {lit(r'\.\d+$')}, '')"
    return (f"CASE WHEN {x} RLIKE {lit(ISO_DATETIME_PATTERN)} "
            f"THEN TRY_CAST(translate({body}, 'T', ' ') AS TIMESTAMP_NTZ) END")


def shift_hours_sql(x: str, hours: int) -> str:
    return f"({x} + make_dt_interval(0, {int(hours)}))"


def shift_to_local_sql(x: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> str:
    """UTC reading -> local wall clock: subtract a fixed offset, no DST rule."""
    return shift_hours_sql(x, -offset_hours)


def to_local_date_sql(x: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> str:
    """The local calendar date of a UTC reading."""
    return f"CAST({shift_to_local_sql(x, offset_hours)} AS DATE)"


def truncate_to_second_sql(x: str) -> str:
    return f"TRY_CAST(regexp_replace(CAST({x} AS STRING), {lit(r'\.\d+$')}, '') AS TIMESTAMP_NTZ)"


def format_day_first_sql(x: str) -> str:
    """Render as ``dd/MM/yyyy HH:mm:ss``; fractions are dropped, never rounded."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}:\d{2}:\d{2})$"
    return f"regexp_replace(substring(CAST({x} AS STRING), 1, 19), {lit(pattern)}, '$3/$2/$1 $4')"


def day_first_to_iso_sql(x: str) -> str:
    """``dd/MM/yyyy HH:mm:ss`` -> ``yyyy-MM-dd HH:mm:ss``; other or impossible text gives null."""
    p = lit(DAY_FIRST_DATETIME_PATTERN)
    parsed = (f"CASE WHEN {x} RLIKE {p} THEN "
              f"TRY_CAST(regexp_replace({x}, {p}, '$3-$2-$1 $4:$5:$6') AS TIMESTAMP_NTZ) END")
    return f"substring(CAST({parsed} AS STRING), 1, 19)"


def parse_day_first_date_sql(x: str) -> str:
    """``d/M/yyyy`` text (day and month of one or two digits) -> date, else null."""
    return f"CASE WHEN {x} RLIKE {lit(DAY_FIRST_DATE_PATTERN)} THEN try_to_date({x}, 'd/M/yyyy') END"


def custom_local_date_sql(x: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> str:
    """A custom date answer as a local calendar date: parsed as ISO text (a
    bare date is midnight UTC), moved to local wall clock, cut to the day."""
    return to_local_date_sql(iso_timestamp_sql(x), offset_hours)


def hours_between_sql(start: str, end: str) -> str:
    """``end - start`` in hours (double); negative when ``end`` is earlier."""
    return f"(timestampdiff(MICROSECOND, {start}, {end}) / 3.6e9)"


def hour_start_sql(x: str) -> str:
    return f"make_timestamp_ntz(year({x}), month({x}), day({x}), hour({x}), 0, 0)"


# -- Column functions (column name in, Column out) ---------------------------------

def parse_iso_timestamp(c: str, keep_fraction: bool = True) -> Column:
    return as_expr(iso_timestamp_sql(ref(c), keep_fraction))


def shift_to_local(c: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return as_expr(shift_to_local_sql(ref(c), offset_hours))


def to_local_date(c: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return as_expr(to_local_date_sql(ref(c), offset_hours))


def truncate_to_second(c: str) -> Column:
    return as_expr(truncate_to_second_sql(ref(c)))


def format_day_first(c: str) -> Column:
    return as_expr(format_day_first_sql(ref(c)))


def day_first_to_iso(c: str) -> Column:
    return as_expr(day_first_to_iso_sql(ref(c)))


def parse_day_first_date(c: str) -> Column:
    return as_expr(parse_day_first_date_sql(ref(c)))


def custom_local_date(c: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return as_expr(custom_local_date_sql(ref(c), offset_hours))


def hours_between(start: str, end: str) -> Column:
    return as_expr(hours_between_sql(ref(start), ref(end)))


def hour_start(c: str) -> Column:
    return as_expr(hour_start_sql(ref(c)))


def window_bounds(as_of, lookback_days=7, offset_hours: int = LOCAL_OFFSET_HOURS):
    """UTC bounds ``[lo, hi)`` of whole local days ``as_of - lookback .. as_of``.

    ``as_of`` is a Python ``date`` or a date Column and ``lookback_days`` an int
    or an int Column. Returns two Columns.
    """
    d = as_of if isinstance(as_of, Column) else F.lit(as_of)
    shift = F.make_dt_interval(F.lit(0), F.lit(offset_hours))
    lo = F.date_sub(d, lookback_days).cast("timestamp_ntz") + shift
    hi = F.date_add(d, 1).cast("timestamp_ntz") + shift
    return lo, hi
