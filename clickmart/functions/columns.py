"""Column expressions shared by the models.

Everything here builds a ``Column`` out of built-in Spark functions, so it is
evaluated inside whole-stage code generation and never leaves the JVM.
Time-zone handling is written with explicit zone names and epoch arithmetic,
so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
GIB = 1024**3

# Leading or trailing Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# The ASCII white-space class that product names collapse: space, tab, newline,
# carriage return and form feed.
_ASCII_WHITESPACE_RUN = r"[ \t\n\r\f]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def params_map(keys: list[str], params: Column | str = "event_params") -> Column:
    """The requested parameters of an event as a map from key to its typed value struct.

    One pass keeps only the requested keys; building the map then fails the
    query if one of them occurs twice in an event (Spark rejects duplicate
    map keys), while repeats of other keys are ignored. Values are read with
    ``map[key][slot]``, a null for an absent key or an empty slot.
    """
    wanted = F.filter(col_of(params), lambda p: p["key"].isin(keys))
    return F.map_from_entries(wanted)


def composite_key(*parts: Column | str, sep: str = "-") -> Column:
    """Concatenate key parts as text; a null part makes the whole key null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(col_of(p).cast("string"))
    return F.concat(*pieces)


def trim_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, no-break and em spaces included)."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def normalize_name(c: Column | str) -> Column:
    """Product identity of an item name: trimmed, inner white-space runs folded to one space, lower-cased."""
    return F.lower(F.regexp_replace(trim_unicode(c), _ASCII_WHITESPACE_RUN, " "))


def is_blank(c: Column | str) -> Column:
    return trim_unicode(c) == F.lit("")


def date_suffix(iso_date: str) -> str:
    """``2024-11-01`` -> ``20241101``, the daily shard suffix."""
    return iso_date.replace("-", "")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_micros(ts: Column | str, tz: str) -> Column:
    """Epoch microseconds of the wall-clock time of an instant in zone ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(col_of(ts), tz))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, tz: str) -> Column:
    return F.pmod(F.floor(local_micros(ts, tz) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def local_midnight(iso_date: str, tz: str) -> Column:
    """The instant at which ``iso_date`` starts in zone ``tz``, as a timestamp literal expression."""
    wall_clock = F.timestamp_micros(
        F.unix_date(F.to_date(F.lit(iso_date))).cast("long") * F.lit(MICROS_PER_DAY)
    )
    return F.to_utc_timestamp(wall_clock, tz)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = col_of(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def parse_yyyymmdd(c: Column | str) -> Column:
    return F.to_date(col_of(c), "yyyyMMdd")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1_000_000.0)


def safe_ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double, null when ``b`` is zero or null."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def money(c: Column | str) -> Column:
    """Money as an exact decimal so that sums do not depend on row order or partitioning."""
    return col_of(c).cast("decimal(28,6)")


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round half-up to ``places`` decimals and return a double."""
    return F.round(col_of(c).cast("decimal(38,6)"), places).cast("double")


def gib(bytes_col: Column | str, places: int = 2) -> Column:
    """Non-negative bytes to GiB, rounded half-up once, in whole numbers."""
    size, one, parts = col_of(bytes_col).cast("long"), F.lit(GIB).cast("long"), 10**places
    rest = F.call_function("div", (size % one) * F.lit(2 * parts) + one, one * F.lit(2))
    return (F.call_function("div", size, one) * F.lit(parts) + rest) / F.lit(float(parts))


def strip_query_string(c: Column | str) -> Column:
    """A URL without everything from its first ``?``."""
    return F.substring_index(col_of(c), "?", 1)


def count_true(cond: Column) -> Column:
    """Rows where ``cond`` is true; null counts as not true, and an empty group gives 0."""
    return F.count_if(cond)


def first_non_null(value: Column | str, order: Column | str) -> Column:
    """Value of the earliest row (by ``order``) where ``value`` is not null; ties go to the least value.

    A ``min`` over a struct keeps constant state per group and aggregates
    partially before the shuffle, unlike an ordered ``collect_list``.
    """
    value = col_of(value)
    return F.min(F.when(value.isNotNull(), F.struct(col_of(order).alias("o"), value.alias("v"))))["v"]
