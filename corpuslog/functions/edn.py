"""Column expressions for service log lines shaped ``<time> <LEVEL> ... - {<EDN map>}``.

The EDN map is never parsed as a data structure: attributes are read as raw text with one
regular expression each, exactly as the log extraction rules define them (last terminated
occurrence of ``:key`` + one white space character, value up to the first ',' or '}').
Everything runs in the JVM with literal patterns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attribute keys of the parsed log table, in column order.
LOG_KEYS = (
    "log", "line", "cid", "ip", "topic", "path", "method", "status", "user-agent", "client-sub", "host",
)

# The three accepted event-time layouts, all UTC:
#   yyyy-MM-ddTHH:mm:ss.SSSZ, yyyy-MM-ddTHH:mm:ssZ, yyyy-MM-ddTHH:mm:ss.SSS+00:00
_EVENT_TIME_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z\z"
    r"|^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\+00:00\z"
)


def column_name(key: str) -> str:
    """Column name of an attribute key: '-' becomes '_'."""
    return key.replace("-", "_")


def payload(value: Column, whole: bool = False) -> Column:
    """Text between the first and second ' -' of a line (to the end if only one; null if none).

    ``whole=True`` keeps everything after the first ' -', so a negative number inside the map
    no longer cuts it short.
    """
    return F.get(F.split(value, " -", 2 if whole else 3), 1)


def timestamp_text(value: Column) -> Column:
    """Text before the first space of a line (the whole line if it has no space)."""
    return F.substring_index(value, " ", 1)


def level_word(value: Column) -> Column:
    """Second space-separated piece of a line, or null when there is none."""
    return F.get(F.split(value, " ", 3), 1)


def record_level(value: Column) -> Column:
    """Level word of a log record: the word after its timestamp, which may itself hold a space
    ('2026-10-01 07:50:20,380 INFO ...'); null when the line has no such word."""
    found = F.regexp_extract(value, r"^\S+(?: [0-9]{2}:[0-9]{2}:[0-9]{2}[,.][0-9]+)? (\S+)", 1)
    return F.when(found != "", found)


def attribute(edn: Column, key: str) -> Column:
    """Raw text of attribute ``key`` in an EDN payload, or null when it is absent.

    The greedy ``^.*`` picks the last occurrence of ``:key`` followed by one white space
    character that has a ',' or '}' somewhere after it; the value runs to the first such
    character.  A list of matches is empty on a miss, which stays apart from an empty value with a
    single run of the expression.  Payloads that do not contain ``:key`` at all skip it.
    """
    pattern = r"(?s)^.*:\Q" + key + r"\E\s([^,}]*)[,}]"
    found = F.get(F.regexp_extract_all(edn, F.lit(pattern), F.lit(1)), 0)
    # A plain substring test first: most keys are absent from most line kinds, and a miss then
    # costs no backtracking over the whole payload.
    return F.when(F.instr(edn, ":" + key) > 0, found)


def attributes(edn: Column, keys: tuple[str, ...] = LOG_KEYS) -> list[Column]:
    """One raw-text column per key, named with '-' as '_'."""
    return [attribute(edn, k).alias(column_name(k)) for k in keys]


def unquote(col: Column) -> Column:
    """Remove one pair of surrounding double quotes, if present."""
    quoted = col.rlike(r'(?s)^".*"$') & (F.length(col) >= 2)
    return F.when(quoted, F.substring(col, F.lit(2), F.length(col) - 2)).otherwise(col)


def event_time(ts_text: Column) -> Column:
    """Instant of a timestamp text in one of the accepted UTC layouts, else null.

    The shape is checked first, so other layouts (a space-separated date, a comma before the
    milliseconds, another offset) are rejected; the text carries its zone, so the session time
    zone does not matter.
    """
    return F.when(ts_text.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(ts_text)).cast("timestamp")


def event_day(ts_text: Column) -> Column:
    """UTC calendar day of an accepted timestamp text (read off the text, so zone-independent)."""
    return F.when(ts_text.rlike(_EVENT_TIME_SHAPE), F.try_to_date(F.substring(ts_text, 1, 10)))


def hour_of(ts: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
