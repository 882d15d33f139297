"""Scalar column expressions shared by the batch and streaming jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comma-free text forms used in buffer files and their names.
COMP_TIME_FORMAT = "yyyyMMdd HHmmss.SSS"
FILE_TIME_FORMAT = "yyyyMMdd-HHmmss"
SESSION_TIME_FORMAT = "yyMMdd_HHmmss"

# A token is a maximal run of characters that are not white space, where white
# space is what a Python str.split() without arguments splits on: Unicode
# White_Space plus the four ASCII information separators.
TOKEN_PATTERN = r"(?U)[^\s\x1c\x1d\x1e\x1f]+"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BANNER = "###"


def decode_utf8(raw: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _token(toks: Column, i: int) -> Column:
    return F.try_element_at(toks, F.lit(i))


def read_integer(tok: Column, to: str = "bigint") -> Column:
    """A decimal integer token as a number, NULL when it is not one."""
    return F.when(tok.rlike(INTEGER_PATTERN), tok.try_cast(to))


def read_finite(tok: Column) -> Column:
    """A finite decimal number token as a double, NULL otherwise (no nan/inf)."""
    value = tok.try_cast("double")
    return F.when(tok.rlike(FINITE_NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def event_fields(toks: Column) -> dict[str, Column]:
    """The six event fields from the first six tokens of a line."""
    return {
        "event": read_integer(_token(toks, 1)),
        "arduino_time": read_integer(_token(toks, 2)),
        "adc": read_integer(_token(toks, 3), "int"),
        "sipm": read_finite(_token(toks, 4)),
        "dead_time": read_integer(_token(toks, 5)),
        "temp": read_finite(_token(toks, 6)),
    }


def live_time(arduino_time: Column, dead_time: Column) -> Column:
    """Device time minus cumulative dead time, in ms."""
    return arduino_time - dead_time


def format_comp_time(ts: Column) -> Column:
    """UTC time as 'yyyyMMdd HHmmss.SSS', truncated to milliseconds (UTC session)."""
    return F.date_format(ts, COMP_TIME_FORMAT)


def parse_comp_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(COMP_TIME_FORMAT))


def truncate_ms(ts: Column) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 1000).cast("bigint") * 1000)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch: microseconds divided by 1000, truncated."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def buffer_file_name(saved_ts: Column, event: Column) -> Column:
    """'yyyyMMdd-HHmmss-<event>.csv' from the save time and the middle slot's event."""
    return F.concat(F.date_format(saved_ts, FILE_TIME_FORMAT), F.lit("-"), event.cast("string"), F.lit(".csv"))


def session_name(started_ts: Column, tz: Column) -> Column:
    """A session's name: its local start time as 'yyMMdd_HHmmss'."""
    return F.date_format(F.from_utc_timestamp(started_ts, tz), SESSION_TIME_FORMAT)


def plain_number(x: Column, fractional: bool) -> Column:
    """Shortest round-trip decimal text of a number, never in exponent form.

    Floats keep at least one fractional digit (51.5, -0.1, 30.0); integers print
    without one.
    """
    if not fractional:
        return x.cast("bigint").cast("string")
    shortest = x.cast("double").cast("string")
    plain = F.when(
        shortest.contains("E"),
        F.regexp_replace(shortest.try_cast("decimal(38,20)").cast("string"), r"0+$", ""),
    ).otherwise(shortest)
    return F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)


def site_id(name: Column, latitude: Column, longitude: Column, height: Column) -> Column:
    """'name_lat_lon_height' with every '.' replaced by '_'."""
    joined = F.concat_ws(
        "_", name, plain_number(latitude, True), plain_number(longitude, True), plain_number(height, False)
    )
    return F.translate(joined, ".", "_")
