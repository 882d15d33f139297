"""Column-level functions: parsing, live time, time formats, identities."""

from ratewatch.functions.columns import (
    buffer_file_name,
    decode_utf8,
    event_fields,
    format_comp_time,
    live_time,
    parse_comp_time,
    session_name,
    site_id,
    tokens,
)

__all__ = [
    "buffer_file_name",
    "decode_utf8",
    "event_fields",
    "format_comp_time",
    "live_time",
    "parse_comp_time",
    "session_name",
    "site_id",
    "tokens",
]
