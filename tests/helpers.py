"""Small builders for test data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from ratewatch.sources.tables import DETECTOR_LINES, SESSIONS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _arrow_schema(spark_schema):
    types = {
        "StringType()": pa.string(),
        "LongType()": pa.int64(),
        "IntegerType()": pa.int32(),
        "DoubleType()": pa.float64(),
        "BooleanType()": pa.bool_(),
        "BinaryType()": pa.binary(),
        "TimestampType()": pa.timestamp("us", tz="UTC"),
    }
    return pa.schema([(f.name, types[repr(f.dataType)]) for f in spark_schema.fields])


def write_folder(lines: list[dict], sessions: list[dict], folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="ratewatch-data-")
    pq.write_table(pa.Table.from_pylist(lines, schema=_arrow_schema(DETECTOR_LINES)), os.path.join(folder, "detector_lines.parquet"))
    pq.write_table(pa.Table.from_pylist(sessions, schema=_arrow_schema(SESSIONS)), os.path.join(folder, "sessions.parquet"))
    return folder


def session_row(site, session, B, W, T, M=1.0, marker=None, header=0, save_all=True):
    return dict(site_id=site, session_id=session, started_ts=T0, tz="UTC", version="0.3.4", buff_size=B,
                window_size=W, anomaly_threshold=T, max_median_frequency=M, save_all=save_all, start_string=marker,
                header_lines=header)


def series(gaps: list[tuple[int, int, int]]):
    """Events 1..N with the given gap (ms) before each event in [first, last]."""
    times, t = {}, 0
    for first, last, gap in gaps:
        for e in range(first, last + 1):
            t += gap
            times[e] = t
    return [(e, times[e], 10 * e) for e in sorted(times)]


def lines_for(site, session, events, extra_lines=None):
    """Detector lines 'event time adc sipm dead temp', seq = position."""
    rows, seq = [], 0
    for e, t, dead in events:
        seq += 1
        text = f"{e} {t} 300 30.5 {dead} 20.5"
        rows.append(dict(site_id=site, session_id=session, seq=seq, arrival_ts=T0 + dt.timedelta(milliseconds=t),
                         line=text.encode(), landed_ts=T0 + dt.timedelta(hours=1)))
    return rows


# Made-up series: a short rush and a pause among quick events, and one long rush among slow ones.
RUSH_AND_PAUSE = series([(1, 52, 90), (53, 59, 15), (60, 118, 90), (119, 121, 700), (122, 150, 90)])
LONG_RUSH = series([(1, 44, 800), (45, 58, 120), (59, 110, 800)])
