"""The chunked Spark jobs agree with the sequential model on the dirty tables.

Chunks are made tiny so that runs, blocks and islands cross chunk borders.
"""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from model import Settings, detect_run, ingest_session
from ratewatch.operators import anomalies
from ratewatch.plans.detection import Detection


def load_model_input(folder):
    lines = pq.read_table(os.path.join(folder, "detector_lines.parquet")).to_pylist()
    sessions = pq.read_table(os.path.join(folder, "sessions.parquet")).to_pylist()
    settings = {}
    for s in sessions:
        settings[(s["site_id"], s["session_id"])] = Settings(
            marker=s["start_string"] or None,
            header=s["header_lines"] or 0,
            B=s["buff_size"],
            W=s["window_size"],
            T=s["anomaly_threshold"],
            M=s["max_median_frequency"],
        )
    by_session = defaultdict(dict)
    for r in lines:
        by_session[(r["site_id"], r["session_id"])][r["seq"]] = (
            r["line"].decode("utf-8", errors="replace"),
            r["arrival_ts"],
        )
    return by_session, settings


def run_model(folder, stop_at_exit=False):
    by_session, settings = load_model_input(folder)
    events, rejects, kept, hits, medians = {}, {}, {}, {}, {}
    for key, rows in by_session.items():
        st = settings.get(key, Settings())
        ordered = [(seq, rows[seq][0], rows[seq][1]) for seq in sorted(rows)]
        evs, rej = ingest_session(ordered, st, stop_at_exit)
        for e in evs:
            events[key + (e["seq"],)] = (e["run_id"], e["n"], e["event"], e["live_ms"])
        for seq, run_id, reason in rej:
            rejects[key + (seq,)] = (run_id, reason)
        runs = defaultdict(list)
        for e in evs:
            runs[e["run_id"]].append(e)
        for run_id, revs in runs.items():
            win, med, hs, kp = detect_run(revs, st)
            for b, m in med.items():
                medians[key + (run_id, b)] = m
            for h in hs:
                hits[key + (run_id, h[0])] = h[1]
            for h in kp:
                kept[key + (run_id, h[0])] = (h[1], h[2], h[3])
    return events, rejects, medians, hits, kept


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0)


@pytest.mark.parametrize("chunk_lines,chunk_events", [(97, 50), (1 << 20, 1 << 20)])
def test_odd_tables_match_model(spark, data_root, chunk_lines, chunk_events):
    folder = os.path.join(data_root, "odd")
    events, rejects, medians, hits, kept = run_model(folder)
    det = Detection(spark, folder, chunk_lines=chunk_lines, chunk_events=chunk_events)

    got = {
        (r.site_id, r.session_id, r.seq): (r.run_id, r.n, r.event, r.live_ms)
        for r in det.events.select("site_id", "session_id", "seq", "run_id", "n", "event", "live_ms").collect()
    }
    assert got == events

    got_rej = {(r.site_id, r.session_id, r.seq): (r.run_id, r.reason) for r in det.ingested.rejected.collect()}
    assert got_rej == rejects

    got_med = {
        (r.site_id, r.session_id, r.run_id, r.block): r.median_f for r in det.blocks().collect()
    }
    assert got_med.keys() == medians.keys()
    assert all(close(got_med[k], medians[k]) for k in medians)

    got_hits = {
        (r.site_id, r.session_id, r.run_id, r.trigger_n): r.direction
        for r in anomalies.anomaly_hits(det.rate_table).collect()
    }
    assert got_hits == hits

    got_kept = {
        (r.site_id, r.session_id, r.run_id, r.trigger_n): (r.direction, r.centre_f, r.baseline_f)
        for r in det.kept.collect()
    }
    assert got_kept.keys() == kept.keys()
    for k, v in kept.items():
        assert got_kept[k][0] == v[0]
        assert close(got_kept[k][1], v[1]) and close(got_kept[k][2], v[2])


def test_exit_stops_sessions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    events, *_ = run_model(folder, stop_at_exit=True)
    det = Detection(spark, folder, chunk_lines=61, stop_at_exit=True)
    got = {
        (r.site_id, r.session_id, r.seq): (r.run_id, r.n, r.event, r.live_ms)
        for r in det.events.select("site_id", "session_id", "seq", "run_id", "n", "event", "live_ms").collect()
    }
    assert got == events
