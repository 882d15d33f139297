"""Cooldown over long islands of hits, against the sequential model.

A faulty detector whose rate flips on every event makes every tested event a
hit, so the whole run is one island. Small fold sizes send most of each island
through the pointer-doubling path.
"""

import os

import pytest

from helpers import lines_for, series, session_row, write_folder
from model import Settings, detect_run, ingest_session
from ratewatch.plans.detection import Detection
from test_detection_model import run_model


def _flipping_folder():
    # Made-up detector output: gaps alternate between 5 ms and 5 s.
    gaps = [(e, e, 5 if e % 2 else 5000) for e in range(1, 401)]
    lines = lines_for("siteF", "240101_000000", series(gaps))
    lines += lines_for("siteF", "240102_000000", series([(e, e, 5 if e % 3 else 4000) for e in range(1, 301)]))
    sessions = [
        session_row("siteF", "240101_000000", B=10, W=2, T=1.5),
        session_row("siteF", "240102_000000", B=12, W=3, T=1.2),
    ]
    settings = {
        ("siteF", "240101_000000"): Settings(B=10, W=2, T=1.5),
        ("siteF", "240102_000000"): Settings(B=12, W=3, T=1.2),
    }
    return write_folder(lines, sessions), lines, settings


def _model_kept(lines, settings):
    want, hit_count = {}, 0
    by_session = {}
    for r in lines:
        by_session.setdefault((r["site_id"], r["session_id"]), []).append((r["seq"], r["line"].decode(), None))
    for key, rows in by_session.items():
        evs, _ = ingest_session(sorted(rows), settings[key])
        assert len({e["run_id"] for e in evs}) == 1
        _, _, hits, kept = detect_run(evs, settings[key])
        hit_count += len(hits)
        for h in kept:
            want[key + (evs[0]["run_id"], h[0])] = h[1]
    return want, hit_count


@pytest.mark.parametrize("fold_events", [1, 7, 64, 4096])
def test_flipping_detector_matches_model(spark, fold_events):
    folder, lines, settings = _flipping_folder()
    want, hit_count = _model_kept(lines, settings)
    assert hit_count > 400 and len(want) > 100
    d = Detection(spark, folder, chunk_events=50, fold_events=fold_events)
    got = {(r.site_id, r.session_id, r.run_id, r.trigger_n): r.direction for r in d.kept.collect()}
    assert got == want


def test_odd_tables_with_small_fold(spark, data_root):
    folder = os.path.join(data_root, "odd")
    *_, kept = run_model(folder)
    d = Detection(spark, folder, chunk_lines=97, chunk_events=50, fold_events=3)
    got = {(r.site_id, r.session_id, r.run_id, r.trigger_n): r.direction for r in d.kept.collect()}
    assert got == {k: v[0] for k, v in kept.items()}
