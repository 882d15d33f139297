"""Random sessions, cut into random chunk sizes, against the sequential model."""

import datetime as dt
import random

import pytest

from helpers import T0, session_row, write_folder
from model import Settings, detect_run, ingest_session
from ratewatch.operators import anomalies
from ratewatch.plans.detection import Detection


def _random_session(rng, site, session, marker):
    """Made-up detector output: events with bursts, reboots, markers and noise."""
    texts, t, event = [], 0, 0
    for _ in range(rng.randint(150, 400)):
        r = rng.random()
        if r < 0.03:
            texts.append(rng.choice(["### boot ###", "##########", f"### {marker} ###" if marker else "###"]))
            event, t = 0, 0
        elif r < 0.06 and marker:
            texts.append(rng.choice([marker, f"-- {marker} --"]))
        elif r < 0.08:
            texts.append(rng.choice(["", "x" * 50, "1 2 3", "4O2 1 2 3 4 5", "1 2 3 nan 4 5", "junk words here"]))
        elif r < 0.085:
            texts.append("exit")
        else:
            event += rng.choice([1, 1, 1, 2])
            t += rng.choice([0, 20, 100, 400, 1000, 2500])
            dead = event * 10
            extra = rng.choice(["", " det7", "\r"])
            texts.append(f"{event} {t} {rng.randint(0, 1100)} {rng.random() * 50:.2f} {dead} 20.5{extra}")
    lines = []
    for seq, text in enumerate(texts, start=1):
        lines.append(dict(site_id=site, session_id=session, seq=seq, arrival_ts=T0 + dt.timedelta(seconds=seq),
                          line=text.encode(), landed_ts=T0 + dt.timedelta(hours=1)))
    return lines


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sessions_match_model(spark, seed):
    rng = random.Random(seed)
    lines, sessions, settings = [], [], {}
    for i in range(4):
        marker = rng.choice([None, "GO", "start"])
        header = 0 if marker else rng.choice([0, 0, 6])
        B, W = rng.choice([(12, 4), (25, 5), (30, 10), (31, 3)])
        T = rng.choice([0.0, 1.5, 2.0, 3.0])
        site, session = f"site{i % 2}", f"2401{i:02d}_000000"
        lines += _random_session(rng, site, session, marker)
        sessions.append(session_row(site, session, B, W, T, M=rng.choice([0.5, 5.0]), marker=marker, header=header))
        settings[(site, session)] = Settings(marker=marker, header=header, B=B, W=W, T=T)
    folder = write_folder(lines, sessions)
    stop = seed == 3
    d = Detection(spark, folder, chunk_lines=rng.choice([7, 23, 64]), chunk_events=rng.choice([40, 90]),
                  stop_at_exit=stop)

    want_events, want_kept = {}, {}
    by_session = {}
    for r in lines:
        by_session.setdefault((r["site_id"], r["session_id"]), []).append((r["seq"], r["line"].decode(), None))
    for key, rows in by_session.items():
        evs, _ = ingest_session(sorted(rows), settings[key], stop_at_exit=stop)
        runs = {}
        for e in evs:
            want_events[key + (e["seq"],)] = (e["run_id"], e["n"])
            runs.setdefault(e["run_id"], []).append(e)
        for run_id, revs in runs.items():
            *_, kept = detect_run(revs, settings[key])
            for h in kept:
                want_kept[key + (run_id, h[0])] = h[1]

    got_events = {(r.site_id, r.session_id, r.seq): (r.run_id, r.n) for r in d.events.collect()}
    assert got_events == want_events
    got_kept = {(r.site_id, r.session_id, r.run_id, r.trigger_n): r.direction for r in d.kept.collect()}
    assert got_kept == want_kept
    assert anomalies.anomaly_snapshots(d.rate_table, d.kept).count() == sum(
        settings[k[:2]].B for k in want_kept
    )
