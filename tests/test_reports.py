"""Reports against brute-force pandas over the (model-checked) events."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from ratewatch.plans import reports
from ratewatch.plans.detection import Detection


@pytest.fixture(scope="module")
def events(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    d = Detection(spark, folder, chunk_events=180)
    pdf = d.rate_table.select(
        "site_id", "session_id", "run_id", "n", "event", "arduino_time", "dead_time", "live_ms", "adc", "temp",
        "arrival_ts", "B", "W", "span_ms",
    ).toPandas()
    return folder, pdf.sort_values(["site_id", "session_id", "run_id", "n"]).reset_index(drop=True)


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_hourly_rates_and_temperature(spark, events):
    folder, ev = events
    ev = ev.copy()
    run = ["site_id", "session_id", "run_id"]
    ev["gap"] = ev.groupby(run)["live_ms"].diff()
    ev = ev[ev["arrival_ts"].notna()].copy()
    ev["hour"] = pd.to_datetime(ev["arrival_ts"]).dt.floor("h")
    g = ev.groupby(["site_id", "hour"])
    want = pd.DataFrame({"n_events": g.size(), "live_s": g["gap"].sum(min_count=1) / 1000.0, "n_gaps": g["gap"].count()})
    got = reports.hourly_site_rates(spark, folder).toPandas()
    got["hour"] = pd.to_datetime(got["hour"])
    got = got.set_index(["site_id", "hour"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    assert (got["n_events"].values == want["n_events"].values).all()
    for (_, g_row), (_, w_row) in zip(got.iterrows(), want.iterrows()):
        rate = w_row["n_gaps"] / w_row["live_s"] if w_row["n_gaps"] > 0 and w_row["live_s"] > 0 else None
        assert _close(None if pd.isna(g_row["rate_hz"]) else g_row["rate_hz"], rate)

    temps = ev.groupby(["site_id", "hour"])["temp"].mean()
    rates = {k: r for k, r in zip(got.index, got["rate_hz"]) if not pd.isna(r)}
    corr = {r.site_id: r for r in reports.temperature_rate_correlation(spark, folder).collect()}
    for site in {k[0] for k in rates}:
        keys = [k for k in rates if k[0] == site]
        if len(keys) < 3:
            assert site not in corr
            continue
        x = np.array([rates[k] for k in keys])
        y = np.array([temps[k] for k in keys])
        expected = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
        assert corr[site].n_hours == len(keys)
        assert _close(corr[site].corr, expected)


def test_health_and_tail(spark, events):
    folder, ev = events
    run = ["site_id", "session_id", "run_id"]
    ev = ev.copy()
    ev["prev_t"] = ev.groupby(run)["arduino_time"].shift()
    ev["prev_e"] = ev.groupby(run)["event"].shift()
    got = {(r.site_id, r.session_id, r.run_id): r for r in reports.detector_health(spark, folder).collect()}
    for key, g in ev.groupby(run):
        r = got[key]
        has_prev = g["prev_t"].notna()
        assert r.n_events == len(g)
        assert r.clock_stalls == int(((g["arduino_time"] == g["prev_t"]) & has_prev).sum())
        assert r.clock_reversals == int(((g["arduino_time"] < g["prev_t"]) & has_prev).sum())
        assert r.counter_jumps == int(((g["event"] != g["prev_e"] + 1) & has_prev).sum())
        assert r.adc_out_of_range == int(((g["adc"] < 0) | (g["adc"] > 1023)).sum())
        assert r.zero_spans == int(((g["n"] >= g["W"]) & (g["span_ms"] == 0)).sum())
    tails = {(r.site_id, r.session_id, r.run_id): r for r in reports.untested_tail(spark, folder).collect()}
    for key, g in ev.groupby(run):
        N, B, W = int(g["n"].max()), int(g["B"].iloc[0]), int(g["W"].iloc[0])
        t = tails[key]
        assert (t.n_events, t.untested_rates, t.partial_events, t.warmup_events) == (N, min(N, (B - 1) // 2), N % B, min(N, B + W - 2))
    shares = {(r.site_id, r.session_id, r.run_id): r for r in reports.dead_time_share(spark, folder).collect()}
    for key, g in ev.groupby(run):
        if len(g) < 2:
            assert key not in shares
            continue
        device = int(g["arduino_time"].iloc[-1] - g["arduino_time"].iloc[0])
        dead = int(g["dead_time"].iloc[-1] - g["dead_time"].iloc[0])
        assert (shares[key].device_ms, shares[key].dead_ms) == (device, dead)
        assert _close(shares[key].share, dead / device if device else None)


def test_archived_live_rates_recompute_exactly(spark, data_root):
    """Rates and medians recomputed from the archived 'all' files on the live
    clock equal the stored ones, row for row."""
    from ratewatch.plans import archive

    rows = archive.verify_archived_rates(spark, os.path.join(data_root, "sf0.01")).where("clock = 'live'").collect()
    assert rows
    assert sum(r.n_rates for r in rows) > 0 and sum(r.n_medians for r in rows) > 0
    for r in rows:
        assert r.n_rate_match == r.n_rates
        assert r.n_median_match == r.n_medians


def test_pulse_height_drift(spark, events):
    folder, ev = events
    heights = {key: np.sort(g["adc"].to_numpy()) for key, g in ev.groupby(["site_id", "session_id"])}
    want = {}
    for (site, session), new in heights.items():
        earlier = [name for s, name in heights if s == site and name < session]
        if earlier:
            old = heights[site, max(earlier)]
            at = np.union1d(new, old)
            share = lambda x: np.searchsorted(x, at, side="right") / len(x)
            want[site, session] = (max(earlier), len(new), len(old), pytest.approx(abs(share(new) - share(old)).max()), np.median(new) - np.median(old))
    got = {(r.site_id, r.session_id): tuple(r)[2:] for r in reports.pulse_height_drift(spark, folder).collect()}
    assert want and got == want
