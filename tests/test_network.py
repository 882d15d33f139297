"""Network reports against brute force, on made-up triggers and rates."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratewatch.operators import network
from ratewatch.plans import network as plans
from ratewatch.plans.detection import Detection
from ratewatch.plans.reports import hourly_rates
from ratewatch.work import WorkTables

S = 1_000_000
SCHEMA = "site_id string, direction string, us long"


def made_up_triggers(seed, n, sites, span_s):
    rng = random.Random(seed)
    # Whole multiples of 30 s give gaps of exactly the allowed length, and ties.
    times = [rng.choice([rng.randrange(span_s * S), rng.randrange(1 + span_s // 30) * 30 * S]) for _ in range(n)]
    return [(rng.choice("ABCDEFGH"[:sites]), rng.choice(["HIGH", "LOW"]), 1_700_000_000 * S + t) for t in times]


def events(rows, dt_s):
    chain, out = [], []
    for row in sorted(rows, key=lambda r: (r[2], r[0])) + [("", "", math.inf)]:
        if chain and row[2] - chain[-1][2] > dt_s * S:
            if len({r[0] for r in chain}) > 1:
                high = sum(r[1] == "HIGH" for r in chain)
                out.append((chain[0][2], chain[-1][2], len({r[0] for r in chain}), high, len(chain) - high, chain[0][0]))
            chain = []
        chain.append(row)
    return out


def micros(ts):
    return round(ts.replace(tzinfo=ts.tzinfo or dt.timezone.utc).timestamp() * S)


@pytest.mark.parametrize("n,span_s", [(400, 9000), (400, 90_000), (3, 10), (0, 1)])
def test_network_events(spark, n, span_s):
    rows = made_up_triggers(n, n, 5, span_s)
    got = network.network_events(spark.createDataFrame(rows, SCHEMA), 60.0, WorkTables(spark, "test")).selectExpr(
        "unix_micros(start_ts)", "unix_micros(end_ts)", "n_sites", "n_high", "n_low", "first_site_id"
    )
    assert sorted(map(tuple, got.collect())) == events(rows, 60.0)


def significance(rows, dt_s, shift_s, shifts):
    times = defaultdict(list)
    for site, _, us in rows:
        times[site].append(us)
    out = {}
    for a in times:
        for b in times:
            if a < b:
                n = Counter(k for x in times[a] for y in times[b] for k in range(-shifts, shifts + 1) if abs(y + k * shift_s * S - x) <= dt_s * S)
                if n[0]:
                    out[a, b] = (n[0], sum(n[k] for k in n if k) / (2 * shifts), sum(n[k] >= n[0] for k in n if k))
    return out


@pytest.mark.parametrize("dt_s,shift_s,shifts", [(60, 600, 50), (45, 100, 7)])
def test_coincidence_significance(spark, dt_s, shift_s, shifts):
    rows = made_up_triggers(1, 150, 6, 80_000) + [("X", "LOW", 5 * S), ("Y", "LOW", (5 + dt_s) * S), ("Z", "LOW", (5 + 2 * dt_s) * S + 1)]
    work = WorkTables(spark, "test")
    got = network.coincidence_significance(spark.createDataFrame(rows, SCHEMA), dt_s, shift_s, shifts, work).collect()
    want = significance(rows, dt_s, shift_s, shifts)
    assert {(r.a_site_id, r.b_site_id): (r.n_pairs, pytest.approx(r.expected), r.n_shifts_as_many) for r in got} == want


def intensity(rows):
    """Least squares over all unknowns at once, one linked group at a time."""
    left, out = [r for r in rows if r[3]], {}
    while left:
        sites, hours = {left[0][0]}, set()
        for _ in left:
            hours |= {r[1] for r in left if r[0] in sites}
            sites |= {r[0] for r in left if r[1] in hours}
        own, left = [r for r in left if r[0] in sites], [r for r in left if r[0] not in sites]
        s, h = sorted(sites), sorted(hours)
        x, y = np.zeros((len(own), len(s) + len(h))), np.zeros(len(own))
        for i, (site, hour, n, rate) in enumerate(own):
            x[i, s.index(site)] = x[i, len(s) + h.index(hour)] = math.sqrt(n)
            y[i] = math.sqrt(n) * math.log(rate)
        fit = np.linalg.lstsq(x, y, rcond=None)[0][len(s) :]
        for hour, value in zip(h, np.exp(fit - fit.mean())):
            out[hour] = (h[0], sum(r[1] == hour for r in own), value)
    return out


def check_intensity(found, want):
    got = {r.hour.replace(tzinfo=None): r for r in found.collect()}
    assert got.keys() == want.keys()
    for hour, (start, n, value) in want.items():
        assert (got[hour].group_start.replace(tzinfo=None), got[hour].n_sites) == (start, n)
        assert math.isclose(got[hour].intensity, value, rel_tol=1e-8)


def test_network_intensity(spark):
    rng = random.Random(4)
    hour = lambda k: dt.datetime(2024, 5, 1) + dt.timedelta(hours=k)
    # A chain of sites that overlap by an hour, a pair of sites on their own, a lone site, and hours without a rate.
    rows = [(f"chain{i}", hour(5 * i + k), rng.randrange(1, 900), rng.uniform(0.05, 3)) for i in range(6) for k in range(6)]
    rows += [(s, hour(100 + k), rng.randrange(1, 900), rng.uniform(0.05, 3)) for s in ("p", "q") for k in rng.sample(range(9), 7)]
    rows += [("lone", hour(k), 10 + k, rng.uniform(0.05, 3)) for k in (200, 201, 300)] + [("p", hour(400), 1, None)]
    hourly = spark.createDataFrame(rows, "site_id string, hour timestamp, n_events long, rate_hz double")
    check_intensity(network.network_intensity(hourly, WorkTables(spark, "test")), intensity(rows))


def test_reports_of_the_landed_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    d = Detection(spark, folder)
    rows = [tuple(r) for r in plans.placed_triggers(d).collect()]
    assert [micros(r.start_ts) for r in plans.network_events(spark, folder).orderBy("start_ts").collect()] == [e[0] for e in events(rows, 60.0)]
    got = {(r.a_site_id, r.b_site_id): (r.n_pairs, pytest.approx(r.expected), r.n_shifts_as_many) for r in plans.coincidence_significance(spark, folder).collect()}
    assert got == significance(rows, 60, 600, 50)
    hourly = [(r.site_id, r.hour.replace(tzinfo=None), r.n_events, r.rate_hz) for r in hourly_rates(d).collect()]
    check_intensity(plans.network_intensity(spark, folder), intensity(hourly))
