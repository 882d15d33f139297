"""Known answers on two made-up event series."""

import pytest

from helpers import LONG_RUSH, RUSH_AND_PAUSE, lines_for, series, session_row, write_folder
from ratewatch.operators import anomalies
from ratewatch.plans import detection, reports
from ratewatch.plans.detection import Detection

def hits(high: range, low: range = range(0)) -> dict[int, str]:
    return dict.fromkeys(high, "HIGH") | dict.fromkeys(low, "LOW")


CASES = [
    (RUSH_AND_PAUSE, (20, 6, 2.5), hits(range(65, 70), range(128, 135)), {65: 56, 128: 119, 134: 125}),
    (RUSH_AND_PAUSE, (32, 8, 2.0), hits(range(71, 78), range(134, 143)), {71: 56, 134: 119, 142: 127}),
    (LONG_RUSH, (24, 5, 3.0), hits(range(59, 70)), {59: 48, 64: 53, 69: 58}),
    (LONG_RUSH, (24, 5, 9.0), {}, {}),
    (LONG_RUSH, (36, 12, 2.0), hits(range(68, 78)), {68: 51}),
]


@pytest.mark.parametrize("events,params,expected,kept", CASES)
def test_hits_kept_and_snapshots(spark, events, params, expected, kept):
    B, W, T = params
    folder = write_folder(lines_for("north", "240101_000000", events), [session_row("north", "240101_000000", B, W, T, M=30.0)])
    d = Detection(spark, folder, chunk_lines=17, chunk_events=B * 3)
    got_hits = {r.trigger_n: r.direction for r in anomalies.anomaly_hits(d.rate_table).collect()}
    assert got_hits == expected
    got_kept = {r.trigger_n: r.centre_event for r in d.kept.collect()}
    assert got_kept == kept
    snaps = anomalies.anomaly_snapshots(d.rate_table, d.kept).collect()
    for trigger in kept:
        ns = sorted(r.n for r in snaps if r.trigger_n == trigger)
        assert ns == list(range(trigger - B + 1, trigger + 1))
        ordered = sorted((r for r in snaps if r.trigger_n == trigger), key=lambda r: r.n)
        assert ordered[B // 2].event == kept[trigger]
        assert [r.median_f for r in ordered if r.n == trigger] == [None]


def test_save_order_and_first_block(spark):
    folder = write_folder(lines_for("north", "s", RUSH_AND_PAUSE), [session_row("north", "s", 32, 8, 2.0, M=30.0)])
    man = reports.file_manifest(spark, folder).orderBy("save_no").collect()
    assert [r.kind for r in man] == ["all", "all", "anomaly", "all", "all", "anomaly", "anomaly"]
    assert [r.last_n for r in man if r.kind == "all"] == [32, 64, 96, 128]
    ann = detection.annotated_events(spark, folder).where("block = 0").orderBy("n").collect()
    assert [r.win_f is None for r in ann[:7]] == [True] * 7 and ann[7].win_f is not None
    assert [r.n for r in ann if r.median_f is not None] == [32]


def test_ceiling_sets_status(spark):
    folder = write_folder(lines_for("north", "s", RUSH_AND_PAUSE), [session_row("north", "s", 20, 6, 2.5, M=1.0)])
    blocks = detection.block_medians(spark, folder).collect()
    assert blocks and all(r.status == "MEDIAN_FREQUENCY_EXCEEDED" for r in blocks)
    ann = detection.annotated_events(spark, folder).where("median_f IS NOT NULL").count()
    assert ann == 0


def test_threshold_zero_gives_no_hits(spark):
    folder = write_folder(lines_for("north", "s", RUSH_AND_PAUSE), [session_row("north", "s", 20, 6, 0.0)])
    assert detection.anomaly_hits(spark, folder).count() == 0
    assert detection.block_medians(spark, folder).count() == 7


@pytest.mark.parametrize("chunk_events", [8, 1000])
def test_block_without_any_rate_gives_no_baseline(spark, chunk_events):
    # Live time stands still from event 8 to 13, so the third block of four has no rate.
    events = series([(1, 8, 100), (9, 13, 10), (14, 24, 100)])
    folder = write_folder(lines_for("north", "s", events), [session_row("north", "s", 4, 2, 2.0, M=30.0)])
    d = Detection(spark, folder, chunk_events=chunk_events)
    assert {r.block: r.median_f is None for r in d.blocks().collect()} == {b: b == 2 for b in range(6)}
    no_baseline = d.rate_table.where("baseline_f IS NULL AND n > 4").select("n").collect()
    assert sorted(r.n for r in no_baseline) == [13, 14, 15, 16]
