"""Plan shape: built-in expressions only, no cartesian products, and no window
partitioned by a whole session or run."""

import os
import re

import pytest
from pyspark.sql import functions as F

from ratewatch.operators import anomalies, rates, scan
from ratewatch.operators.ingest import ingest
from ratewatch.plans import detection, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [detection.detect_anomalies, detection.block_medians, detection.anomaly_snapshots, reports.run_summary,
     reports.file_manifest, reports.detector_health],
)
def test_batch_plans_stay_in_the_jvm(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_windows_are_chunked(spark, data_root):
    d = detection.Detection(spark, os.path.join(data_root, "sf0.001"))
    for df in (d.events, d.rate_table):
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", _plan(df)):
            keys = spec.split(",")
            names = {k.strip().split("#")[0] for k in keys}
            assert names & {"chunk", "part", "bucket"} or "ASC" not in spec or names <= {
                "site_id", "session_id", "run_id", "chunk", "part", "block"
            }


def _exchange_sources(plan):
    """For each exchange, the first aggregate or scan down its first-child chain."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange" not in line or "BroadcastExchange" in line or "ReusedExchange" in line:
            continue
        for below in lines[i + 1:]:
            if "Aggregate" in below:
                found.append("aggregate")
                break
            if "Scan" in below:
                found.append(below.strip())
                break
    return found


def test_carry_joins_never_shuffle_the_large_side(spark, data_root):
    """With adaptive execution on and broadcasts off (so every join plans its
    shuffles), the only exchanges in ingest and in the cooldown's island carry
    move chunk summaries: the bucketed line and rate tables stay in place."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        d = detection.Detection(spark, os.path.join(data_root, "sf0.001"))
        lines_plan = _plan(d.ingested.lines)
        assert "Bucketed: true" in lines_plan
        sources = _exchange_sources(lines_plan)
        assert sources and set(sources) == {"aggregate"}, sources
        islands_plan = _plan(anomalies.hit_islands(d.rate_table))
        assert "Bucketed: true" in islands_plan
        assert set(_exchange_sources(islands_plan)) <= {"aggregate"}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_snapshots_meet_events_by_block(spark, data_root):
    """Spark may broadcast the kept triggers, so they must not be multiplied by their events first."""
    d = detection.Detection(spark, os.path.join(data_root, "sf0.001"))
    assert "sequence(" not in _plan(anomalies.anomaly_snapshots(d.rate_table, d.kept))


def test_a_long_session_is_cut_into_chunks(spark):
    lines = spark.range(200_000).selectExpr(
        "'a' AS site_id", "'s' AS session_id", "id AS seq", "timestamp_seconds(id) AS arrival_ts", "encode(concat(id, ' ', id, ' 1 1.0 0 1.0'), 'utf-8') AS line"
    )
    found = ingest(lines, None)
    assert found.lines.select("chunk").distinct().count() > 2
    assert found.events.agg(F.max("n")).first()[0] == 200_000
    assert rates.with_context(found.events).select("part").distinct().count() > 2


def test_window_pairs_share_their_chunks(spark, data_root, monkeypatch):
    made = []
    with_context = rates.with_context
    monkeypatch.setattr(rates, "with_context", lambda *args: made.append(1) or with_context(*args))
    reports.multi_window_anomalies(spark, os.path.join(data_root, "sf0.001"))
    assert len(made) == 1


def test_tasks_do_not_grow_with_the_lines(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    whole = detection.Detection(spark, folder, chunk_lines=50, chunk_events=50).rate_table
    monkeypatch.setattr(scan, "BUCKET_ROWS", 100)
    d = detection.Detection(spark, folder, chunk_lines=50, chunk_events=50)
    want = -(-d.lines.count() // 100)
    assert want > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for table, keys in ((d.ingested.lines, ["site_id", "session_id", "chunk"]), (d.rate_table, ["site_id", "session_id", "run_id", "part"])):
        assert f"SelectedBucketsCount: {want} out of {want}" in _plan(table.groupBy(*keys).count())
    assert d.rate_table.exceptAll(whole).isEmpty() and whole.exceptAll(d.rate_table).isEmpty()
