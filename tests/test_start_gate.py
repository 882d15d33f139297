"""Start gate and header rules equal the sequential model's, also when a session is taken in by parts."""

import datetime as dt
import random

from model import Settings, ingest_session
from pyspark.sql import functions as F

from ratewatch.operators.ingest import line_states
from ratewatch.sources.tables import DETECTOR_LINES

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Made-up lines: banners, start marks, both at once, events, and a bad one.
LINES = ["### boot", "GO", "GO ### GO", "1 2 3 4.0 5 6.0", "7 8 9 1.5 2 3.5", "1 2 GO 4 5 6", "oops"]
PARAMS = "site_id string, session_id string, marker string, header_lines int, B int, W int, T double, M double, save_all boolean, version string"


def test_gate_and_header(spark):
    rng = random.Random(2)
    sessions = [(f"s{i}", rng.choice([None, "GO"]), rng.choice([0, 0, 2, 6]), [rng.choice(LINES) for _ in range(rng.randrange(1, 25))]) for i in range(150)]
    params = spark.createDataFrame([("a", s, marker, header, 10, 3, 2.0, 1.0, True, "1") for s, marker, header, _ in sessions], PARAMS)
    rows = [("a", s, seq, T, line.encode(), T) for s, _, _, lines in sessions for seq, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, DETECTOR_LINES)
    want = {}
    for s, marker, header, texts in sessions:
        events, rejects = ingest_session([(seq, t, T) for seq, t in enumerate(texts, 1)], Settings(marker=marker, header=header))
        want.update({(s, e["seq"]): ("event", e["run_id"], e["n"]) for e in events} | {(s, seq): ("rejected", run, None) for seq, run, _ in rejects})

    def found(df):
        rows = df.where("kind IN ('event', 'rejected')").select("session_id", "seq", "kind", "run_id", "n").collect()
        return {(r.session_id, r.seq): (r.kind, r.run_id, r.n) for r in rows}

    for chunk in (4, 1000):
        assert found(line_states(lines, params, chunk)) == want

    first = line_states(lines.where("seq <= 9"), params, 4)
    last = first.groupBy("site_id", "session_id").agg(F.max_by(F.struct("pos", "run_id", "gate", "started"), "seq").alias("s"), F.max(F.struct("run_id", "n")).alias("e"))
    n = F.when(F.col("e.run_id") == F.col("s.run_id"), F.col("e.n"))
    state = last.select("site_id", "session_id", F.col("s.pos").alias("s_pos"), F.col("s.run_id").alias("s_run"), F.col("s.gate").alias("s_gate"),
                        F.col("s.started").alias("s_started"), n.alias("s_n"))
    second = line_states(lines.where("seq > 9"), params.join(state, ["site_id", "session_id"], "left"), 4)
    assert found(first) | found(second) == want
