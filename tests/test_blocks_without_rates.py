"""A complete block counts even if a stuck device clock leaves it without a single rate."""

from helpers import lines_for, session_row, write_folder
from ratewatch.plans import reports


def test_stuck_clock(spark):
    # Made up: the clock stands still from event 11 to event 32.
    times = [100 * min(k, 11) + 100 * max(k - 32, 0) for k in range(1, 46)]
    lines = lines_for("north", "s", [(k, t, 0) for k, t in enumerate(times, 1)])
    folder = write_folder(lines, [session_row("north", "s", 10, 4, 0.0, M=1e9)])

    (run,) = reports.run_summary(spark, folder).collect()
    assert (run.n_events, run.n_blocks) == (45, 4) and run.last_median_f > 0
    files = reports.file_manifest(spark, folder).orderBy("save_no").collect()
    assert [(f.kind, f.last_n, f.save_no) for f in files] == [("all", 10 * k, k) for k in (1, 2, 3, 4)]
    medians = {r.seq: r.value for r in reports.activity_log(spark, folder).where("activity = 'median'").collect()}
    assert medians.keys() == {10, 20, 30, 40} and medians[30] is None and medians[20] is not None
