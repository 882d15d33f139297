"""Run recovery of 'all' archives against a brute-force pass over each session's files."""

import os

import pytest

from ratewatch.plans import archive


def _brute_force(spark, folder):
    ev = archive.archive_events(spark, folder).where("kind = 'all'").select(
        "site_id", "session_id", "path", "row_no", "arduino_time"
    ).toPandas()
    want = {}
    for (_, _), g in ev.groupby(["site_id", "session_id"]):
        run, offset, prev_last = 0, 0, None
        for path in sorted(g["path"].unique()):
            f = g[g["path"] == path].sort_values("row_no")
            first_t, last_t = f["arduino_time"].iloc[0], f["arduino_time"].iloc[-1]
            if prev_last is not None and first_t == first_t and prev_last == prev_last and first_t < prev_last:
                run, offset = run + 1, 0
            for row_no in f["row_no"]:
                want[(path, int(row_no))] = (run, offset + int(row_no))
            offset += len(f)
            prev_last = last_t
    return want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk_files", [2, 1 << 20])
def test_run_recovery_matches_brute_force(spark, data_root, folder_name, chunk_files):
    folder = os.path.join(data_root, folder_name)
    want = _brute_force(spark, folder)
    assert want
    got = {
        (r.path, r.row_no): (r.run_no, r.n)
        for r in archive.run_recovery(spark, folder, chunk_files=chunk_files)
        .select("path", "row_no", "run_no", "n").collect()
    }
    assert got == want


def _restarting_folder():
    """Made-up 'all' archive of one session whose device clock restarts twice."""
    import datetime as dt
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    starts = [1000, 9000, 200, 4000, 150, 900, 50]
    rows = []
    for i, t0 in enumerate(starts):
        name = f"20240101-0000{i:02d}-{i * 4 + 2}.csv"
        lines = [f"0.3.4,siteR,4,2,2.0,{i * 4 + 1},2024-01-01 00:00:{i:02d}+00:00",
                 "comp_time,event,arduino_time,adc,sipm,dead_time,temp,win_f,median_f"]
        for k in range(4):
            e = i * 4 + k + 1
            lines.append(f"20240101 0000{i:02d}.{k * 100:03d},{e},{t0 + 100 * k},300,30.50,{10 * e},20.50,1.5,")
        content = "\n".join(lines) + "\n"
        rows.append(dict(path=f"/archive/siteR/240101_000000/all/{name}", modified_ts=dt.datetime(2024, 1, 2),
                         length=len(content), content=content))
    folder = tempfile.mkdtemp(prefix="ratewatch-archive-")
    schema = pa.schema([("path", pa.string()), ("modified_ts", pa.timestamp("us", tz="UTC")),
                        ("length", pa.int64()), ("content", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "archive_files.parquet"))
    return folder


@pytest.mark.parametrize("chunk_files", [1, 2, 1 << 20])
def test_run_recovery_finds_clock_restarts(spark, chunk_files):
    folder = _restarting_folder()
    want = _brute_force(spark, folder)
    assert max(v[0] for v in want.values()) == 3
    got = {
        (r.path, r.row_no): (r.run_no, r.n)
        for r in archive.run_recovery(spark, folder, chunk_files=chunk_files)
        .select("path", "row_no", "run_no", "n").collect()
    }
    assert got == want
