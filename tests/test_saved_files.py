"""Saved buffer files: names of their own, loading of folder trees, and detection from archived blocks."""

import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from model import Settings, detect_run
from ratewatch.plans import archive
from ratewatch.plans.folders import FolderConflict, load_buffer_folders

HEADER = "comp_time,event,arduino_time,adc,sipm,dead_time,temp,win_f,median_f"


def rows(df):
    return sorted(map(repr, (tuple(r) for r in df.select("path", "row_no", "event", "time", "sipm", "win_f", "median_f").collect())))


def test_folders_that_disagree_are_refused(spark, scratch):
    def text(threshold, event):
        return f"0.3.4,s,2,2,{threshold},{event},2024-01-01 00:00:00+00:00\r\n{HEADER}\r\n20240101 000000.000,{event},5,300,30.5,1,20.5,,\r\n"

    # Made-up files, some with names that Spark's own readers skip.
    files = {
        "/a/s1/all/_first.csv": text(2.0, 1), "/a/s1/all/.second.csv": text(2.0, 2), "/a/s1/all/dritte ü%20=1.csv": text(2.0, 3),
        "/a/s1/all/notes.txt": "not a buffer file", "/a/s1/anomaly/x.csv": text(2.0, 4), "/a/s1/anomaly/y.csv": text(3.0, 5),
        "/_b/s2/all/x.csv": text(9.0, 6), "/_b/s2/all/cut.csv": text(9.0, 7)[:150],
    }
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/tree{path}"), exist_ok=True)
        with open(f"{scratch}/tree{path}", "w", newline="") as out:
            out.write(content)
    os.makedirs(f"{scratch}/tree/a/empty/all")
    table = [{"path": path, "modified_ts": None, "length": len(content), "content": content} for path, content in files.items()]
    types = [("path", pa.string()), ("modified_ts", pa.timestamp("us", tz="UTC")), ("length", pa.int64()), ("content", pa.string())]
    pq.write_table(pa.Table.from_pylist(table, schema=pa.schema(types)), f"{scratch}/archive_files.parquet")

    got = load_buffer_folders(spark, f"{scratch}/tree", refused=f"{scratch}/refused")
    assert rows(got) == rows(archive.load_archive_events(spark, scratch).where("NOT (site_id = 'a' AND kind = 'anomaly')"))
    assert {r.event for r in got.collect()} >= {1, 2, 3, 6}
    assert [(r.site_id, r.session_id, r.kind) for r in spark.read.parquet(f"{scratch}/refused").collect()] == [("a", "s1", "anomaly")]
    with pytest.raises(FolderConflict):
        load_buffer_folders(spark, f"{scratch}/tree", strict=True)


@pytest.mark.parametrize("chunk_rows", [7, 1 << 20])
def test_detection_from_archived_blocks(spark, data_root, chunk_rows):
    folder = f"{data_root}/sf0.01"
    meta = {r.path: r for r in archive.file_metadata(spark, folder).collect()}
    runs = defaultdict(list)
    for r in archive.run_recovery(spark, folder).collect():
        if None not in (r.event, r.arduino_time, r.dead_time):
            runs[r.site_id, r.session_id, r.run_no].append(r)
    want = {}
    for (site, session, run), found in runs.items():
        found.sort(key=lambda r: r.n)
        first = min(p for p, m in meta.items() if (m.site_id, m.session_id, m.kind) == (site, session, "all"))
        m = meta[first]
        st = Settings(B=m.B or 90, W=m.W or 10, T=2.0 if m.T is None else m.T)
        events = [dict(n=i, arduino_time=r.arduino_time, live_ms=r.arduino_time - r.dead_time) for i, r in enumerate(found, 1)]
        for n, direction, centre, baseline in detect_run(events, st)[3]:
            middle = found[n - 1 - (st.B - 1) // 2]
            want[site, session, run, n] = (found[n - 1].path, middle.event, middle.time, direction, pytest.approx(centre), pytest.approx(baseline))
    got = archive.redetect_archive(spark, folder, chunk_rows).collect()
    assert want and {(r.site_id, r.session_id, r.run_no, r.trigger_n): tuple(r)[4:] for r in got} == want
