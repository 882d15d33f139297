"""Column functions, configuration rules, archive formats and file round trips."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from ratewatch.functions.columns import buffer_file_name, session_name, site_id
from ratewatch.plans import archive


def test_site_id_formats_numbers_plainly(spark):
    df = spark.createDataFrame(
        [("north", 51.5, -0.1, 30), ("tiny", 0.0005, 12345678.25, 7), ("round", 10.0, -3.0, 0)],
        "name string, lat double, lon double, h int",
    )
    got = [r.s for r in df.select(site_id(F.col("name"), F.col("lat"), F.col("lon"), F.col("h")).alias("s")).collect()]
    assert got == ["north_51_5_-0_1_30", "tiny_0_0005_12345678_25_7", "round_10_0_-3_0_0"]


def test_names_from_times(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 11, 7, 53, 45, tzinfo=dt.timezone.utc), "Asia/Tokyo", 42)], "ts timestamp, tz string, e int"
    )
    r = df.select(session_name(F.col("ts"), F.col("tz")).alias("s"), buffer_file_name(F.col("ts"), F.col("e")).alias("f")).first()
    assert r.s == "260311_165345"
    assert r.f == "20260311-075345-42.csv"


# Made-up configuration documents, one per broken rule.
DOCS = {
    1: '{"user": {"name": "a", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30}, '
       '"event_files": {"save_all": true}, "system": {"buff_size": 90, "window_size": 10, "anomaly_threshold": 2.0, '
       '"max_median_frequency": 1.0}}',
    2: '{"user": {"name": "b", "latitude": 51, "longitude": -0.1, "height_above_sea_level": 30}, '
       '"system": {"buff_size": 90, "window_size": 10, "anomaly_threshold": 2.0}}',
    3: '{"user": {"name": "c", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30.5}, '
       '"system": {"buff_size": 90, "window_size": 10, "anomaly_threshold": 2.0}}',
    4: '{"user": {"name": "d", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30}, "system": [1, 2]}',
    5: '{"user": {"name": "e", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30}, '
       '"system": {"buff_size": 90, "window_size": "10", "anomaly_threshold": 2.0}}',
    6: '{"user": {"name": "f", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30}, '
       '"system": {"buff_size": 90, "window_size": [10, 20], "anomaly_threshold": [2.0]}}',
    7: '{"user": {"name": "", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30}, '
       '"system": {"buff_size": 90, "window_size": 10, "anomaly_threshold": 2.0}}',
    8: '{"user": {"name": "h", "latitude": 0.0, "longitude": 0.0, "height_above_sea_level": 30}, '
       '"system": {"buff_size": 90, "window_size": 10, "anomaly_threshold": 2.0}}',
    9: '{"user": {"name": "i", "latitude": 51.5',
    10: '{"user": {"name": "j", "latitude": 51.5, "longitude": -0.1, "height_above_sea_level": 30}, '
        '"event_files": {"save_all": false}, "system": {"buff_size": 90, "window_size": [10, 5], '
        '"anomaly_threshold": [2.0, 3.0], "max_median_frequency": 1.5}}',
}


def _configs_folder():
    folder = tempfile.mkdtemp(prefix="ratewatch-cfg-")
    rows = [dict(config_id=k, submitted_ts=dt.datetime(2026, 1, k, tzinfo=dt.timezone.utc), doc=v) for k, v in DOCS.items()]
    schema = pa.schema([("config_id", pa.int64()), ("submitted_ts", pa.timestamp("us", tz="UTC")), ("doc", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "site_configs.parquet"))
    return folder


def _archive_folder(files):
    folder = tempfile.mkdtemp(prefix="ratewatch-arch-")
    rows = [dict(path=p, modified_ts=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), length=len(c.encode()), content=c)
            for p, c in files.items()]
    schema = pa.schema([("path", pa.string()), ("modified_ts", pa.timestamp("us", tz="UTC")), ("length", pa.int64()),
                        ("content", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "archive_files.parquet"))
    return folder


HEADER = "comp_time,event,arduino_time,adc,sipm,dead_time,temp,win_f,median_f"


def test_both_metadata_formats_and_time_reconstruction(spark):
    # Made-up archive files: a current-format file with anchor event 3 and an
    # old-format file with CRLF endings and an empty site field.
    current = "\n".join([
        "0.3.4,north_51_5_-0_1_30,4,2,2.0,3,2024-01-01 00:00:03.100000+00:00", HEADER,
        "20240101 000003.100,3,5000,1,1.0,50,20.0,,",
        "20240101 000005.600,4,7500,1,1.0,80,20.0,0.8,",
        "20240101 000000.100,1,900,1,1.0,10,20.0,,",
        "20240101 000001.800,2,2600,1,1.0,30,20.0,1.1,0.9",
    ]) + "\n"
    old = "\r\n".join(["0.2.3, , 4, 2, 2.0", HEADER, "20240101 000001.000,1,1000,1,1.0,10,20.0,,"]) + "\r\n"
    folder = _archive_folder({
        "/landing/archive/north_51_5_-0_1_30/240101_000000/all/20240101-000003-3.csv": current,
        "/landing/archive/north_51_5_-0_1_30/240101_000000/anomaly/20240101-000001.csv": old,
        "/landing/archive/north_51_5_-0_1_30/240101_000000/all/notes.txt": "x",
    })
    meta = {r.kind: r for r in archive.file_metadata(spark, folder).collect()}
    assert set(meta) == {"all", "anomaly"}
    assert meta["all"].old_format is False and meta["all"].anchor_event == 3 and meta["all"].n_rows == 4
    assert meta["anomaly"].old_format is True and meta["anomaly"].site is None and meta["anomaly"].B == 4
    offsets = {r.event: r.utc_time for r in archive.reconstruct_utc(spark, folder).collect() if r.utc_time}
    base = dt.datetime(2024, 1, 1, 0, 0, 3, 100000)
    got = {e: round((t.replace(tzinfo=None) - base).total_seconds() * 1000) for e, t in offsets.items()}
    assert got == {3: 0, 4: 2470, 1: -4060, 2: -2380}
    assert archive.archive_completeness(spark, folder).count() == 1


def test_text_lines_are_numbered_across_splits(spark):
    from ratewatch.sources.files import read_text_lines

    root = tempfile.mkdtemp(prefix="ratewatch-text-")
    os.makedirs(os.path.join(root, "north", "240101_000000"))
    path = os.path.join(root, "north", "240101_000000", "lines.txt")
    with open(path, "w") as f:
        for i in range(1, 5001):
            f.write(f"{i} {i * 100} 300 30.5 {i * 10} 20.5\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_text_lines(spark, os.path.join(root, "*", "*", "*.txt")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5000
    assert all(int(r.line.decode().split()[0]) == r.seq for r in rows)
    assert {(r.site_id, r.session_id) for r in rows} == {("north", "240101_000000")}
