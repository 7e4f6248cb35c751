import os

import pytest
from pyspark.sql import functions as F

from placeflow.operators import records, reports
from placeflow.plans import status as st
from placeflow.streaming import status as ss

ONCE = {"availableNow": True}


def _split_files(df, folder, key, parts):
    """Write a table as several Parquet files in key order, like broker segments."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, incoming):
    """Move finished files into the watched folder, one segment at a time."""
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(incoming, f"{os.path.basename(p)}-{name}"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def status_segments(spark, sf001, scratch):
    lines = st.status_lines(spark, sf001)
    parts = _split_files(lines, os.path.join(scratch, "segments"), "msg_offset", 4)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    return lines.schema, parts, incoming, scratch


def test_sliding_windows_hold_each_event_once_or_twice(spark):
    lines = spark.createDataFrame(
        [(1, "2025-01-01 00:00:00", "2025/01/01 00:00:05.000 ,C,S,X,Success"),
         (2, "2025-01-01 00:00:00", "2025/01/01 00:00:20.000 ,C,S,X,Success"),
         (3, "2025-01-01 00:00:00", "2025/01/01 00:00:50.000 ,C,S,X,Success")],
        "msg_offset long, arrived string, line string").withColumn("arrived", F.col("arrived").cast("timestamp"))
    events = records.parse_status(lines)
    windows = ss.window_counts(events, ["state"], "60 seconds", "45 seconds").collect()
    per_start = {r.window_start.strftime("%H:%M:%S"): r["count"] for r in windows}
    # 5 s falls in [-45, 15) and [0, 60); 20 s only in [0, 60); 50 s in [0, 60) and [45, 105).
    assert per_start == {"23:59:15": 1, "00:00:00": 3, "00:00:45": 1}


def test_log_words_restart_every_interval(spark):
    # Made-up log lines, 10-second intervals apart.
    logs = spark.createDataFrame(
        [("2025-01-01 00:00:01", "a b a"), ("2025-01-01 00:00:12", "a b a"),
         ("2025-01-01 00:00:19", "b")], "logged_at string, message string").withColumn(
        "logged_at", F.col("logged_at").cast("timestamp"))
    from placeflow.operators.tables import space_tokens
    words = logs.select(F.window("logged_at", "10 seconds").start.alias("b"),
                        F.explode(space_tokens("message")).alias("w")).groupBy("b", "w").count()
    got = {(r.b.second, r.w): r["count"] for r in words.collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (10, "a"): 2, (10, "b"): 2}


def test_recent_filter_never_crosses_midnight():
    import datetime as dt
    start, end = reports.recent_hours_bounds(10, dt.datetime(2026, 3, 31, 3, 15))
    assert start == dt.datetime(2026, 3, 31, 0, 0) and end == dt.datetime(2026, 3, 31, 4, 0)
