import math

import pytest
from pyspark.sql import functions as F

from placeflow.functions.delay import delay_ms
from placeflow.operators import logs, tables
from placeflow.plans import logs as lg
from tests.oracle import assert_same

CASES = [
    ("delay_extract", lg.delay_extract, lg.DELAY_EXTRACT_SQL),
    ("delay_mean_by_host", lg.delay_mean_by_host, lg.DELAY_MEAN_BY_HOST_SQL),
    ("word_count", lg.word_count, lg.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


DELAY_CASES = [
    ("took 12.5 ms", 12.5), ("7MS", 7.0), ("time=12.5 ms", 12.5),
    ("3 s", 0.0), ("elapsed=42", 0.0), ("5 msec", 0.0), ("5 ms ", 0.0), ("42", 0.0),
    ("none", None), ("v1.2.3 took 3 ms", None), ("status|5 ms", None), ("1.2.3 ms", None),
    (".", None), ("done in 4 ms\nat line 2", None), ("line one\nthen 9 ms", 9.0),
]


def test_delay_rules(spark):
    df = spark.createDataFrame(DELAY_CASES, "message string, expected double")
    for row in df.select("message", "expected", delay_ms("message").alias("got")).collect():
        assert row.got == row.expected, row


def test_space_tokens(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("Ab ab",)], "value string")
    got = [r.t for r in df.select(tables.space_tokens("value").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["Ab", "ab"]]


def test_quantiles_within_rank_error(spark, sf001):
    approx = {r.host: r for r in lg.approx_delay_quantiles_by_host(spark, sf001).collect()}
    delays = lg.logs.extract_delays(lg.service_log(spark, sf001), key="host").where(
        F.col("delay_ms").isNotNull())
    grouped = delays.groupBy("host").agg(F.sort_array(F.collect_list("delay_ms")).alias("v")).collect()
    assert len(grouped) == len(approx)
    for row in grouped:
        values, n = row.v, len(row.v)
        got = approx[row.host]
        assert got.n == n
        for p, q in ((0.5, got.p50), (0.95, got.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (row.host, p)


def test_distinctive_words_of_built_lines(spark):
    # Log lines made up for the test.
    rows = [("a", "up disk disk"), ("a", "up  fan"), ("b", "up fan net"), (None, "up"), ("b", None),
            ("a", ""), ("b", " ")]
    lines = spark.createDataFrame(rows, "host string, value string")
    got = {(r.host, r["rank"]): (r.word, r["count"], round(r.score, 6))
           for r in logs.distinctive_words(lines, "host", top=2).collect()}
    assert got == {("a", 1): ("disk", 2, round(2 * math.log(3), 6)),
                   ("a", 2): ("fan", 1, round(math.log(1.5), 6)),
                   ("b", 1): ("net", 1, round(math.log(3), 6)),
                   ("b", 2): ("fan", 1, round(math.log(1.5), 6))}
    assert logs.distinctive_words(lines.limit(0), "host").count() == 0
