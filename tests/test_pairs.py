import pytest

from placeflow.operators import tables
from placeflow.plans import pairs as pr
from tests.oracle import assert_same

CASES = [
    ("key_value_lines", pr.key_value_lines, pr.KEY_VALUE_LINES_SQL),
    ("lines_to_pairs", pr.lines_to_pairs, pr.LINES_TO_PAIRS_SQL),
    ("sequence_file_roundtrip", pr.sequence_file_roundtrip, pr.SEQUENCE_FILE_ROUNDTRIP_SQL),
    ("concat_by_key", pr.concat_by_key, pr.CONCAT_BY_KEY_SQL),
    ("sort_by_key", pr.sort_by_key, pr.SORT_BY_KEY_SQL),
    ("mean_value", pr.mean_value, pr.MEAN_VALUE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pair_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_sort_by_key_is_ordered(spark, sf001):
    keys = [r.key for r in pr.sort_by_key(spark, sf001).collect()]
    assert keys == sorted(keys)


def test_concat_by_key_orders_values(spark):
    pairs = spark.createDataFrame(
        [(1, 3, "c"), (1, 1, "a"), (1, 2, None), (2, 5, None), (1, 4, "d")],
        "k long, o long, v string")
    got = {r.k: r.values for r in tables.concat_by_key(pairs, "k", "v", "o").collect()}
    assert got == {1: "acd", 2: ""}


def test_mean_of_nothing(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    row = tables.mean_value(df, "x").first()
    assert (row.total, row.n, row.mean) == (None, 0, None)


def test_concat_by_key_with_a_hot_key_over_many_slices(spark):
    rows = [(1, i, "ab"[i % 2]) for i in range(2000)] + [(2, 5, "z"), (3, 1, None)]
    pairs = spark.createDataFrame(rows, "k long, o long, v string").repartition(3)
    got = {r.k: r.values for r in tables.concat_by_key(pairs, "k", "v", "o", partitions=8).collect()}
    assert got == {1: "ab" * 1000, 2: "z", 3: ""}
