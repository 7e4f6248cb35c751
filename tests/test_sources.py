import os

from pyspark.sql import functions as F
from placeflow.sources.tables import (read_catalog_table, read_csv, read_headerless,
                                      read_key_value_text, read_lines)


def test_headerless_and_header_csv(spark, scratch):
    path = os.path.join(scratch, "points.tsv")
    with open(path, "w") as fh:
        fh.write("1.5\t2.5\n-3\t4\n")
    df = read_headerless(spark, path, ["lon", "lat"], sep="\t")
    assert df.columns == ["lon", "lat"]
    assert sorted(map(tuple, df.collect())) == [("-3", "4"), ("1.5", "2.5")]
    csv = os.path.join(scratch, "market.csv")
    with open(csv, "w") as fh:
        fh.write('ADMINCODE,NAME,P_T\nA,"x, y",10\nB,z,20\n')
    market = read_csv(spark, csv)
    assert dict(market.dtypes)["P_T"] == "int"
    assert market.where(F.col("ADMINCODE") == "A").first().NAME == "x, y"


def test_key_value_text_splits_at_first_tab(spark, scratch):
    path = os.path.join(scratch, "kv.txt")
    with open(path, "w") as fh:
        fh.write("a\t1\tmore\nno tab here\n\tonly value\n")
    got = sorted(map(tuple, read_key_value_text(spark, path).collect()))
    assert got == [("", "only value"), ("a", "1\tmore"), ("no tab here", "")]
    assert read_lines(spark, path).count() == 3


def test_catalog_table_view_and_required_columns(spark):
    spark.createDataFrame([(1, "a")], "k int, v string").createOrReplaceTempView("lookup_src")
    df = read_catalog_table(spark, "lookup_src", view="lookup_view", cache=True, required=["k"])
    assert spark.table("lookup_view").count() == 1 and df.is_cached
    try:
        read_catalog_table(spark, "lookup_src", required=["missing"])
        raise AssertionError("expected a missing-column error")
    except ValueError:
        pass


def test_sort_by_key_spreads_a_hot_key(spark):
    from placeflow.operators.tables import sort_by_key
    rows = [(1, f"v{i % 7}") for i in range(3000)] + [(k, "x") for k in range(2, 50)] + [(0, None)]
    pairs = spark.createDataFrame(rows, "key long, value string").repartition(4)
    # Small test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = sort_by_key(pairs)
        keys = [r.key for r in out.collect()]
        per_partition = out.rdd.mapPartitions(
            lambda it: [sum(1 for r in it if r.key == 1)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert keys == sorted(keys) and len(keys) == len(rows)
    assert sum(1 for n in per_partition if n > 0) > 1
