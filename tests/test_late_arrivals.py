"""Late and repeated messages, and values at the edges of the exact rules.

The streams read files that each cover the whole period, as lagging partitions deliver them.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from placeflow.functions.geo import geohash
from placeflow.functions.text import strict_decimal, strict_int
from placeflow.operators import market, sqlviews
from placeflow.plans import addresses as ad
from placeflow.session import case_sensitive

ONCE = {"availableNow": True}


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _interleaved(df, key, folder, parts=4):
    """Files that each hold every ``parts``-th message and one file's messages again."""
    for i in range(parts):
        own = df.where(F.pmod(F.col(key), F.lit(parts)).isin(i, 0))
        own.coalesce(1).write.mode("append").parquet(folder)


def test_every_address_keeps_its_site_whatever_the_row_order(spark, sf0001, monkeypatch):
    # Noise far below a coordinate's precision, new each time the rows are computed.
    noise = F.udf(lambda x: x + random.choice([0.0, 1e-13]), "double").asNondeterministic()
    gazetteer = ad.gazetteer(spark, sf0001)
    monkeypatch.setattr(ad, "gazetteer", lambda *_: gazetteer.withColumn("lat", noise("lat")))
    located = ad.geocode_addresses(spark, sf0001).where("Latitude is not null").count()
    assert ad.true_nearest_location(spark, sf0001).count() == located > 0


@pytest.mark.parametrize("job", [ad.address_area_assets])
def test_results_with_both_id_columns_can_be_written(spark, sf0001, scratch, job):
    result = job(spark, sf0001)
    result.write.parquet(f"{scratch}/out")
    assert {"ID", "id"} <= set(case_sensitive(spark).read.parquet(f"{scratch}/out").columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_line_breaks_are_not_part_of_numbers(spark):
    rows = spark.createDataFrame([("2.5\r",), ("12\n",), ("12",)], "t string")
    assert [tuple(r) for r in rows.select(strict_decimal("t"), strict_int("t")).collect()] == [
        (None, None), (None, None), (12.0, 12)]


def test_geohash_just_below_a_midpoint(spark):
    rows = spark.createDataFrame([(-1e-15, -1e-15), (0.0, 0.0), (90.0, 180.0), (-90.0, -180.0)],
                                 "lat double, lon double")
    want = ["7zzzz", "s0000", "zzzzz", "00000"]
    assert [r[0] for r in rows.select(geohash("lat", "lon", 5)).collect()] == want
    got = sqlviews.query_views(spark, "SELECT geohash(lat, lon, 5) FROM points", {"points": rows})
    assert [r[0] for r in got.collect()] == want


def test_total_spend_rounds_once(spark):
    row = {f"CSP{n:02d}_MIO": 0.0 for n in range(1, 21)} | {"CSP01_MIO": 1.0049999996}
    rows = spark.createDataFrame([{"ADMINCODE": "0123", "NAME": "x", **row}])
    assert market.total_spend(rows).first().totalexep == 1.0
