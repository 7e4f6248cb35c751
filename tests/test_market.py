import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeflow.operators import market as mk
from placeflow.plans import market as mp
from placeflow.sources.sinks import read_csv_exact, write_csv
from tests.oracle import assert_same

CASES = [
    ("market_spend_groups", mp.market_spend_groups, mp.MARKET_SPEND_GROUPS_SQL),
    ("market_total_spend", mp.market_total_spend, mp.MARKET_TOTAL_SPEND_SQL),
    ("missing_cluster_labels", mp.missing_cluster_labels, mp.MISSING_CLUSTER_LABELS_SQL),
    ("segment_profile", mp.segment_profile, mp.SEGMENT_PROFILE_SQL),
    ("market_extract", mp.market_extract, mp.MARKET_EXTRACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_market_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_spend_groups_column_order(spark, sf001):
    cols = mp.market_spend_groups(spark, sf001).columns
    assert cols == ["ADMINCODE", "NAME", "totalHHH", "MALE", "FEMALE", "AlcTob", "CloFoot",
                    "HHProducts", "medical", "electronics", "recreationalServices", "newsPaper",
                    "catering", "personalCare", "jewellery"]


def test_csv_round_trip_is_exact(spark, scratch):
    # Made-up names with the awkward characters real names may hold.
    rows = [("a,b", " padded ", 1.005), ('quote"d', "", None), (None, "line\nbreak", -0.1),
            ("Ñaix", "tab\there", 2.5)]
    df = spark.createDataFrame(rows, "name string, note string, v double")
    write_csv(df, scratch + "/out", single_file=True)
    back = read_csv_exact(spark, scratch + "/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_total_spend_rounds_halves_away_from_zero(spark):
    cols = {f"CSP{nn:02d}_MIO": 0.0 for nn in range(1, 21)}
    base = {"ADMINCODE": "X", "NAME": "x", **cols}
    a = dict(base, ADMINCODE="A", CSP01_MIO=1.005)
    b = dict(base, ADMINCODE="B", CSP01_MIO=-1.005)
    c = dict(base, ADMINCODE="C", CSP05_MIO=None)
    df = spark.createDataFrame([a, b, c])
    got = {r.ADMINCODE: r.totalexep for r in mk.total_spend(df).collect()}
    assert got == {"A": 1.01, "B": -1.01, "C": None}


def test_kmeans_matches_numpy_lloyd(spark, sf001):
    market = mp.market_regions(spark, sf001)
    labels = mk.kmeans_labels(market, k=3)
    spends = mk.group_spend_per_head(market).where(F.col("spend").isNotNull())
    assert labels.count() == spends.count()
    assert labels.select("ADMINCODE", "group_name").distinct().count() == spends.count()
    got = {(r.ADMINCODE, r.group_name): r.cluster_id for r in labels.collect()}
    by_group = {}
    for r in spends.collect():
        by_group.setdefault(r.group_name, []).append((r.ADMINCODE, r.spend))
    for group, items in by_group.items():
        values = np.array([v for _, v in items])
        ids = np.array([got[(a, group)] for a, _ in items])
        # Every value sits with its nearest centre, and centres are ordered.
        centres = np.array([values[ids == c].mean() for c in sorted(set(ids))])
        assert np.all(np.diff(centres) > 0)
        nearest = np.argmin(np.abs(values[:, None] - centres[None, :]), axis=1)
        assert np.all(nearest == ids)


def _lloyd(values: np.ndarray, centres: list[float]) -> np.ndarray:
    while True:
        ids = np.argmin(np.abs(values[:, None] - np.array(centres)[None, :]), axis=1)
        moved = sorted({math.fsum(values[ids == c]) / (ids == c).sum() for c in set(ids)})
        if moved == centres:
            return ids
        centres = moved


def test_kmeans_splits_spans_between_centres(spark, sf0001, monkeypatch):
    # Skewed whole spends with repeats, so that most values share few of the first spans.
    values = [v ** 4 % 9973 + (v % 7 == 0) * 10 ** 6 for v in range(600)]
    group = {f"CSP{n:02d}_MIO": 0.0 for n in range(1, 21)}
    rows = [{"ADMINCODE": str(i), "NAME": "x", "MALE": 1, "FEMALE": 1, "P_T": 1_000_000,
             **group, "CSP12_MIO": float(v)} for i, v in enumerate(values)]
    rows.append({**rows[0], "ADMINCODE": "nobody", "P_T": 0})
    market = spark.createDataFrame(rows)
    reads = []
    split = mk._split_spans
    monkeypatch.setattr(mk, "_split_spans", lambda *a: reads.append(len(a[1])) or split(*a))
    start = [float(sorted(values)[math.ceil((i + 0.5) / 4 * 600) - 1]) for i in range(4)]
    expected = _lloyd(np.array(values, float), start).tolist()
    for parts in (2, 4096):
        labels = mk.kmeans_labels(market, k=4, parts=parts).where("group_name = 'medical'")
        got = {int(r.ADMINCODE): r.cluster_id for r in labels.collect()}
        assert [got[i] for i in range(600)] == expected
        assert len(got) == 600
    assert max(reads) <= 10


def test_kmeans_of_no_regions(spark, sf0001):
    assert mk.kmeans_labels(mp.market_regions(spark, sf0001).limit(0)).count() == 0


def test_extract_has_ten_label_columns(spark, sf001):
    out = mp.market_extract(spark, sf001)
    assert out.columns[-10:] == [f"{g}clusterId" for g in mk.LABEL_ORDER]
    assert out.count() > 0
