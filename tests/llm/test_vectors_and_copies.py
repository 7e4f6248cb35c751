"""Clustering, whitening and exact duplicates against direct computations."""

import hashlib
import math

import numpy as np
import pytest

from placeflow.llm import centroids, exact_duplicates, queries
from placeflow.llm.centroids import cluster_vectors
from placeflow.llm.whitening import whiten

VECTORS = "vec_id bigint, embedding array<double>, cluster string, n int, x int"


def sample(rows, dims, seed=1):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(7, dims))
    return [(i, (middle[i % 7] + rng.normal(size=dims) / 3).tolist()) for i in range(rows)]


ODD_VECTORS = [(900, None), (901, []), (902, [1.0]), (903, [math.nan] * 8), (904, [None] + [0.5] * 7),
               (905, [math.inf] * 8), (906, [0.0] * 8), (907, [0.0] * 8), (None, [0.25] * 8)]


def lloyd(rows, dims, k, rounds):
    """Plain k-means by the stated rules: {id: (cluster, distance)} and the centroids."""
    kept = [(i, [math.floor(256 * c) for c in v]) for i, v in rows
            if v is not None and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b)**2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for n in range(len(centres)):
            members = [v for (_, v), c in zip(kept, own) if c == n]
            if members:
                centres[n] = [sum(col) // len(members) for col in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in kept}, centres


def test_clusters_equal_plain_k_means(spark):
    rows = sample(300, 8) + ODD_VECTORS
    df = spark.createDataFrame([(i, v, "a", 1, 2) for i, v in rows], VECTORS)
    found = cluster_vectors(df, clusters=9, rounds=5, dims=8, block_rows=50).collect()
    expected, centres = lloyd(rows, 8, 9, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert len(found) == len(expected)
    assert {r.cluster: r.centroid for r in found} == {c: centres[c] for c, _ in expected.values()}
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_clusters_of_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5] * 8, "a", 1, 2) for i in range(5)], VECTORS)
    assert {(r.cluster, r.distance) for r in cluster_vectors(same, dims=8).collect()} == {(0, 0)}
    assert cluster_vectors(same.limit(0), dims=8).collect() == []


def test_only_vectors_with_used_up_bounds_are_rescanned():
    x = (np.random.default_rng(3).normal(size=(2000, 8)) * 256).astype(np.int32)
    block = centroids.Block.new(x)
    model = centroids.Model(x[:10].astype(np.int64), np.zeros(10))
    assert len(block.assign(model)[0]) == 2000
    assert len(block.assign(model)[0]) < 5
    near = centroids.Model(model.centroids + 1, model.shrunk + 2 * math.sqrt(8))
    assert 0 < len(block.assign(near)[0]) < 500
    assert (block.clusters == centroids.squared_distances(x, near.centroids).argmin(axis=1)).all()


def test_whitening_equals_direct_computation(spark):
    rows = sample(400, 8) + ODD_VECTORS + [(1000, sample(1, 8)[0][1]), (1000, sample(1, 8)[0][1])]
    df = spark.createDataFrame([(i, v, "a", 1, 2) for i, v in rows], VECTORS)
    found = whiten(df).collect()
    x = {i: tuple(math.floor(256 * c) for c in v) for i, v in rows
         if v is not None and len(v) == 8 and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(x.values())), dtype=np.int64)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    signs = {}
    assert len(found) == 4 * (len(x) + 1)
    for r in found:
        v, c = np.array(x[r.vec_id]), r.component - 1
        assert r.n == n and r.deviation == sum((n * int(a) - int(s))**2 for a, s in zip(v, sums))
        direct = (v - sums / n) @ directions[:, c] / math.sqrt(values[c])
        if abs(direct) > 1e-6:
            signs.setdefault(c, np.sign(direct * r.whitened))
        assert r.whitened == pytest.approx(signs.get(c, 1) * direct, abs=1e-8)
        assert r.explained == pytest.approx(values[c] / values.sum())
        assert r.identity_error < 1e-8


def test_whitening_without_variance_or_vectors(spark):
    flat = spark.createDataFrame([(i, [0.5, float(i % 2)], "a", 1, 2) for i in range(6)], VECTORS)
    found = {(r.vec_id, r.component): r for r in whiten(flat).collect()}
    assert len(found) == 12
    assert all(abs(found[i, 1].whitened) == pytest.approx(1) for i in range(6))
    assert all(found[i, 2].whitened is None and found[i, 2].explained == pytest.approx(0) for i in range(6))
    one = whiten(flat.limit(1)).collect()
    assert all(r.whitened is None and r.explained is None and r.identity_error is None for r in one)
    assert whiten(flat.limit(0)).collect() == []


def long_text(words, seed):
    rng = np.random.default_rng(seed)
    return " ".join(f"Word{n}" for n in rng.integers(0, 5000, words))


def texts():
    long = long_text(60_000, 1)
    return [(1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, None), (5, ""), (6, "ÄB"), (7, "äb"),
            (8, "Äb"), (9, long), (10, long.upper()), (11, long + "."), (12, "x" + long),
            (13, " " * 100_000), (14, " " * 100_000), (15, " " * 100_001), (None, "no id"), (None, "No id"),
            (16, "twice"), (16, "twice"), (17, "TWICE")]


@pytest.mark.parametrize("id_bits", [64, 3])
def test_exact_duplicates(spark, id_bits):
    rows = texts()
    df = spark.createDataFrame([(i, t, "a", "b", 1) for i, t in rows],
                               "doc_id bigint, text string, recipe string, ids string, group_size int")
    found = exact_duplicates.exact_duplicates(df, id_bits).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(lower), []).append(i)
    expected = []
    for i, t in rows:
        same = groups[(t or "").translate(lower)]
        keep = max((s for s in same if s is not None), default=None)
        digest = hashlib.sha256((t or "").translate(lower).encode()).hexdigest()
        expected.append((i, keep, len(same), i == keep, digest))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert exact_duplicates.exact_duplicates(df.limit(0)).collect() == []


def test_chunks_follow_the_content():
    text = long_text(60_000, 2).encode()
    data, moved = np.frombuffer(text, np.uint8), np.frombuffer(b"new start " + text, np.uint8)

    def chunks(buffer):
        ends = exact_duplicates.chunk_ends(exact_duplicates.cut_places(buffer), 0, len(buffer))
        sizes = np.diff([0, *ends])
        assert ends[-1] == len(buffer) and sizes.max() <= exact_duplicates.MAX_CHUNK
        assert sizes[:-1].min() >= exact_duplicates.MIN_CHUNK
        return [bytes(buffer[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
    before, after = chunks(data), chunks(moved)
    assert len(before) > 50 and len(set(before) & set(after)) > 0.8 * len(before)


def test_named_jobs_on_odd_tables(spark, odd):
    clusters = queries.embedding_clusters(spark, odd).collect()
    assert len({r.cluster for r in clusters}) == 40
    assert len({r.centroid_sha256 for r in clusters}) == 40
    white = queries.whitened_embeddings(spark, odd)
    assert white.count() == 4 * len(clusters) and dict(white.dtypes)["deviation"] == "bigint"
    copies = queries.exact_duplicate_documents(spark, odd)
    assert copies.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
