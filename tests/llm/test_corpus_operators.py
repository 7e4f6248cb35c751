"""Embeddings, mixing, sharding, quality scores, token files and counts."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from placeflow.llm.embeddings import encode, estimate, near_duplicate_vectors
from placeflow.llm.graph import components, local_roots
from placeflow.llm.mixing import mix_sources
from placeflow.llm.quality import fit_quality, score_quality
from placeflow.llm.queries import held_out, tokenizer_path
from placeflow.llm.range_coder import decode_blocks, encode_blocks
from placeflow.llm.sharding import assign_shards, write_shards
from placeflow.llm.token_counts import count_tokens, read_flat_files
from placeflow.llm.token_files import read_token_files, write_token_files
from placeflow.llm.tokens import PieceEncoder
from tests.llm import brute
from tests.llm.test_text_operators import corpus, table

ODD_TEXTS = ["", None, " ", "a\x1cb c", "<|endoftext|> x <|ENDOFTEXT|>", "É é 'S it's OK!? no's",
             "a\n\n b\t", "ＦＵＬＬ １２３ 한국어 İ", "x" * 3000, "word word. Word, WORD!! word"]


def test_components_of_a_long_path_and_stars(spark):
    draw = random.Random(1)
    names = draw.sample(range(10**6), 300)
    links = [(names[i], names[i + 1]) for i in range(149)]
    links += [(names[200], n) for n in names[201:300]] + [(5, 5)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    want = brute.groups(names, links[:-1])
    assert got == {n: want[n] for n in names[:150] + names[200:300]}
    a, b = np.array([[names.index(x), names.index(y)] for x, y in links[:-1]]).T
    assert local_roots(300, a, b)[100] == 0


def test_code_estimates_are_unbiased_within_their_bounds():
    draw = np.random.default_rng(2)
    unit = draw.standard_normal((400, 48))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    codes, factors = encode(unit)
    near, slack = estimate(codes, factors, unit)
    error = near - unit @ unit.T
    assert np.all(np.abs(error) <= slack[:, None]) and abs(error.mean()) < 0.002


def test_vector_links_equal_direct_reading(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 16))
    vectors = [list(map(float, centres[i % 30] + draw.normal(0, 0.22, 16))) for i in range(400)]
    rows = list(enumerate(vectors)) + [(900 + i, vectors[7]) for i in range(20)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [math.nan] + [1.0] * 15),
           (1004, [None] + [1.0] * 15), (1005, [math.inf] + [1.0] * 15), (1006, vectors[3][:5])]
    got = near_duplicate_vectors(spark.createDataFrame(
        rows + odd, "vec_id bigint, embedding array<double>")).collect()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    ids = [i for i, _ in rows]
    pairs = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(linked, 1)), strict=True)]
    groups = brute.groups(ids, pairs) | {i: i for i, _ in odd}
    counts = dict(zip(ids, linked.sum(axis=1) - 1, strict=True)) | {i: 0 for i, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        i: (counts[i], groups[i]) for i in groups}


def test_embedding_recall_on_a_corpus(spark):
    vectors = corpus(spark, "sf0.01", "embeddings")
    rows = vectors.collect()
    unit = np.array([r.embedding for r in rows], dtype=float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum() - len(rows)
    assert near_duplicate_vectors(vectors).agg({"n_links": "sum"}).first()[0] >= 0.999 * links


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode())
    names += [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_meets_targets(spark):
    draw = random.Random(4)
    rows = [(i, " ".join("w" * draw.randrange(40)), draw.choice(["b", "é", "a", None, "B", "a"]))
            for i in range(500)] + [(900, None, "empty"), (901, "", "a")]
    rows.append(rows[7])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(docs).collect()
    assert got == mix_sources(docs.repartition(5)).collect() and len(got) == len(rows)
    source = {i: s for i, _, s in rows}
    sizes = dict.fromkeys(source.values(), 0)
    for _, text, s in rows:
        sizes[s] += len(brute.spaced_words(text))
    target = expected_targets(sizes)
    for s in sizes:
        mine = [r for r in got if source[r.doc_id] == s]
        assert all(r.source_size == sizes[s] and math.isclose(r.target, target[s]) for r in mine)
        assert abs(sum(r.taken for r in mine) - target[s]) <= 1
    assert all(0 <= r.taken <= 2 * r.size and len(r.positions) == math.ceil(r.taken / max(r.size, 1))
               and all(0 <= p <= 1 for p in r.positions) for r in got)
    first = [r.positions[0] for r in got if r.positions]
    assert first == sorted(first)
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_fit_and_split_only_when_needed(spark, scratch):
    draw = random.Random(5)
    rows = [(i, "x" * draw.randrange(2000)) for i in range(2000)]
    rows += [(5000, "y" * 50000), (5001, None), (None, "z")] + [(5002, "r" * 900)] * 20
    got = assign_shards(table(spark, rows), 8000).collect()
    assert len(got) == len(rows)
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r)
    for name, members in shards.items():
        total = sum(r.bytes for r in members)
        assert all((r.shard_bytes, r.shard_rows) == (total, len(members)) for r in members)
        assert total <= 8000 or len({r.doc_id for r in members}) == 1
        # The shard exists because its parent was too large.
        parent = sum(r.bytes for r in got if r.shard.startswith(name[:-1]))
        assert not name or parent > 8000
        assert not any(other != name and other.startswith(name) for other in shards)
    assert {r.shard for r in assign_shards(table(spark, rows), 10**9).collect()} == {""}
    assert assign_shards(table(spark, [])).count() == 0
    write_shards(table(spark, rows[:50]), f"{scratch}/shards", 8000)
    assert spark.read.parquet(f"{scratch}/shards").count() == 50


def test_quality_on_labels_it_never_saw(spark):
    docs, labels = (corpus(spark, "sf0.1", t) for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out()))
    scored = score_quality(docs, model).join(labels, "doc_id").where(held_out())
    rows = [(r.score >= 0.5, r.quality == 1) for r in scored.select("score", "quality").collect()]
    for label in (False, True):
        mine = [p == t for p, t in rows if t == label]
        assert sum(mine) / len(mine) > 0.95


def test_quality_without_labels_or_words(spark):
    docs = table(spark, [(1, None), (2, ""), (3, "some words"), (None, "x")])
    model = fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id bigint, quality int"))
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "item", "row", "score"]
    assert all(0 <= r.score <= 1 for r in scored.collect())
    # The pairwise term equals the sum over all pairs.
    row, feature, value = np.zeros(4, int), np.array([1, 5, 9, 30]), np.array([1.0, 2.0, -1.0, 0.5])
    pairs = sum(model.vectors[feature[i]] @ model.vectors[feature[j]] * value[i] * value[j]
                for i in range(4) for j in range(i))
    assert np.isclose(model.margins(row, feature, value, 1)[0][0] - model.bias, pairs)


def test_range_coder_round_trip_and_damage():
    draw = np.random.default_rng(6)
    for ids in (np.zeros(0), np.arange(5), draw.integers(0, 65536, 5000), np.zeros(9000),
                np.repeat(draw.integers(0, 300, 900), 9), draw.zipf(1.3, 30000) % 65536):
        data = encode_blocks(ids.astype(np.uint16))
        assert np.array_equal(decode_blocks(data), ids)
    broken = bytearray(data)
    broken[-500] ^= 1
    with pytest.raises(ValueError):
        decode_blocks(bytes(broken))


def test_pieces_have_the_ids_of_whole_texts():
    for plain in (False, True):
        encoder = PieceEncoder(tokenizer_path(), plain)
        whole = Tokenizer.from_file(tokenizer_path())
        whole.encode_special_tokens = plain
        ids, lengths = encoder.encode(pa.array(ODD_TEXTS), 2)
        want = [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in ODD_TEXTS]
        assert ids.tolist() == sum(want, []) and lengths.tolist() == list(map(len, want))


def test_token_files_round_trip(spark, scratch):
    rows = [(i * 7 % 50, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, "twice"), (3, "twice")]
    write_token_files(table(spark, rows), f"{scratch}/tokens", tokenizer_path(), 2)
    got = sorted(map(tuple, read_token_files(spark, f"{scratch}/tokens").collect()),
                 key=lambda r: r[1])
    whole, start = Tokenizer.from_file(tokenizer_path()), 0
    for (doc, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1])), got,
                                strict=True):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert row == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(table(spark, []), f"{scratch}/none", tokenizer_path(), 2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_counts_across_blocks_and_files(spark, scratch):
    draw = np.random.default_rng(7)
    want, blocks = set(), []
    for name in ("a", "b", "c"):
        ids = draw.integers(0, 12, 500).astype("<u2")
        if name == "c":
            ids[:] = 1  # no end id at all
        stops = [0, *(np.flatnonzero(ids == 9) + 1), len(ids)]
        want |= {(name, k, int(a), int(b - a)) for k, (a, b) in
                 enumerate(zip(stops, stops[1:], strict=False)) if b > a}
        cuts = [0, 0, *sorted(draw.integers(0, 500, 9).tolist()), 500]
        blocks += [(name, k, ids[a:b].tobytes()) for k, (a, b) in
                   enumerate(zip(cuts, cuts[1:], strict=False))] + [(name, 99, None)]
        ids.tofile(f"{scratch}/{name}.bin")
    frame = spark.createDataFrame(blocks, "file string, block bigint, content binary")
    assert set(map(tuple, count_tokens(frame, 9).collect())) == want
    files = count_tokens(read_flat_files(spark, scratch), 9).collect()
    assert {(r[0][-5], *r[1:]) for r in files} == want
    assert count_tokens(frame.limit(0), 9).count() == 0
