"""Near-duplicate documents by MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.graph import components
from placeflow.llm.minhash import band_keys, sketches
from placeflow.llm.tables import materialize
from placeflow.llm.wordbytes import ASCII_LOWER, mix, shingle_sets, slices, split_words, text_bytes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 bins: two sets of similarity 0.75 share no band once in 190,000 times.
BANDS, BINS = 32, 128
# Pairs whose sketches agree less than this are not compared in full.  A pair of
# similarity 0.75 lies six standard deviations above it.
MIN_SKETCH_AGREEMENT = 0.5
# Documents and shingles of a block; two blocks of a bucket are compared in one task.
BLOCK_ROWS, BLOCK_SHINGLES = 256, 1 << 21


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray]]:
    """(ids, rows, row of element, element) of the shingle sets of a batch, in slices."""
    raw, offsets = text_bytes(batch.column("text"))
    for first, part, ends in slices(ASCII_LOWER[raw], offsets):
        rows = len(ends) - 1
        yield (batch.column("doc_id")[first:first + rows], rows,
               *shingle_sets(split_words(part, ends), rows, SHINGLE_WORDS))


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width,
                                    pa.array(values.reshape(-1).view(np.int64)))


def _blobs(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    """Binary column whose row i holds the bytes values[ends[i]:ends[i + 1]]."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
        None, pa.py_buffer(ends.astype(np.int64).tobytes()),
        pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, rows, doc, value in _sets(batch):
            sums = []
            for salt in (np.uint64(0), np.uint64(0x5851F42D4C957F2D)):
                running = np.concatenate([[np.uint64(0)], np.cumsum(mix(value ^ salt))])
                edge = np.searchsorted(doc, np.arange(rows + 1))
                sums.append((running[edge[1:]] - running[edge[:-1]]).view(np.int64))
            sketch = sketches(doc, value, rows, BINS)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(np.diff(edge)), *map(pa.array, sums), _lists(band_keys(sketch, BANDS)),
                _blobs(np.arange(rows + 1) * BINS, sketch.astype(np.uint8))],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "sketch"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, rows, doc, value in _sets(batch):
            ends = np.searchsorted(doc, np.arange(rows + 1)) * 4
            yield pa.RecordBatch.from_arrays(
                [ids, _blobs(ends, (value >> np.uint64(32)).astype(np.uint32))],
                names=["id", "elements"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                           .reshape(-1, BINS) for c in ("sketch_a", "sketch_b"))
            same = (left == right).mean(axis=1)
            batch = batch.filter(pa.array(same >= MIN_SKETCH_AGREEMENT))
        yield batch.select(["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        pairs = zip(batch.column("elements_a"), batch.column("elements_b"), strict=True)
        for i, (a, b) in enumerate(pairs):
            left, right = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
            both = np.concatenate([left, right])
            both.sort(kind="stable")
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            keep[i] = 100 * shared >= SIMILARITY_PERCENT * (len(both) - shared)
        yield batch.filter(pa.array(keep)).select(["a", "b"])


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of bucket members with two centres of their bucket.

    ``members`` has ``band``, ``id`` and ``component``; connected members are not paired again.  The
    centres come first in two orders of all ids, by value or drawn for the turn, so that a
    group's buckets mostly agree on them and pairs repeat instead of adding up.
    """
    orders = [F.xxhash64("id", F.lit(2 * turn)),
              F.col("id") if turn == 0 else F.xxhash64("id", F.lit(2 * turn + 1))]
    centres = members.groupBy("band").agg(*(
        F.min_by(column, order).alias(f"{column}_{k}")
        for k, order in enumerate(orders) for column in ("id", "component")))
    ends = F.array(*(F.struct(F.col(f"id_{k}").alias("centre"), F.col(f"component_{k}").alias("of"))
                     for k in (0, 1)))
    return (members.join(centres, "band").select("id", "component", F.inline(ends))
            .where("component <> of")
            .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
            .distinct())


def _unconnected(members: DataFrame, least: int) -> DataFrame:
    """Buckets of ``least`` members or more and several components, laid out for :func:`_bucket_links`.

    ``members`` has ``band``, ``id``, ``n_shingles`` and ``component``.  A bucket's members
    outside its largest component are lone.  Every block of lone members meets every block
    of the bucket, so a bucket with few of them is hardly copied.
    """
    parts = members.groupBy("band", "component").agg(
        F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    largest = F.struct("rows", "component")
    buckets = (parts.groupBy("band").agg(
        F.sum("rows").alias("rows"), F.sum("shingles").alias("shingles"),
        F.max(largest).alias("main"), F.max_by("shingles", largest).alias("main_shingles"))
        .where((F.col("rows") >= least) & (F.col("rows") > F.col("main.rows"))))

    def blocks(rows, shingles):
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    buckets = buckets.select(
        "band", F.col("main.component").alias("main"),
        blocks(F.col("rows"), F.col("shingles")).alias("blocks"),
        blocks(F.col("rows") - F.col("main.rows"), F.col("shingles") - F.col("main_shingles"))
        .alias("lone_blocks"))
    places = F.expr("""concat(
        transform(sequence(0, lone_blocks - 1), k -> struct(
            false as lone, k as lone_block, cast(pmod(xxhash64(id), blocks) as int) as block)),
        transform(filter(sequence(0, blocks - 1), k -> component <> main), k -> struct(
            true as lone, cast(pmod(xxhash64(id), lone_blocks) as int) as lone_block, k as block)))""")
    return members.join(buckets, "band").select("band", "id", "component", F.inline(places))


def _bucket_links(group: pa.Table) -> pa.Table:
    """Confirmed links of lone members with a block of their bucket.

    Every pair of different components is compared until a link joins the two, so the
    links are at most as many as the components.
    """
    ids, component, lone = (group.column(c).to_numpy() for c in ("id", "component", "lone"))
    sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in group.column("elements")]
    size = np.array([len(x) for x in sets])
    left, right = np.flatnonzero(lone), np.flatnonzero(~lone)
    near = component[left][:, None] != component[right]
    near &= (100 * np.minimum(size[left][:, None], size[right])
             >= SIMILARITY_PERCENT * np.maximum(size[left][:, None], size[right]))
    i, j = np.nonzero(near)
    same = np.concatenate([np.zeros(0, bool)] + [
        (sketch[left[i[k:k + 65536]]] == sketch[right[j[k:k + 65536]]]).mean(axis=1)
        >= MIN_SKETCH_AGREEMENT for k in range(0, len(i), 65536)])
    i, j = left[i[same]], right[j[same]]
    a, b = [], []
    if len(i):
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        sets = np.split(numbers, np.cumsum(size)[:-1])
        own, marked = -1, np.zeros(len(numbers), dtype=bool)
        component = component.copy()
        for x, y in zip(i.tolist(), j.tolist(), strict=True):
            if component[x] == component[y]:
                continue
            if x != own:
                marked[:] = False
                marked[sets[x]] = True
                own = x
            shared = np.count_nonzero(marked[sets[y]])
            if 100 * shared >= SIMILARITY_PERCENT * (size[x] + size[y] - shared):
                a.append(ids[x])
                b.append(ids[y])
                component[component == component[y]] = component[x]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _merged(joined: DataFrame, links: DataFrame) -> DataFrame:
    """Components (``node``, ``component``) after new links between their nodes."""
    # The new links join whole components, so only those enter the next graph.
    for end in ("a", "b"):
        links = (links.join(joined, F.col(end) == F.col("node"))
                 .drop(end, "node").withColumnRenamed("component", end))
    merged = components(links).withColumnRenamed("component", "smallest")
    return materialize(
        joined.join(merged.withColumnRenamed("node", "component"), "component", "left")
        .select("node", F.coalesce("smallest", "component").alias("component")), "components")


def near_duplicates(docs: DataFrame, rounds: int = 2) -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more.

    ``docs`` has ``doc_id`` (bigint) and ``text``.  A document's set is its distinct runs
    of five lower-cased words between white space, or all its words as one run if it
    has fewer.  Documents of equal sets form a class and go on as one.  One-permutation
    sketches with optimal densification are cut into bands; documents that agree on a
    band share a bucket, and each member is first paired with two centres of its bucket,
    so pairs grow with the documents, not with the square of a group.  Pairs are
    confirmed on full sets.  A next round draws other centres and pairs only members
    that are not yet connected.  Members still unconnected after ``rounds`` are compared
    with their whole bucket, in blocks inside tasks, so the rounds change the cost and
    not the groups.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest reachable id, itself
    included) and ``kept`` (the document is that one).  One row per input row; repeated
    rows of an id are one document.  A null or empty text has an empty set and links
    with nothing.  A null id takes the component of its text, and ``kept`` is null.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, "
                     "bands array<bigint>, sketch binary"), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(full.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first")),
                          "classes")
    heads = full.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    heads = heads.dropDuplicates(["doc_id"])
    bands = materialize(heads.select(F.col("doc_id").alias("id"), "n_shingles",
                                     F.explode("bands").alias("band")), "bands")
    shared = materialize(bands.groupBy("band").agg(F.count("*").alias("members"))
                         .where("members > 1").select("band"), "shared-bands")
    bands = materialize(bands.join(shared, "band", "left_semi"), "buckets")
    mates = materialize(bands.select("id").distinct(), "mates")
    sketch = materialize(heads.join(mates, heads.doc_id == mates.id, "left_semi")
                         .select(F.col("doc_id").alias("id"), "n_shingles", "sketch"), "sketches")
    elements = materialize(
        docs.select("doc_id", "text").join(mates, F.col("doc_id") == F.col("id"), "left_semi")
        .mapInArrow(_elements, "id bigint, elements binary").dropDuplicates(["id"]), "elements")

    joined = mates.select(F.col("id").alias("node"), F.col("id").alias("component"))
    for turn in range(rounds):
        pairs = _star_pairs(bands.join(joined, F.col("id") == F.col("node")), turn)
        for end in ("a", "b"):
            pairs = pairs.join(sketch.select(
                F.col("id").alias(end), F.col("n_shingles").alias(f"size_{end}"),
                F.col("sketch").alias(f"sketch_{end}")), end)
        alike = (100 * F.least("size_a", "size_b")
                 >= SIMILARITY_PERCENT * F.greatest("size_a", "size_b"))
        pairs = materialize(pairs.where(alike).select("a", "b", "sketch_a", "sketch_b")
                            .mapInArrow(_agreeing, "a bigint, b bigint"), "pairs")
        for end in ("a", "b"):
            pairs = pairs.join(elements.select(F.col("id").alias(end),
                                               F.col("elements").alias(f"elements_{end}")), end)
        links = materialize(pairs.select("a", "b", "elements_a", "elements_b")
                            .mapInArrow(_confirmed, "a bigint, b bigint"), "confirmed")
        if links.isEmpty():
            break
        joined = _merged(joined, links)

    # The rounds have compared both members of a bucket of two.
    rest = _unconnected(bands.join(joined, F.col("id") == F.col("node")), 3 if rounds else 2)
    links = materialize(
        rest.join(sketch.select("id", "sketch"), "id").join(elements, "id")
        .groupBy("band", "lone_block", "block").applyInArrow(_bucket_links, "a bigint, b bigint"),
        "bucket-links")
    if not links.isEmpty():
        joined = _merged(joined, links)

    # Class by class, then back to the documents.
    of_class = classes.join(joined, F.col("first") == F.col("node"), "left").select(
        "key_a", "key_b", F.coalesce("component", "first").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "key_a", "key_b")
            .join(of_class, ["key_a", "key_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
