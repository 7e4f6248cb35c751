"""Exact duplicates by recipes of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.tables import materialize
from placeflow.llm.wordbytes import ASCII_LOWER, slices, text_bytes

# Shortest and longest chunk in bytes; a cut is due at one byte in CUT_EVERY between them.
MIN_CHUNK, CUT_EVERY, MAX_CHUNK = 1024, 4096, 32768
# Bytes before a place that decide whether it is a cut.
REACH = 32

RECIPES = "doc_id bigint, text_sha256 string, ids array<bigint>, checks array<bigint>"


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` where its last 32 bytes ask for a cut, whatever stands before them."""
    weights = np.random.default_rng(REACH).integers(0, 1 << 32, 256, dtype=np.uint32)
    found = []
    for first in range(0, len(data), 1 << 20):
        start = max(first - REACH, 0)
        sums = weights[data[start:first + (1 << 20)]]
        # Doubling the reach step by step: older bytes are shifted out of the 32 bits.
        for step in (1, 2, 4, 8, 16):
            sums[step:] += sums[:-step] << np.uint32(step)
        at = np.flatnonzero(sums < (1 << 32) // CUT_EVERY) + start + 1
        found.append(at[at > first])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunk_ends(places: np.ndarray, first: int, last: int) -> list[int]:
    """Ends of the chunks of one text, which covers bytes ``first`` to ``last``.

    ``places`` are all cut places of the buffer.  A chunk ends at the first one that lies at
    least ``MIN_CHUNK`` bytes on, so no other text's bytes have a say in it.
    """
    ends = []
    while last - first > MIN_CHUNK:
        at = np.searchsorted(places, first + MIN_CHUNK)
        end = min(int(places[at]) if at < len(places) else last, first + MAX_CHUNK, last)
        ends.append(end)
        first = end
    return ends if ends and ends[-1] == last else [*ends, last]


def _recipes(id_bits: int):
    def cook(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            for row, part, edges in slices(raw, offsets, rows=len(offsets)):
                data = ASCII_LOWER[part]
                places, view = cut_places(data), memoryview(data)
                names, pieces, sizes = [], [], []
                for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    ends = chunk_ends(places, first, last)
                    digests = [hashlib.sha256(view[a:b]) for a, b in
                               zip([first, *ends[:-1]], ends, strict=True)]
                    whole = digests[0] if len(ends) == 1 else hashlib.sha256(view[first:last])
                    names.append(whole.hexdigest())
                    pieces += [d.digest()[:16] for d in digests]
                    sizes.append(len(ends))
                keys = np.frombuffer(b"".join(pieces), ">i8").astype(np.int64).reshape(-1, 2)
                starts = pa.array(np.cumsum([0, *sizes]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(names)), pa.array(names),
                     pa.ListArray.from_arrays(starts, pa.array(keys[:, 0] >> (64 - id_bits))),
                     pa.ListArray.from_arrays(starts, pa.array(keys[:, 1]))],
                    names=["doc_id", "text_sha256", "ids", "checks"])
    return cook


def exact_duplicates(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Documents whose texts are equal apart from the case of A-Z.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored.  Each text is
    cut into chunks where its own content says so, and becomes a recipe: the list of its
    chunks' identifiers.  Only recipes move between machines, never texts.  Chunks are
    then brought together by identifier (``id_bits`` of a digest) to verify that each
    identifier stands for one content only, by another 64 bits of the digest; recipes with an
    ambiguous identifier are compared by those bits as well.  Equal recipes are equal texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id with that text),
    ``group_size`` (rows with that text), ``kept`` (this id is that one) and ``text_sha256`` of the
    lower-cased text.  A null text counts as empty.  Null ids are kept only where no
    row of the group has an id; rows repeated with the same id are kept alike.
    """
    recipes = materialize(docs.select("doc_id", "text").mapInArrow(_recipes(id_bits), RECIPES),
                          "recipes")
    chunks = recipes.select("text_sha256", F.explode(F.arrays_zip("ids", "checks")).alias("c"))
    ambiguous = materialize(
        chunks.groupBy("c.ids").agg(F.min("c.checks").alias("low"), F.max("c.checks").alias("high"))
        .where("low <> high").select("ids"), "ambiguous-chunks")
    listed = recipes.withColumn("recipe", F.col("ids"))
    if not ambiguous.isEmpty():
        unsure = (chunks.select("text_sha256", "c.ids").join(ambiguous, "ids", "left_semi")
                  .select("text_sha256").distinct().withColumn("unsure", F.lit(True)))
        listed = recipes.join(unsure, "text_sha256", "left").withColumn(
            "recipe", F.when(F.col("unsure"), F.concat("ids", "checks")).otherwise(F.col("ids")))
    groups = materialize(listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                                      F.count("*").alias("group_size"))
                         .where("group_size > 1"), "equal-texts")
    return (listed.select("doc_id", "text_sha256", "recipe").join(groups, "recipe", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
                        .otherwise(F.col("keep_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
