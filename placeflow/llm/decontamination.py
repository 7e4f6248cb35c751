"""Benchmark passages in training documents, found by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.tables import gram_hash, materialize, once, words

# Words of a benchmark item that must stand in a document one after the other.
SPAN_WORDS = 10
# Size of the filter that sorts out places of short items early.
REMAINDERS = 1024


def winnowing_sizes(span: int) -> tuple[int, int, int]:
    """Words per gram, grams per window and words between a document's windows.

    Every ``span`` consecutive words hold a whole document window: its start is at
    most ``hop - 1`` words in, and it covers ``gram + grams - 1`` words.
    """
    gram = min(3, span)
    grams = min(3, span - gram + 1)
    return gram, grams, span - gram - grams + 2


def _window_minimum(array: str, start: str, gram: int, grams: int) -> str:
    hashes = [gram_hash(array, f"{start} + {k}", gram) for k in range(grams)]
    return f"least({', '.join(hashes)})" if grams > 1 else hashes[0]


def _short_grams(marks: DataFrame) -> str:
    """SQL for the places in words ``w`` where an item of few words may stand.

    Such items are looked up whole, by their length and hash.  Remainders of the hashes let most
    places go before they become rows.
    """
    short = marks.where("length > 0")
    lengths = sorted(row[0] for row in short.select("length").distinct().collect())
    if not lengths:
        return "array()"
    known = {row[0] for row in short.select(F.pmod("mark", F.lit(REMAINDERS))).distinct().collect()}
    flags = "array(" + ", ".join(str(r in known) for r in range(REMAINDERS)) + ")"
    grams = ", ".join(f"struct(i as at, {n} as length, {gram_hash('w', 'i', n)} as mark)" for n in lengths)
    return (f"filter(flatten(transform(sequence(0, size(w) - 1), i -> array({grams}))), "
            f"g -> get({flags}, int(pmod(g.mark, {REMAINDERS}))))")


def find_contamination(docs: DataFrame, items: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Words of each document that repeat ``span`` consecutive words of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  An item of fewer than ``span`` words, but not none, counts
    when all its words stand in the document; it is looked up as a whole and has no effect on the
    fingerprints of the others.  Fingerprints are the smallest word-gram
    hash of each window: items keep that of every window, documents that of windows a
    few words apart, close enough that each shared span holds one whole window.  Equal
    fingerprints give the alignment of item and document; there the words themselves
    are compared over the item's whole length, so hash collisions change nothing.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a repeated span) and
    ``item_ids`` (sorted strings, repeated ids once).  One row per document row; a null
    or empty text has no words and no hits.  Items without an id or words are ignored.
    """
    texts = materialize(
        items.where(F.col("item_id").isNotNull())
        .select(F.col("item_id").cast("string").alias("item_id"),
                once(words(F.col("text"))).alias("item_words"))
        .where(F.size("item_words") > 0).distinct(), "benchmark-items")
    gram, grams, hop = winnowing_sizes(span)

    item = F.xxhash64("item_id", "item_words").alias("item")
    windows = F.expr(f"transform(sequence(0, size(item_words) - {gram + grams - 1}), "
                     f"i -> {_window_minimum('item_words', 'i', gram, grams)})")
    marks = materialize(
        texts.where(F.size("item_words") >= span)
        .select(item, F.lit(0).alias("length"), F.posexplode(windows).alias("place", "mark"))
        .unionByName(texts.where(F.size("item_words") < span).select(
            item, F.size("item_words").alias("length"), F.lit(0).alias("place"),
            F.expr(gram_hash("item_words", "0", max(span - 1, 1))).alias("mark"))), "benchmark-marks")
    doc_windows = (f"transform(sequence(0, size(w), {hop}), i -> "
                   f"struct(i as at, 0 as length, {_window_minimum('w', 'i', gram, grams)} as mark))")
    places = (docs.select("doc_id", once(words(F.col("text"))).alias("w"))
              .select("doc_id", F.inline(F.expr(f"concat({doc_windows}, {_short_grams(marks)})")))
              .join(marks, ["mark", "length"])
              .select("doc_id", "item", (F.col("at") - F.col("place")).alias("shift")).distinct())
    # An item's words go to a document once, whatever the number of places.
    aligned = (places.groupBy("doc_id", "item").agg(F.collect_list("shift").alias("shifts"))
               .join(texts.withColumn("item", F.xxhash64("item_id", "item_words")), "item")
               .groupBy("doc_id")
               .agg(F.collect_list(F.struct("item_id", "item_words", "shifts")).alias("found"))
               .withColumnRenamed("doc_id", "found_in"))

    # Starts, within the item, of spans whose words all equal the document's.
    starts = (f"filter(sequence(0, greatest(size(f.item_words) - {span}, 0)), s -> "
              f"forall(sequence(0, least({span}, size(f.item_words)) - 1), k -> "
              "get(w, shift + s + k) <=> get(f.item_words, s + k)))")
    spans = ("flatten(transform(found, f -> transform(f.shifts, shift -> struct(f.item_id as item_id, "
             f"shift as shift, least({span}, size(f.item_words)) as length, {starts} as starts))))")
    hit = ("size(array_distinct(flatten(transform(spans, f -> flatten(transform(f.starts, "
           "s -> sequence(f.shift + s, f.shift + s + f.length - 1)))))))")
    return (docs.select("doc_id", "text")
            .join(aligned, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
            .select("doc_id", "found", once(words(F.col("text"))).alias("w"))
            .select("doc_id", F.size("w").cast("long").alias("n_words"),
                    once(F.expr(f"filter({spans}, f -> size(f.starts) > 0)")).alias("spans"))
            .select("doc_id", "n_words",
                    F.coalesce(F.expr(f"if(spans is null, 0, {hit})"), F.lit(0)).cast("long")
                    .alias("n_hit"),
                    F.expr("coalesce(array_sort(array_distinct(transform(spans, f -> f.item_id))),"
                           " cast(array() as array<string>))").alias("item_ids")))
