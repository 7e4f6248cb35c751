"""Mixing sources to target weights along a curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeflow.llm.tables import SPACED_WORD, materialize

# Source weights, dealt to the sources in order and repeated.
WEIGHTS = (3, 1, 2)
# Words of the mix as a multiple of all words, and of a source as a multiple of its own.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# Change of each source's weight over the run, dealt like the weights: from
# 1 - drift at the start to 1 + drift at the end, so the mean stays 1.
DRIFTS = (-0.5, 0.0, 0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   drifts: Sequence[float] = DRIFTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, one row per source.

    ``sizes`` has ``source`` and ``source_size``.  Sources by code point, null last, get the weights
    in turn.  A target stops at ``max_repeats`` times the source's size; what it
    leaves is shared by weight among the others.  That fixes one share per unit of
    weight: with sources ordered by limit per weight, it is the first at which the
    sources from there on stay within their limits.
    """
    dealt = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)

    def in_turn(values: Sequence[float]) -> Column:
        return F.element_at(F.array(*(F.lit(float(v)) for v in values)),
                            ((F.row_number().over(dealt) - 1) % len(values) + 1).cast("int"))

    limit = F.col("source_size") * float(max_repeats)
    share = ((F.sum("source_size").over(everything) * float(total_share)
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sizes.withColumn("weight", in_turn(weights)).withColumn("drift", in_turn(drifts))
            .withColumn("full_at", limit / F.col("weight"))
            .withColumn("share", share)
            .withColumn("unit", F.first(F.when(F.col("share") <= F.col("full_at"), F.col("share")),
                                        ignorenulls=True).over(everything))
            .select("source", "source_size", "drift",
                    F.least(limit, F.coalesce("unit", "full_at") * F.col("weight"))
                    .alias("target")))


def mix_sources(docs: DataFrame, seed: int = 17, **shares: object) -> DataFrame:
    """Words taken from every document, and where in training the document comes first.

    ``docs`` has ``doc_id``, ``text`` and ``source``; a document's size is its number of
    words between white space, 0 for null.  Targets per source come from
    :func:`source_targets`, which takes ``shares``.  A source's documents stand in an
    order drawn by hash and are read round after round until the target is met, so the
    last round stops within one document.  A source's weight changes linearly over the
    run; its integral is the source's demand up to a time, and the inverse of that
    gives each reading of a document its position from 0 to 1.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``positions``
    (one per reading, the last perhaps in part; empty where nothing is taken),
    range-sorted by the first position.  One row per input row;
    repeated rows are documents of their own.  The order depends on ids and texts'
    sizes only, so reruns agree.  A source's running sum is cut into about as many
    stretches as each stretch has documents, so no task holds a large source.
    """
    sized = materialize(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("rows"))
    targets = materialize(
        source_targets(sources.drop("rows"), **shares)
        .join(sources.select(F.col("source").alias("s"), "rows"),
              F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumnRenamed("source", "of"), "targets")

    # The draw's leading bits choose the stretch, so stretches follow the draw's order.
    unit = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    placed = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("stretch", F.floor(unit * F.ceil(F.sqrt("rows")))).drop("of", "rows"))
    inside = (Window.partitionBy("source", "stretch")
              .orderBy(F.shiftrightunsigned("draw", 11), "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    along = Window.partitionBy("from").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(F.col("source").alias("from"), F.col("stretch").alias("part"))
               .agg(F.sum("size").alias("words"))
               .select("from", "part", F.coalesce(F.sum("words").over(along), F.lit(0))
                       .alias("offset")))
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    goal = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size"))
    rest = goal - F.coalesce(rounds, F.lit(0)) * F.col("source_size")
    taken = (F.coalesce(rounds, F.lit(0)) * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start"))))
    # Demand by time t, as a share of the target: (1 - d) t + d t^2.
    drift = F.col("drift")

    def time(reading: Column) -> Column:
        share = (F.col("start") + reading * F.col("source_size")) / F.col("target")
        return F.when(drift == 0, share).otherwise(
            F.abs(drift - 1 + F.sqrt((1 - drift) * (1 - drift) + 4 * drift * share))
            / F.abs(2 * drift))

    readings = F.when(F.col("taken") > 0, F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1), time))
    return (placed.join(offsets, F.col("source").eqNullSafe(F.col("from"))
                        & (F.col("stretch") == F.col("part")))
            .withColumn("start", start)
            .withColumn("taken", taken.cast("long"))
            .select("doc_id", "size", "source_size", "target", "taken",
                    F.coalesce(readings, F.array().cast("array<double>")).alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
