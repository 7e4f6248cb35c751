"""Service-log jobs: delays read from messages and their per-host summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeflow.functions.delay import delay_ms
from placeflow.session import stored


def extract_delays(logs: DataFrame, message: str = "message", key: str = "log_id") -> DataFrame:
    """``key`` and ``delay_ms`` per log row."""
    return logs.select(key, delay_ms(message).alias("delay_ms"))


def delay_mean_by(delays: DataFrame, by: str = "host") -> DataFrame:
    """Count, sum and mean of non-null delays per group; mean null when n = 0."""
    return (delays.groupBy(by)
            .agg(F.count("delay_ms").alias("n"), F.sum("delay_ms").alias("total"))
            .select(by, "n", "total", F.try_divide(F.col("total"), F.col("n")).alias("mean")))


def delay_quantiles_by(delays: DataFrame, by: str = "host",
                       probabilities: tuple[float, ...] = (0.5, 0.95),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-null delays per group, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), so a host writing a large share of the log is no hot spot.
    Its rank error is at most n / ``accuracy``.
    """
    names = [f"p{round(p * 100)}" for p in probabilities]
    q = F.percentile_approx("delay_ms", list(probabilities), accuracy)
    return (delays.where(F.col("delay_ms").isNotNull())
            .groupBy(by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]))


def distinctive_words(lines: DataFrame, by: str, text: str = "value", top: int = 5) -> DataFrame:
    """The words that set each group's lines apart: ``by``, ``rank``, ``word``, ``count``, ``score``.

    The score is the word's count in the group times the logarithm of all groups over
    those that use it, so a word that every group uses is never listed.  Ties go to the smaller
    word.  Words are separated by spaces.  Rows without a group form a group of their own, and
    null or blank lines add nothing.  Only counts are shuffled, and each task keeps its
    ``top`` words of a group before they meet.
    """
    words = lines.select(by, F.explode(F.split(text, " +")).alias("word")).where("word <> ''")
    counts = stored(words.groupBy(by, "word").agg(F.count("*").alias("count")), "word-counts")
    groups = counts.select(by).distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("_groups")).where(F.col("_groups") < groups)
    scored = counts.join(spread, "word").withColumn(
        "score", F.col("count") * F.log(F.lit(float(groups)) / F.col("_groups")))
    best = Window.partitionBy(by).orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select(by, "rank", "word", "count", "score"))
