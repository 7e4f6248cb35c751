"""One subscription for several topics, each parsed by its own rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeflow.operators import records
from placeflow.sources.store import CountStore
from placeflow.streaming.common import for_each_batch
from placeflow.streaming.deliveries import mark_deliveries
from placeflow.streaming.feeds import BatchTable

COUNTS = "topic string, day date, records bigint, messages bigint, accepted bigint, rejected bigint"


class TopicRules(NamedTuple):
    """How the messages of a topic are read."""

    text: str                                    # column that the parser reads
    classify: Callable[[DataFrame], DataFrame]   # adds the parsed fields and ``reason``
    arrived: str                                 # the parser's name for the arrival time
    columns: list[str]                           # stored of accepted messages


TOPICS = {
    "orders": TopicRules("value", records.classify_order_messages, "dateTime",
                         ["msg_offset", "dateTime", *records.ORDER_FIELDS]),
    "status": TopicRules("line", records.classify_status_lines, "arrived",
                         ["msg_offset", "ts", *records.STATUS_FIELDS]),
}


class TopicIntake:
    """Tables that an intake of several topics writes, below one folder.

    Accepted messages go to a table per topic, the others to ``rejects`` with topic and reason,
    and ``counts`` has the numbers of deliveries and outcomes per topic and day of arrival.
    """

    def __init__(self, path: str, topics: Mapping[str, TopicRules] = TOPICS):
        self.topics = topics
        self.accepted = {topic: BatchTable(f"{path}/{topic}") for topic in topics}
        self.rejects = BatchTable(f"{path}/rejects")
        self.counts = CountStore(f"{path}/counts", ["topic", "day"], COUNTS)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; a replayed batch replaces its own rows."""
        cached = [batch.persist()]
        try:
            once = batch.where("first")
            unknown = once.where(~F.coalesce(F.col("topic").isin(*self.topics), F.lit(False)))
            rejected = unknown.select("topic", "msg_offset", F.col("payload").cast("string").alias("text"),
                                      F.lit("unknown_topic").alias("reason"))
            counted = _tally(batch, "topic", "arrived", records=1).unionByName(
                _tally(unknown, "topic", "arrived", messages=1, rejected=1))
            for topic, rules in self.topics.items():
                text = F.col("payload").cast("string").alias(rules.text)
                parsed = rules.classify(once.where(F.col("topic") == topic).select(
                    "msg_offset", "arrived", text)).withColumn("topic", F.lit(topic)).persist()
                cached.append(parsed)
                self.accepted[topic].write(records.select_by_reason(parsed, rules.columns), batch_id)
                rejected = rejected.unionByName(records.select_by_reason(
                    parsed, ["topic", "msg_offset", rules.text, "reason"], accepted=False)
                    .withColumnRenamed(rules.text, "text"))
                good = F.col("reason").isNull().cast("long")
                counted = counted.unionByName(_tally(parsed, "topic", rules.arrived, messages=1,
                                                     accepted=good, rejected=1 - good))
            self.rejects.write(rejected, batch_id)
            self.counts.upsert(counted.groupBy("topic", "day").agg(
                *(F.sum(c).alias(c) for c in TALLIES)), batch_id)
        finally:
            for df in cached:
                df.unpersist()


TALLIES = ["records", "messages", "accepted", "rejected"]


def _tally(rows: DataFrame, topic: str, arrived: str, **numbers: Column | int) -> DataFrame:
    """One row per message with its topic, day and the given numbers, others being 0."""
    return rows.select(F.col(topic).alias("topic"), F.to_date(arrived).alias("day"), *(
        (n if isinstance(n := numbers.get(c, 0), Column) else F.lit(n)).cast("long").alias(c)
        for c in TALLIES))


def start_topic_intake(messages: DataFrame, intake: TopicIntake, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Take in a stream of ``topic``, ``msg_offset``, ``arrived`` and ``payload`` (bytes).

    A message is identified by its topic and offset (and partition, if the stream has
    ``partition``); later deliveries are only counted.
    """
    source = ["topic", "partition"] if "partition" in messages.columns else ["topic"]
    offset = "offset" if "offset" in messages.columns else "msg_offset"
    return for_each_batch(mark_deliveries(messages, source, offset), intake.write, checkpoint, trigger,
                          state_partitions=state_partitions)
