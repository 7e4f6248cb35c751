"""Status-feed streams: per-second statistics added up in a keyed store, and
tumbling or sliding window counts per place.

The statistics take every event, however late.  Window counts deduplicate events
by msg_offset within the watermark and group by ``window(ts, ...)`` so that the watermark lets Spark drop state for
windows that can no longer change.  The default allowed lateness, 96 hours,
keeps every event that arrives within 72 hours of its time even when other
events arrive up to a day ahead of theirs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from placeflow.operators import records
from placeflow.operators.reports import SECOND_FORMAT
from placeflow.operators.spells import merge_spells
from placeflow.sources.store import CountStore, KeyedStore, MergedStore
from placeflow.streaming.common import append_files, for_each_batch
from placeflow.streaming.deliveries import first_deliveries

DEFAULT_LATENESS = "96 hours"

# Keyed tables of the statistics store: level -> name columns of its key.
STATS_LEVELS = {"country": ["country"], "state": ["state"], "city": ["city", "status"]}
NAME_COLUMNS = ["country", "state", "city", "status"]
STATS_KEYS = ["level", "date", *NAME_COLUMNS]
WINDOW_KEYS = ["window_start", "state"]


def stream_events(lines: DataFrame, lateness: str | None = DEFAULT_LATENESS) -> DataFrame:
    """Accepted status events of a line stream, each offset once.

    Without ``lateness`` no event is too late: the stream's state then remembers
    all offsets, as ranges.
    """
    if lateness is None:
        lines = first_deliveries(lines)
    accepted = records.select_by_reason(records.classify_status_lines(lines),
                                        ["msg_offset", "ts", *NAME_COLUMNS])
    if lateness is None:
        return accepted
    return (accepted.withWatermark("ts", lateness)
            .dropDuplicatesWithinWatermark(["msg_offset"]))


def stream_rejects(lines: DataFrame) -> DataFrame:
    """Rejected status lines of a stream with their reason."""
    return records.select_by_reason(records.classify_status_lines(lines),
                                    ["msg_offset", "line", "reason"], accepted=False)


def start_rejects(lines: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    return append_files(stream_rejects(lines), path, checkpoint, trigger)


def level_counts(events: DataFrame) -> DataFrame:
    """Counts per second at country, state and city-status level.

    Each event is counted once per level by exploding it into three keyed
    rows, so one aggregation serves all three tables.
    """
    def level_row(level: str) -> F.Column:
        names = [F.col(c) if c in STATS_LEVELS[level] else F.lit(None).cast("string")
                 for c in NAME_COLUMNS]
        return F.struct(F.lit(level).alias("level"), *[n.alias(c) for n, c in zip(names, NAME_COLUMNS)])

    levels = F.array(*[level_row(level) for level in STATS_LEVELS])
    exploded = events.select("ts", F.explode(levels).alias("_k")).select("ts", "_k.*")
    counted = (exploded.groupBy(F.window("ts", "1 second").alias("w"), "level", *NAME_COLUMNS)
               .agg(F.count(F.lit(1)).alias("count")))
    return counted.select("level", F.date_format("w.start", SECOND_FORMAT).alias("date"),
                          *NAME_COLUMNS, "count")


def start_status_stats(lines: DataFrame, store: CountStore, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None,
                       idle_batches: bool = True) -> StreamingQuery:
    """Add each batch's per-second counts of every level to ``store``."""
    def count(events: DataFrame, batch_id: int) -> None:
        store.upsert(level_counts(events), batch_id)

    return for_each_batch(stream_events(lines, None), count, checkpoint, trigger,
                          state_partitions=state_partitions, idle_batches=idle_batches)


def window_counts(events: DataFrame, dims: Sequence[str], size: str,
                  slide: str | None = None) -> DataFrame:
    """Event counts per event-time window and place."""
    window = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (events.groupBy(window.alias("w"), *dims).agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *dims, "count"))


def start_window_counts(lines: DataFrame, store: KeyedStore, checkpoint: str,
                        size: str, slide: str | None = None, dims: Sequence[str] = ("state",),
                        trigger: dict | None = None, lateness: str = DEFAULT_LATENESS,
                        state_partitions: int | None = None,
                        idle_batches: bool = True) -> StreamingQuery:
    """Upsert running window counts per place into ``store``."""
    counts = window_counts(stream_events(lines, lateness), list(dims), size, slide)
    return for_each_batch(counts, store.upsert, checkpoint, trigger, mode="update",
                          state_partitions=state_partitions, idle_batches=idle_batches)


def start_failure_spells(lines: DataFrame, store: MergedStore, checkpoint: str,
                         trigger: dict | None = None, state_partitions: int | None = None,
                         idle_batches: bool = True) -> StreamingQuery:
    """Add each batch's failures to the spells in ``store``, which merges by :func:`merge_spells`.

    A late failure may lengthen a spell or join two; none comes too late.
    """
    def add(events: DataFrame, batch_id: int) -> None:
        failures = events.where(F.col("status") == "Failure")
        store.upsert(failures.select("country", "state", "city", F.col("ts").alias("began"),
                                     F.col("ts").alias("ended"), F.lit(1).cast("long").alias("failures")),
                     batch_id)

    return for_each_batch(stream_events(lines, None), add, checkpoint, trigger,
                          state_partitions=state_partitions, idle_batches=idle_batches)
