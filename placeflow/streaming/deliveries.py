"""Telling first deliveries from repeated ones in feeds that number their messages.

A broker may deliver a message again, and a file may be dropped twice.  Numbers seen
before are remembered as ranges: a feed without gaps needs one range per
``BUCKET_OFFSETS`` numbers, however many messages it carries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

# Consecutive numbers of one source that share a state and go to one task.
BUCKET_OFFSETS = 1 << 15


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add sorted different ``offsets`` to disjoint ``ranges`` (first, last).

    Returns which offsets are new, and the ranges joined wherever they touch.
    """
    at = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    new = (at < 0) | (offsets > ranges[at, 1]) if len(ranges) else np.ones(len(offsets), bool)
    firsts = np.sort(np.concatenate([ranges[:, 0], offsets[new]]))
    lasts = np.sort(np.concatenate([ranges[:, 1], offsets[new]]))
    gap = firsts[1:] > lasts[:-1] + 1
    return new, np.column_stack([firsts[np.insert(gap, 0, True)], lasts[np.append(gap, True)]])


def _mark(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.zeros((0, 2), np.int64)
    if state.exists:
        ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2)
    for part in parts:
        offsets = part["_offset"].to_numpy(np.int64)
        first = np.ones(len(part), bool)
        known = np.flatnonzero(offsets >= 0)
        if len(known):
            different, at = np.unique(offsets[known], return_index=True)
            new, ranges = add_offsets(ranges, different)
            first[known] = False
            first[known[at[new]]] = True
        yield part.drop(columns=["_offset", "_bucket"]).assign(first=first)
    state.update((ranges.tobytes(),))


def delivery_key(messages: DataFrame) -> tuple[list[str], str]:
    """Columns that name the source of a message, and the one that numbers it there."""
    if {"topic", "partition", "offset"} <= set(messages.columns):
        return ["topic", "partition"], "offset"
    return [], "msg_offset"


def mark_deliveries(messages: DataFrame, source: Sequence[str], offset: str) -> DataFrame:
    """A stream's messages with ``first``: whether this is the first delivery.

    A message is identified by the ``source`` columns and its number ``offset``.  One without a
    number has no identity and always counts as first.  The stream's state
    survives restarts with its checkpoint.
    """
    def travelling(field: StructField) -> Column:
        # Text and bytes pass through Python unchanged; other types go as text.
        kept = isinstance(field.dataType, (StringType, BinaryType))
        return F.col(field.name) if kept else F.col(field.name).cast("string").alias(field.name)

    fields = messages.schema.fields
    sent = [f if isinstance(f.dataType, BinaryType) else StructField(f.name, StringType()) for f in fields]
    number = F.coalesce(F.col(offset).cast("long"), F.lit(-1))
    marked = (messages.select(*map(travelling, fields), number.alias("_offset"))
              .withColumn("_bucket", F.floor(F.col("_offset") / BUCKET_OFFSETS)).groupBy(*source, "_bucket")
              .applyInPandasWithState(_mark, StructType(sent).add("first", "boolean"),
                                      "ranges binary", "append", GroupStateTimeout.NoTimeout))
    return marked.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields), "first")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Messages of a broker stream, each once, whenever its copies come."""
    return mark_deliveries(messages, *delivery_key(messages)).where("first").drop("first")
