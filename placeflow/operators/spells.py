"""Spells: longest runs of events of one place with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["country", "state", "city"]
SPELLS = "country string, state string, city string, began timestamp, ended timestamp, failures bigint"
MAX_PAUSE_HOURS = 24


def merge_spells(parts: DataFrame, pause_hours: int = MAX_PAUSE_HOURS) -> DataFrame:
    """Join spells of a place wherever one begins at most ``pause_hours`` after another ended.

    ``parts`` has the columns of ``SPELLS``; a single event is a spell that begins and ends
    at its time.  The result depends only on the events behind the spells, not on how they were put
    together before, and null names are names of their own.

    Spells that begin in the same stretch of ``pause_hours`` belong together, so they are
    first reduced to one per place and stretch; a busy place is thus never sorted event by event.
    """
    pause = pause_hours * 3_600_000_000
    reduced = parts.groupBy(*PLACE, F.floor(F.unix_micros("began") / pause).alias("_stretch")).agg(
        F.min("began").alias("began"), F.max("ended").alias("ended"), F.sum("failures").alias("failures"))
    order = Window.partitionBy(*PLACE).orderBy("began")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    pauses = F.unix_micros("began") - F.unix_micros(F.max("ended").over(so_far))
    return (reduced.withColumn("_new", F.when(pauses <= pause, 0).otherwise(1))
            .withColumn("_spell", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PLACE, "_spell").agg(F.min("began").alias("began"), F.max("ended").alias("ended"),
                                           F.sum("failures").alias("failures"))
            .drop("_spell"))
