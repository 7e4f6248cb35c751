"""Event statistics and the place-and-time reports built on them.

Statistics count events per second and place (country, state, or city and
status).  Reports total events per hour of one day, per week or month of year,
or over the most recent hours of the current day.  All of them aggregate the
parsed events directly: Spark combines counts map-side before the shuffle, so
a state holding a large share of the events costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Report dimensions per level of place.
LEVEL_DIMS = {
    "country": ("country",),
    "state": ("state",),
    "city": ("city", "status"),
}


def _dims(level_or_dims: str | Sequence[str]) -> list[str]:
    if isinstance(level_or_dims, str):
        return list(LEVEL_DIMS[level_or_dims])
    return list(level_or_dims)


def per_second_counts(events: DataFrame, dims: str | Sequence[str],
                      ts: str = "ts") -> DataFrame:
    """Events per second and place: ``date`` text, the dimensions, ``count``.

    Grouping runs on the truncated timestamp (8 bytes) rather than its text;
    the text is formatted once per output row.
    """
    keys = _dims(dims)
    second = F.date_trunc("second", F.col(ts)).alias("_second")
    return (events.groupBy(second, *keys)
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.date_format("_second", SECOND_FORMAT).alias("date"), *keys, "count"))


def add_date_hour(stats: DataFrame, stamp: str = "date") -> DataFrame:
    """Split the statistics' time text into ``date`` and ``hour``; keep the text as ``stamp``."""
    moment = F.to_timestamp(F.col(stamp), SECOND_FORMAT)
    others = [c for c in stats.columns if c != stamp]
    return stats.select(
        F.col(stamp).alias("stamp"),
        F.to_date(moment).alias("date"),
        F.hour(moment).cast("int").alias("hour"),
        *others)


def ts_lit(moment: dt.datetime) -> Column:
    """Timestamp literal read as session (UTC) wall time, whatever the driver's zone."""
    return F.to_timestamp(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")), SECOND_FORMAT)


def recent_hours_bounds(n: int, as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of hours ``H - n`` to ``H`` of ``as_of``'s day.

    The range never reaches back past midnight.
    """
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    first = max(as_of.hour - n, 0)
    return day + dt.timedelta(hours=first), day + dt.timedelta(hours=as_of.hour + 1)


def in_recent_hours(ts: Column, n: int, as_of: dt.datetime) -> Column:
    """True for times on ``as_of``'s day whose hour h has ``H - n <= h <= H``."""
    start, end = recent_hours_bounds(n, as_of)
    return (ts >= ts_lit(start)) & (ts < ts_lit(end))


def filter_recent_hours(stats: DataFrame, n: int, as_of: dt.datetime,
                        stamp: str = "date") -> DataFrame:
    """Per-second statistics rows whose time text falls in the recent hours."""
    moment = F.to_timestamp(F.col(stamp), SECOND_FORMAT)
    return stats.where(in_recent_hours(moment, n, as_of))


def recent_totals(events: DataFrame, dims: str | Sequence[str], n: int,
                  as_of: dt.datetime, ts: str = "ts") -> DataFrame:
    """Events per place over the recent hours of ``as_of``'s day."""
    keys = _dims(dims)
    return (events.where(in_recent_hours(F.col(ts), n, as_of))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("count")))


def hourly_totals(events: DataFrame, dims: str | Sequence[str], day: dt.date,
                  ts: str = "ts") -> DataFrame:
    """Events per hour and place on one day."""
    keys = _dims(dims)
    start = dt.datetime(day.year, day.month, day.day)
    on_day = (F.col(ts) >= ts_lit(start)) & (F.col(ts) < ts_lit(start + dt.timedelta(days=1)))
    return (events.where(on_day)
            .groupBy(F.hour(ts).cast("int").alias("hour"), *keys)
            .agg(F.count(F.lit(1)).alias("count")))


def iso_week_year(d: Column) -> Column:
    """ISO week-numbering year: the year of the Thursday of ``d``'s week."""
    return F.year(F.date_add(d, 3 - F.weekday(d)))


def period_totals(events: DataFrame, dims: str | Sequence[str], period: str,
                  ts: str = "ts") -> DataFrame:
    """Events per period of year and place.

    ``period`` is ``week`` (ISO week number, years merged), ``month`` (years
    merged), ``week_by_year`` (ISO week-year and week kept apart) or
    ``month_by_year`` (calendar year and month kept apart).
    """
    keys = _dims(dims)
    day = F.to_date(F.col(ts))
    if period == "week":
        periods = [F.weekofyear(day).cast("int").alias("week")]
    elif period == "month":
        periods = [F.month(day).cast("int").alias("month")]
    elif period == "week_by_year":
        periods = [iso_week_year(day).cast("int").alias("week_year"),
                   F.weekofyear(day).cast("int").alias("week")]
    elif period == "month_by_year":
        periods = [F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")]
    else:
        raise ValueError(f"unknown period {period!r}")
    return events.groupBy(*periods, *keys).agg(F.count(F.lit(1)).alias("count"))


def failure_share(events: DataFrame, by: str = "city", failure: str = "Failure") -> DataFrame:
    """Events, failures (status exactly ``failure``) and their share per place."""
    failed = F.when(F.col("status") == F.lit(failure), 1).otherwise(0)
    return (events.groupBy(by)
            .agg(F.count(F.lit(1)).alias("events"), F.sum(failed).cast("long").alias("failures"))
            .withColumn("share", F.col("failures") / F.col("events")))


def late_events(events: DataFrame, limit_s: float = 3600.0) -> DataFrame:
    """Events that arrived more than ``limit_s`` seconds after their time."""
    lateness = (F.unix_micros("arrived") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (events.select("msg_offset", "ts", "arrived", "state", lateness.alias("lateness_s"))
            .where(F.col("lateness_s") > F.lit(limit_s)))
