"""Status feed jobs: parsing, per-second statistics and place/time reports.

The status feed holds lines ``yyyy/MM/dd HH:mm:ss.SSS ,country,state,city,status``
delivered by a message broker (table ``status_lines``: msg_offset, arrived,
line).  Every report starts from the parsed events, one per distinct offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import records, reports, tables
from placeflow.sources.tables import read_table

# Report parameters: the day of the hourly reports, and the window of the
# recent-hours reports (hours H - n .. H of as_of's day).
REPORT_DAY = dt.date(2025, 3, 7)
RECENT_HOURS = 10
AS_OF = dt.datetime(2026, 3, 31, 18, 30, 0)
PREVIEW_ROWS = 20
LATENESS_LIMIT_S = 3600.0


def status_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw status lines (msg_offset, arrived, line) from the broker."""
    return read_table(spark, data_dir, "status_lines")


def status_events(spark: SparkSession, data_dir: str, keep_arrival: bool = False,
                  columns: list[str] | None = None) -> DataFrame:
    """Parsed events; ``columns`` keeps only what a report reads (plus msg_offset)."""
    return records.parse_status(status_lines(spark, data_dir), keep_arrival, columns)


def _events_for(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    return status_events(spark, data_dir, columns=["ts", *reports.LEVEL_DIMS[level]])


def status_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status events (time, place, status), one per distinct offset."""
    return status_events(spark, data_dir)


def status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages that are not accepted, with the first reason that applies."""
    return records.status_rejects(status_lines(spark, data_dir))


def late_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that reached the broker more than an hour after they happened, with the lateness."""
    events = status_events(spark, data_dir, columns=["ts", "arrived", "state"])
    return reports.late_events(events, LATENESS_LIMIT_S)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 earliest events, ranked by time and offset."""
    return tables.first_rows(status_events(spark, data_dir), PREVIEW_ROWS, ["ts", "msg_offset"])


def country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second and country."""
    return reports.per_second_counts(_events_for(spark, data_dir, "country"), "country")


def state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second and state."""
    return reports.per_second_counts(_events_for(spark, data_dir, "state"), "state")


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second, city and status."""
    return reports.per_second_counts(_events_for(spark, data_dir, "city"), "city")


def stats_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second country statistics with their time text split into date and hour."""
    return reports.add_date_hour(country_stats(spark, data_dir))


def recent_hours_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    # Filtering the events before counting gives exactly the statistics rows
    # of the window, and keeps the other seconds out of the shuffle.
    """Per-second state statistics within the recent hours of the as-of day."""
    events = _events_for(spark, data_dir, "state")
    window = events.where(reports.in_recent_hours(events["ts"], RECENT_HOURS, AS_OF))
    return reports.per_second_counts(window, "state")


def country_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per country over the recent hours of the as-of day."""
    return reports.recent_totals(_events_for(spark, data_dir, "country"), "country", RECENT_HOURS,
                                 AS_OF)


def state_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per state over the recent hours of the as-of day."""
    return reports.recent_totals(_events_for(spark, data_dir, "state"), "state", RECENT_HOURS,
                                 AS_OF)


def city_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per city and status over the recent hours of the as-of day."""
    return reports.recent_totals(_events_for(spark, data_dir, "city"), "city", RECENT_HOURS,
                                 AS_OF)


def country_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and country on the report day."""
    return reports.hourly_totals(_events_for(spark, data_dir, "country"), "country", REPORT_DAY)


def state_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and state on the report day."""
    return reports.hourly_totals(_events_for(spark, data_dir, "state"), "state", REPORT_DAY)


def city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour, city and status on the report day."""
    return reports.hourly_totals(_events_for(spark, data_dir, "city"), "city", REPORT_DAY)


def country_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ISO week number and country, years merged."""
    return reports.period_totals(_events_for(spark, data_dir, "country"), "country", "week")


def state_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ISO week number and state, years merged."""
    return reports.period_totals(_events_for(spark, data_dir, "state"), "state", "week")


def city_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ISO week number, city and status, years merged."""
    return reports.period_totals(_events_for(spark, data_dir, "city"), "city", "week")


def country_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month number and country, years merged."""
    return reports.period_totals(_events_for(spark, data_dir, "country"), "country", "month")


def state_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month number and state, years merged."""
    return reports.period_totals(_events_for(spark, data_dir, "state"), "state", "month")


def city_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month number, city and status, years merged."""
    return reports.period_totals(_events_for(spark, data_dir, "city"), "city", "month")


def state_weekly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ISO week-year, week and state, years kept apart."""
    return reports.period_totals(_events_for(spark, data_dir, "state"), "state", "week_by_year")


def city_failure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, failures and failure share per city."""
    events = status_events(spark, data_dir, columns=["city", "status"])
    return reports.failure_share(events, "city")


# ----------------------------------------------------------------------------
# The same results in DuckDB SQL over a view ``status_lines``.

STATUS_EVENTS_CTE = r"""
WITH split_lines AS (
    SELECT msg_offset, CAST(arrived AS TIMESTAMP) AS arrived, line,
           string_split(line, ',') AS f
    FROM status_lines
), timed AS (
    SELECT *, trim(f[1], ' ' || chr(9)) AS t FROM split_lines
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                   THEN try_strptime(t, '%Y/%m/%d %H:%M:%S.%g') END AS ts0
    FROM timed
), classified AS (
    SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                   WHEN len(f) <> 5 THEN 'field_count'
                   WHEN ts0 IS NULL OR strftime(ts0, '%Y/%m/%d %H:%M:%S.%g') <> t THEN 'bad_time'
              END AS reason
    FROM checked
), status_events AS (
    SELECT DISTINCT msg_offset, ts0 AS ts, arrived,
           nullif(trim(f[2], ' ' || chr(9)), '') AS country,
           nullif(trim(f[3], ' ' || chr(9)), '') AS state,
           nullif(trim(f[4], ' ' || chr(9)), '') AS city,
           nullif(trim(f[5], ' ' || chr(9)), '') AS status
    FROM classified WHERE reason IS NULL
)
"""

STATUS_PARSE_SQL = STATUS_EVENTS_CTE + """
SELECT msg_offset, ts, country, state, city, status FROM status_events
"""

STATUS_REJECTS_SQL = STATUS_EVENTS_CTE + """
SELECT DISTINCT msg_offset, line, reason FROM classified WHERE reason IS NOT NULL
"""

LATE_STATUS_EVENTS_SQL = STATUS_EVENTS_CTE + """
SELECT msg_offset, ts, arrived, state,
       (epoch_us(arrived) - epoch_us(ts)) / 1000000.0 AS lateness_s
FROM status_events WHERE (epoch_us(arrived) - epoch_us(ts)) / 1000000.0 > 3600
"""

FIRST_ROWS_SQL = STATUS_EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts, msg_offset) AS INTEGER) AS rn,
       msg_offset, ts, country, state, city, status
FROM status_events ORDER BY ts, msg_offset LIMIT 20
"""


def _stats_sql(dims: str) -> str:
    return STATUS_EVENTS_CTE + f"""
SELECT strftime(date_trunc('second', ts), '%Y-%m-%d %H:%M:%S') AS date, {dims},
       CAST(count(*) AS BIGINT) AS count
FROM status_events GROUP BY ALL
"""


COUNTRY_STATS_SQL = _stats_sql("country")
STATE_STATS_SQL = _stats_sql("state")
CITY_STATS_SQL = _stats_sql("city, status")

STATS_DATE_HOUR_SQL = STATUS_EVENTS_CTE + """
, stats AS (
    SELECT strftime(date_trunc('second', ts), '%Y-%m-%d %H:%M:%S') AS date, country,
           CAST(count(*) AS BIGINT) AS count
    FROM status_events GROUP BY ALL
)
SELECT date AS stamp, CAST(CAST(date AS TIMESTAMP) AS DATE) AS date,
       CAST(hour(CAST(date AS TIMESTAMP)) AS INTEGER) AS hour, country, count
FROM stats
"""

RECENT_WINDOW = "ts >= TIMESTAMP '2026-03-31 08:00:00' AND ts < TIMESTAMP '2026-03-31 19:00:00'"

RECENT_HOURS_FILTER_SQL = STATUS_EVENTS_CTE + f"""
, stats AS (
    SELECT strftime(date_trunc('second', ts), '%Y-%m-%d %H:%M:%S') AS date, state,
           CAST(count(*) AS BIGINT) AS count
    FROM status_events GROUP BY ALL
)
SELECT date, state, count FROM stats
WHERE CAST(date AS TIMESTAMP) >= TIMESTAMP '2026-03-31 08:00:00'
  AND CAST(date AS TIMESTAMP) < TIMESTAMP '2026-03-31 19:00:00'
"""


def _recent_sql(dims: str) -> str:
    return STATUS_EVENTS_CTE + f"""
SELECT {dims}, CAST(count(*) AS BIGINT) AS count
FROM status_events WHERE {RECENT_WINDOW} GROUP BY ALL
"""


def _hourly_sql(dims: str) -> str:
    return STATUS_EVENTS_CTE + f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, {dims}, CAST(count(*) AS BIGINT) AS count
FROM status_events WHERE CAST(ts AS DATE) = DATE '2025-03-07' GROUP BY ALL
"""


def _period_sql(period: str, dims: str) -> str:
    return STATUS_EVENTS_CTE + f"""
SELECT {period}, {dims}, CAST(count(*) AS BIGINT) AS count
FROM status_events GROUP BY ALL
"""


COUNTRY_RECENT_SQL = _recent_sql("country")
STATE_RECENT_SQL = _recent_sql("state")
CITY_RECENT_SQL = _recent_sql("city, status")
COUNTRY_HOURLY_SQL = _hourly_sql("country")
STATE_HOURLY_SQL = _hourly_sql("state")
CITY_HOURLY_SQL = _hourly_sql("city, status")
_WEEK = "CAST(weekofyear(ts) AS INTEGER) AS week"
_MONTH = "CAST(month(ts) AS INTEGER) AS month"
COUNTRY_WEEKLY_SQL = _period_sql(_WEEK, "country")
STATE_WEEKLY_SQL = _period_sql(_WEEK, "state")
CITY_WEEKLY_SQL = _period_sql(_WEEK, "city, status")
COUNTRY_MONTHLY_SQL = _period_sql(_MONTH, "country")
STATE_MONTHLY_SQL = _period_sql(_MONTH, "state")
CITY_MONTHLY_SQL = _period_sql(_MONTH, "city, status")
STATE_WEEKLY_BY_YEAR_SQL = _period_sql(
    "CAST(isoyear(ts) AS INTEGER) AS week_year, " + _WEEK, "state")

CITY_FAILURE_SHARE_SQL = STATUS_EVENTS_CTE + """
SELECT city, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(CASE WHEN status = 'Failure' THEN 1 ELSE 0 END) AS BIGINT) AS failures,
       sum(CASE WHEN status = 'Failure' THEN 1 ELSE 0 END) / count(*) AS share
FROM status_events GROUP BY city
"""
