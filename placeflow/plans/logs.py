"""Service-log jobs: delays in milliseconds, their per-host summaries, and
word counts over messages (table ``service_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import logs, tables
from placeflow.sources.tables import read_table


def service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service log table."""
    return read_table(spark, data_dir, "service_log")


def delay_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Milliseconds read from each log message.

    The number before 'ms' (any case), 0.0 for other units, null when unreadable.
    """
    return logs.extract_delays(service_log(spark, data_dir))


def _host_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.extract_delays(service_log(spark, data_dir), key="host")


def delay_mean_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of the readable delays per host."""
    return logs.delay_mean_by(_host_delays(spark, data_dir), "host")


def approx_delay_quantiles_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of delays per host, with exact counts."""
    return logs.delay_quantiles_by(_host_delays(spark, data_dir), "host")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all log messages, case kept."""
    return tables.word_count(service_log(spark, data_dir), "message")


# ----------------------------------------------------------------------------
# The same results in DuckDB SQL over a view ``service_log``.

DELAYS_CTE = r"""
WITH matched AS (
    SELECT log_id, host,
           regexp_full_match(message, '([^0-9|.]*)([0-9.]+)\s*([^\n\r]*)') AS ok,
           regexp_extract(message, '^([^0-9|.]*)([0-9.]+)\s*([^\n\r]*)$', 2) AS num,
           regexp_extract(message, '^([^0-9|.]*)([0-9.]+)\s*([^\n\r]*)$', 3) AS rest
    FROM service_log
), delays AS (
    SELECT log_id, host,
           CASE WHEN ok AND regexp_full_match(num, '[0-9]+\.?[0-9]*|\.[0-9]+')
                THEN CASE WHEN lower(rest) = 'ms' THEN CAST(num AS DOUBLE) ELSE 0.0 END
           END AS delay_ms
    FROM matched
)
"""

DELAY_EXTRACT_SQL = DELAYS_CTE + "SELECT log_id, delay_ms FROM delays"

DELAY_MEAN_BY_HOST_SQL = DELAYS_CTE + """
SELECT host, CAST(count(delay_ms) AS BIGINT) AS n, sum(delay_ms) AS total,
       sum(delay_ms) / nullif(count(delay_ms), 0) AS mean
FROM delays GROUP BY host
"""

WORD_COUNT_SQL = r"""
WITH tokens AS (
    SELECT CASE WHEN message = '' THEN ['']
                WHEN regexp_replace(message, ' +$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(message, ' +$', ''), ' ') END AS words
    FROM service_log
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(words) AS word FROM tokens)
GROUP BY word
"""
