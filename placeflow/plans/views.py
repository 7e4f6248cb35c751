"""Ad-hoc SQL over the parsed status events and the known sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators.sqlviews import query_views as run_sql
from placeflow.plans import addresses, status
from placeflow.plans.addresses import bisection_geohash_sql
from placeflow.plans.status import STATUS_EVENTS_CTE

# A report written the way analysts query the views: recent events per state
# and known sites per 3-character geohash cell.
RECENT_AND_CELLS_SQL = """
WITH recent AS (
    SELECT state AS name, count(*) AS n FROM status_events
    WHERE valid_hours(ts, :hours, :as_of) GROUP BY state
), cells AS (
    SELECT geohash(lat, lon, 3) AS name, count(*) AS n FROM sites
    WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY geohash(lat, lon, 3)
)
SELECT 'recent_state' AS report, name, n FROM recent
UNION ALL
SELECT 'site_cell' AS report, name, n FROM cells
"""


def query_views(spark: SparkSession, data_dir: str, sql: str = RECENT_AND_CELLS_SQL,
                params: dict | None = None) -> DataFrame:
    """Run parameterised SQL over the parsed status events and the sites.

    ``valid_hours`` and ``geohash`` are callable from the statement.
    """
    views = {"status_events": status.status_events(spark, data_dir),
             "sites": addresses.locations(spark, data_dir)}
    args = params or {"hours": status.RECENT_HOURS,
                      "as_of": dt.datetime.combine(status.AS_OF.date(), status.AS_OF.time())}
    return run_sql(spark, sql, views, args)


QUERY_VIEWS_SQL = STATUS_EVENTS_CTE + """
, site_src AS (SELECT location_key, lat, lon FROM locations)
""" + bisection_geohash_sql("site_hash", "site_src", "location_key", "lat", "lon") + """
SELECT 'recent_state' AS report, state AS name, count(*) AS n FROM status_events
WHERE ts >= TIMESTAMP '2026-03-31 08:00:00' AND ts < TIMESTAMP '2026-03-31 19:00:00' GROUP BY state
UNION ALL
SELECT 'site_cell' AS report, substr(geohash11, 1, 3) AS name, count(*) AS n FROM site_hash
GROUP BY substr(geohash11, 1, 3)
"""
