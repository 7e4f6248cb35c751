"""Market data jobs over ``market_regions`` (consumer spending per region)
and ``segment_labels`` (cluster labels per region and spending group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placeflow.operators import market as mk
from placeflow.session import run_dir
from placeflow.sources.sinks import read_csv_exact, write_csv
from placeflow.sources.tables import read_table


def market_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer spending per region."""
    return read_table(spark, data_dir, "market_regions")


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels per region and spending group."""
    return read_table(spark, data_dir, "segment_labels")


def market_spend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending groups per region, written as one CSV file and read back."""
    groups = mk.spend_groups(market_regions(spark, data_dir))
    path = run_dir(spark, "market-spend-groups")
    write_csv(groups, path, single_file=True)
    return read_csv_exact(spark, path, groups.schema)


def market_spend_groups_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending groups from a CSV export of the regions, read with exact texts and types."""
    regions = market_regions(spark, data_dir)
    path = run_dir(spark, "market-export")
    write_csv(regions, path)
    return mk.spend_groups(read_csv_exact(spark, path, regions.schema))


def market_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's spending over all twenty categories, rounded to cents of a million."""
    return mk.total_spend(market_regions(spark, data_dir))


def missing_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels for regions unlabelled in a group, by the nearest centroid of per-head spend."""
    return mk.nearest_centroid_labels(market_regions(spark, data_dir), segment_labels(spark, data_dir))


def spend_group_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster labels computed from spending: k-means on per-head spend within each group."""
    return mk.kmeans_labels(market_regions(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and spending per head of every cluster, unlabelled regions included."""
    return mk.segment_profile(market_regions(spark, data_dir), segment_labels(spark, data_dir))


def market_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with their ten cluster ids, as the spending extract delivers them."""
    return mk.attach_cluster_labels(market_regions(spark, data_dir), segment_labels(spark, data_dir))


# ----------------------------------------------------------------------------
# The same results in DuckDB SQL.

def _group_sum(cats: list[int], suffix: str = "_MIO") -> str:
    return " + ".join(f"CSP{nn:02d}{suffix}" for nn in cats)


MARKET_SPEND_GROUPS_SQL = (
    "SELECT ADMINCODE, NAME, HH_T AS totalHHH, MALE, FEMALE, "
    + ", ".join(f"{_group_sum(c)} AS {g}" for g, c in mk.SPEND_GROUPS.items())
    + " FROM market_regions")

MARKET_TOTAL_SPEND_SQL = (
    "SELECT ADMINCODE, NAME AS Name, CAST(round("
    + " + ".join(f"CAST(CSP{nn:02d}_MIO AS DECIMAL(38,10))" for nn in range(1, 21))
    + ", 2) AS DOUBLE) AS totalexep FROM market_regions")

MISSING_CLUSTER_LABELS_SQL = """
WITH spends AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT ADMINCODE, '{g}' AS group_name, "
    f"CASE WHEN P_T <> 0 THEN ({_group_sum(c)}) * 1000000.0 / P_T END AS spend FROM market_regions"
    for g, c in mk.SPEND_GROUPS.items()) + """
), known AS (SELECT * FROM spends WHERE spend IS NOT NULL
), centroids AS (
    SELECT l.group_name, l.cluster_id, avg(k.spend) AS centre
    FROM segment_labels l JOIN known k ON l.ADMINCODE = k.ADMINCODE AND l.group_name = k.group_name
    GROUP BY l.group_name, l.cluster_id
), unlabeled AS (
    SELECT * FROM known k WHERE NOT EXISTS (
        SELECT 1 FROM segment_labels l WHERE l.ADMINCODE = k.ADMINCODE AND l.group_name = k.group_name)
)
SELECT u.ADMINCODE, u.group_name,
       CAST(arg_min(c.cluster_id, (abs(u.spend - c.centre), c.cluster_id)) AS INTEGER) AS cluster_id
FROM unlabeled u JOIN centroids c ON u.group_name = c.group_name
GROUP BY u.ADMINCODE, u.group_name
"""

SEGMENT_PROFILE_SQL = "WITH missing AS (" + MISSING_CLUSTER_LABELS_SQL + """
), labels AS (
    SELECT DISTINCT ADMINCODE, group_name, cluster_id FROM segment_labels
    UNION ALL SELECT * FROM missing
), spends AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT ADMINCODE, '{g}' AS group_name, P_T, HH_T, {_group_sum(c)} AS s FROM market_regions"
    for g, c in mk.SPEND_GROUPS.items()) + """
)
SELECT group_name, cluster_id, count(*) AS regions, CAST(sum(P_T) AS BIGINT) AS population,
       CAST(sum(HH_T) AS BIGINT) AS households,
       1000000 * sum(s) FILTER (P_T IS NOT NULL)
           / nullif(sum(P_T) FILTER (s IS NOT NULL), 0) AS spend_per_head
FROM labels JOIN spends USING (ADMINCODE, group_name) GROUP BY ALL
"""

MARKET_EXTRACT_SQL = "SELECT m.*, " + ", ".join(
    f'l{i}.cluster_id AS "{g}clusterId"' for i, g in enumerate(mk.LABEL_ORDER)) + \
    " FROM market_regions m " + " ".join(
    f"JOIN (SELECT ADMINCODE, cluster_id FROM segment_labels WHERE group_name = '{g}') l{i} "
    f"ON l{i}.ADMINCODE = m.ADMINCODE" for i, g in enumerate(mk.LABEL_ORDER))
