"""Address jobs: parsing dropped address files, geocoding them against the
gazetteer, geohash indexing of known sites, nearest-site search and the
demographic and financial enrichment of each address.

Tables: ``address_lines`` (file_name, line_no, line), ``gazetteer``,
``locations``, ``demographics`` and ``area_assets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeflow.functions.geo import add_geohash
from placeflow.operators import enrich, records, tables
from placeflow.session import case_sensitive, settled
from placeflow.plans.orders import ENRICH_VIA_SERVICE_SQL, enrich_via_service
from placeflow.sources.tables import read_catalog_table, read_table

# Country code of the address files; the gazetteer covers several countries.
ADDRESS_COUNTRY = "QAX"

ENRICHED_COLUMNS = [
    "file_name", "line_no", "ID", "Latitude", "Longitude", "GeoScore", "geohash", "id",
    "Lat", "Lon", "Distance", "area_key", "population", "households", "median_income",
    "median_age",
]


def address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw address lines (file_name, line_no, line) of dropped files."""
    return read_table(spark, data_dir, "address_lines")


def address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted address lines as typed records: ID and six text fields, each line once."""
    return records.parse_addresses(address_lines(spark, data_dir))


def address_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address lines that are not accepted, with 'too_few_fields' or 'bad_id'."""
    return records.address_rejects(address_lines(spark, data_dir))


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference coordinates for addresses."""
    return read_table(spark, data_dir, "gazetteer")


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known sites: key and coordinates."""
    return read_table(spark, data_dir, "locations", ["location_key", "lat", "lon"])


def geocode_address_table(addresses: DataFrame, gazetteer_df: DataFrame) -> DataFrame:
    """Geocode parsed addresses against a gazetteer for the address country."""
    return enrich.geocode(addresses, gazetteer_df, ADDRESS_COUNTRY)


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted address with Latitude, Longitude and GeoScore."""
    return geocode_address_table(address_parse(spark, data_dir), gazetteer(spark, data_dir))


def geocoded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded addresses with coordinates and their 11-character geohash."""
    located = geocode_addresses(spark, data_dir).where(F.col("Latitude").isNotNull())
    return add_geohash(located, "Latitude", "Longitude", "geohash", 11)


def location_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located site with its 11- and 5-character geohash."""
    return enrich.site_geohashes(locations(spark, data_dir)).select(
        "location_key", "geohash11", "geohash5")


def geohash_cell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geocoded address paired with every site in its 5-character cell."""
    sites = enrich.site_geohashes(locations(spark, data_dir))
    points = geocoded_points(spark, data_dir).select("file_name", "line_no", "geohash",
                                                     "Latitude", "Longitude")
    return enrich.cell_candidates(points, sites).select("file_name", "line_no", "location_key")


def nearest_in_cell_for(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Nearest site in the cell per distinct (geohash, Latitude, Longitude)."""
    return enrich.nearest_in_cell(points.select("geohash", "Latitude", "Longitude"), sites)


def nearest_location_in_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest site inside each geocoded point's 5-character geohash cell, with the distance in metres."""
    sites = enrich.site_geohashes(locations(spark, data_dir))
    return nearest_in_cell_for(geocoded_points(spark, data_dir), sites)


def true_nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest site anywhere for every geocoded address."""
    located = settled(geocode_addresses(spark, data_dir).where(F.col("Latitude").isNotNull())
                      .select("file_name", "line_no", "Latitude", "Longitude"))
    nearest = enrich.nearest_site(located, locations(spark, data_dir))
    return (located.join(nearest, ["Latitude", "Longitude"])
            .select("file_name", "line_no", "id", "Distance"))


def site_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that each known site serves as their nearest, and how far away they lie."""
    served = (true_nearest_location(spark, data_dir).groupBy(F.col("id").alias("location_key"))
              .agg(F.count("*").alias("addresses"), F.avg("Distance").alias("mean_distance"),
                   F.max("Distance").alias("max_distance")))
    sites = read_table(spark, data_dir, "locations", ["location_key", "site_name", "kind"])
    return sites.join(served, "location_key", "left").fillna(0, ["addresses"])


def order_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders located by the geocoding service, with their nearest site's demographics.

    Sites and demographics are read by name from the catalog, where they are registered
    as views.  Orders without a usable answer or a site in their cell drop out.
    """
    for name in ("locations", "demographics"):
        read_table(spark, data_dir, name).createOrReplaceTempView(f"site_{name}")
    sites = read_catalog_table(spark, "site_locations", required=["location_key", "lat", "lon"])
    located = enrich.flatten_geocode(enrich_via_service(spark, data_dir), "response", ["msg_offset"])
    located = located.where(F.col("Latitude").between(-90, 90) & F.col("Longitude").between(-180, 180))
    hashed = settled(add_geohash(located, "Latitude", "Longitude", "geohash", 11))
    # The search answers in JSON, as a nearest-site service does.
    answers = nearest_in_cell_for(hashed, enrich.site_geohashes(sites)).select(
        "Latitude", "Longitude", "geohash", F.to_json(F.struct(
            F.col("Lat").alias("latitude"), F.col("Lon").alias("Longitude"), "id", "Distance"))
        .alias("answer"))
    nearest = enrich.flatten_nearest(answers, "answer").withColumnRenamed("id", "site_key")
    profile = enrich.attach_demographics(
        hashed.join(nearest, ["geohash", "Latitude", "Longitude"]),
        read_catalog_table(spark, "site_demographics"), "site_key")
    return profile.select("msg_offset", "Latitude", "Longitude", "GeoScore", "site_key", "Distance",
                          "area_key", "population", "households", "median_income", "median_age")


def enrich_addresses(addresses: DataFrame, gazetteer_df: DataFrame | dict, sites: DataFrame,
                     demographics: DataFrame) -> DataFrame:
    """Accepted addresses with coordinates, nearest site in cell and demographics.

    ``gazetteer_df`` may be the raw gazetteer or its prepared lookups, and
    ``sites`` may already carry geohashes.
    Addresses without coordinates or without a candidate site drop out; a site
    with two demographic rows gives two rows.  Used per micro-batch by the
    address stream and over a whole table in batch.  The address ``ID`` and
    the site ``id`` differ only in case, so the site key travels as
    ``site_id`` and takes its name in the last, positional rename.
    """
    if isinstance(gazetteer_df, dict):
        geocoded = enrich.geocode_with(addresses, gazetteer_df)
    else:
        geocoded = geocode_address_table(addresses, gazetteer_df)
    geocoded = geocoded.where(F.col("Latitude").isNotNull())
    hashed = settled(add_geohash(geocoded, "Latitude", "Longitude", "geohash", 11))
    site_cells = sites if "geohash11" in sites.columns else enrich.site_geohashes(sites)
    nearest = (nearest_in_cell_for(hashed, site_cells)
               .withColumnRenamed("id", "site_id"))
    with_site = hashed.join(nearest, ["geohash", "Latitude", "Longitude"])
    internal = [("site_id" if c == "id" else c) for c in ENRICHED_COLUMNS]
    return enrich.attach_demographics(with_site, demographics, "site_id").select(*internal)


def with_public_names(enriched: DataFrame) -> DataFrame:
    """Rename ``site_id`` to ``id`` by position, the last step before output."""
    return enriched.toDF(*[("id" if c == "site_id" else c) for c in enriched.columns])


def enriched_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the address enrichment, with ``site_id`` for the site key."""
    return enrich_addresses(address_parse(spark, data_dir), gazetteer(spark, data_dir),
                            locations(spark, data_dir),
                            read_table(spark, data_dir, "demographics"))


def address_area_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched addresses with the financial assets of their site's area."""
    spark = case_sensitive(spark)
    assets = read_table(spark, data_dir, "area_assets")
    joined = (enrich.attach_area_assets(enriched_addresses(spark, data_dir), assets)
              .select("file_name", "line_no", "ID", "site_id", "area_key", "area_name",
                      "total_assets", "deposits", "loans"))
    return with_public_names(joined)


def lookup_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the lookup tables the enrichment loads."""
    return tables.row_counts({name: read_table(spark, data_dir, name)
                              for name in ("gazetteer", "locations", "demographics")})


# ----------------------------------------------------------------------------
# The same results in DuckDB SQL.

ADDRESS_LINES_CTE = r"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, line FROM address_lines
), split_lines AS (
    SELECT *, string_split(line, ',') AS f, trim(string_split(line, ',')[1], ' ') AS id_text
    FROM lines
), classified AS (
    SELECT *, CASE WHEN len(f) < 7 THEN 'too_few_fields'
                   WHEN NOT regexp_full_match(id_text, '[+-]?[0-9]+')
                        OR TRY_CAST(id_text AS INTEGER) IS NULL THEN 'bad_id' END AS reason
    FROM split_lines
), addresses AS (
    SELECT file_name, line_no, CAST(id_text AS INTEGER) AS ID, f[2] AS addressline1,
           f[3] AS addressline2, f[4] AS city, f[5] AS state, f[6] AS zip, f[7] AS county
    FROM classified WHERE reason IS NULL
)
"""

ADDRESS_PARSE_SQL = ADDRESS_LINES_CTE + "SELECT * FROM addresses"

ADDRESS_REJECTS_SQL = ADDRESS_LINES_CTE + """
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""


def _norm_sql(c: str) -> str:
    return f"upper(trim(regexp_replace(coalesce({c}, ''), '\\s+', ' ', 'g')))"


GEOCODE_CTE = ADDRESS_LINES_CTE + f"""
, gaz AS (
    SELECT gaz_id, lat, lon, {_norm_sql('addressline1')} AS a1, {_norm_sql('addressline2')} AS a2,
           {_norm_sql('city')} AS ci, {_norm_sql('state')} AS st, {_norm_sql('zip')} AS zp
    FROM gazetteer WHERE {_norm_sql('country')} = 'QAX'
), full_match AS (
    SELECT a1, a2, ci, st, zp, arg_min(lat, gaz_id) AS lat, arg_min(lon, gaz_id) AS lon
    FROM gaz GROUP BY ALL
), zip_match AS (SELECT zp, avg(lat) AS lat, avg(lon) AS lon FROM gaz GROUP BY zp
), city_match AS (SELECT ci, st, avg(lat) AS lat, avg(lon) AS lon FROM gaz GROUP BY ci, st
), addr AS (
    SELECT *, {_norm_sql('addressline1')} AS a1, {_norm_sql('addressline2')} AS a2,
           {_norm_sql('city')} AS ci, {_norm_sql('state')} AS st, {_norm_sql('zip')} AS zp
    FROM addresses
), geocoded AS (
    SELECT addr.file_name, addr.line_no, addr.ID, addr.city, addr.state,
           coalesce(f.lat, z.lat, c.lat) AS Latitude, coalesce(f.lon, z.lon, c.lon) AS Longitude,
           CAST(CASE WHEN f.lat IS NOT NULL THEN 100 WHEN z.lat IS NOT NULL THEN 60
                     WHEN c.lat IS NOT NULL THEN 30 ELSE 0 END AS INTEGER) AS GeoScore
    FROM addr
    LEFT JOIN full_match f ON addr.a1 = f.a1 AND addr.a2 = f.a2 AND addr.ci = f.ci
                          AND addr.st = f.st AND addr.zp = f.zp
    LEFT JOIN zip_match z ON addr.zp = z.zp
    LEFT JOIN city_match c ON addr.ci = c.ci AND addr.st = c.st
)
"""

GEOCODE_ADDRESSES_SQL = GEOCODE_CTE + "SELECT * FROM geocoded"

# Brute force over every (address, site) pair: fine for checking small tables.
TRUE_NEAREST_LOCATION_SQL = GEOCODE_CTE + """
, pairs AS (
    SELECT g.file_name, g.line_no, l.location_key,
           2 * 6371008.8 * asin(least(1.0, sqrt(
               pow(sin(radians(l.lat - g.Latitude) / 2), 2)
               + cos(radians(g.Latitude)) * cos(radians(l.lat))
                 * pow(sin(radians(l.lon - g.Longitude) / 2), 2)))) AS d
    FROM geocoded g, locations l
    WHERE g.Latitude IS NOT NULL AND l.lat IS NOT NULL AND l.lon IS NOT NULL
)
SELECT file_name, line_no, arg_min(location_key, (d, location_key)) AS id, min(d) AS Distance
FROM pairs GROUP BY file_name, line_no
"""

SITE_CATCHMENTS_SQL = "WITH nearest AS (" + TRUE_NEAREST_LOCATION_SQL + """)
SELECT location_key, any_value(site_name) AS site_name, any_value(kind) AS kind,
       count(id) AS addresses, avg(Distance) AS mean_distance, max(Distance) AS max_distance
FROM locations LEFT JOIN nearest ON id = location_key GROUP BY location_key
"""

LOOKUP_ROW_COUNTS_SQL = """
SELECT 'gazetteer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM gazetteer
UNION ALL SELECT 'locations', CAST(count(*) AS BIGINT) FROM locations
UNION ALL SELECT 'demographics', CAST(count(*) AS BIGINT) FROM demographics
"""


def bisection_geohash_sql(name: str, source: str, key_cols: str, lat: str, lon: str) -> str:
    """A CTE ``name`` of (key columns, geohash11) built by literal bisection.

    Every step halves one range (longitude first) and records a 1 when the
    value is at or above the midpoint: the textbook construction, independent
    of the arithmetic the jobs use.
    """
    chars = " || ".join(
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> {55 - 5 * (i + 1)}) & 31) AS INTEGER) + 1, 1)"
        for i in range(11))
    return f"""
, {name}_steps AS (
    WITH RECURSIVE bis AS (
        SELECT {key_cols}, {lat} AS y, {lon} AS x, 0 AS step,
               -180.0::DOUBLE AS x0, 180.0::DOUBLE AS x1, -90.0::DOUBLE AS y0, 90.0::DOUBLE AS y1,
               0::BIGINT AS code
        FROM {source} WHERE {lat} IS NOT NULL AND {lon} IS NOT NULL
        UNION ALL
        SELECT {key_cols}, y, x, step + 1,
               CASE WHEN step % 2 = 0 AND x >= (x0 + x1) / 2 THEN (x0 + x1) / 2 ELSE x0 END,
               CASE WHEN step % 2 = 0 AND x < (x0 + x1) / 2 THEN (x0 + x1) / 2 ELSE x1 END,
               CASE WHEN step % 2 = 1 AND y >= (y0 + y1) / 2 THEN (y0 + y1) / 2 ELSE y0 END,
               CASE WHEN step % 2 = 1 AND y < (y0 + y1) / 2 THEN (y0 + y1) / 2 ELSE y1 END,
               code * 2 + CASE WHEN step % 2 = 0 THEN CAST(x >= (x0 + x1) / 2 AS INTEGER)
                               ELSE CAST(y >= (y0 + y1) / 2 AS INTEGER) END
        FROM bis WHERE step < 55
    )
    SELECT * FROM bis WHERE step = 55
), {name} AS (
    SELECT {key_cols}, y AS lat, x AS lon, {chars} AS geohash11 FROM {name}_steps
)
"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


SITE_HASHES_CTE = "WITH site_src AS (SELECT location_key, lat, lon FROM locations)" + \
    bisection_geohash_sql("site_hash", "site_src", "location_key", "lat", "lon")

LOCATION_GEOHASH_SQL = SITE_HASHES_CTE + """
SELECT location_key, geohash11, substr(geohash11, 1, 5) AS geohash5 FROM site_hash
"""

GEOCODED_HASHES_CTE = GEOCODE_CTE + """
, located AS (SELECT * FROM geocoded WHERE Latitude IS NOT NULL)
, site_src AS (SELECT location_key, lat, lon FROM locations)
""" + bisection_geohash_sql("addr_hash", "located", "file_name, line_no", "Latitude", "Longitude") \
    + bisection_geohash_sql("site_hash", "site_src", "location_key", "lat", "lon")

GEOHASH_CELL_CANDIDATES_SQL = GEOCODED_HASHES_CTE + """
SELECT a.file_name, a.line_no, s.location_key
FROM addr_hash a JOIN site_hash s ON substr(a.geohash11, 1, 5) = substr(s.geohash11, 1, 5)
"""

NEAREST_CTE = GEOCODED_HASHES_CTE + f"""
, points AS (SELECT DISTINCT geohash11 AS geohash, lat AS Latitude, lon AS Longitude FROM addr_hash)
, pairs AS (
    SELECT p.*, s.location_key, s.lat AS Lat, s.lon AS Lon,
           {_haversine_sql('p.Latitude', 'p.Longitude', 's.lat', 's.lon')} AS d
    FROM points p JOIN site_hash s ON substr(p.geohash, 1, 5) = substr(s.geohash11, 1, 5)
)
, nearest AS (
    SELECT Latitude, Longitude, geohash,
           arg_min(Lat, (d, location_key)) AS Lat, arg_min(Lon, (d, location_key)) AS Lon,
           arg_min(location_key, (d, location_key)) AS id, min(d) AS Distance
    FROM pairs GROUP BY Latitude, Longitude, geohash
)
"""

NEAREST_LOCATION_IN_CELL_SQL = NEAREST_CTE + "SELECT * FROM nearest"

ENRICHED_CTE = NEAREST_CTE + """
, enriched AS (
    SELECT g.file_name, g.line_no, g.ID, g.Latitude, g.Longitude, g.GeoScore, h.geohash11 AS geohash,
           n.id AS site_id, n.Lat, n.Lon, n.Distance, d.area_key, d.population, d.households,
           d.median_income, d.median_age
    FROM located g
    JOIN addr_hash h ON g.file_name = h.file_name AND g.line_no = h.line_no
    JOIN nearest n ON n.geohash = h.geohash11 AND n.Latitude = g.Latitude AND n.Longitude = g.Longitude
    JOIN demographics d ON d.location_key = n.id
)
"""

ADDRESS_ENRICHMENT_SQL = ENRICHED_CTE + """
SELECT file_name, line_no, ID, Latitude, Longitude, GeoScore, geohash, site_id AS "id", Lat, Lon,
       Distance, area_key, population, households, median_income, median_age
FROM enriched
"""

ADDRESS_AREA_ASSETS_SQL = ENRICHED_CTE + """
SELECT e.file_name, e.line_no, e.ID, e.site_id AS "id", e.area_key, a.area_name, a.total_assets,
       a.deposits, a.loans
FROM enriched e JOIN area_assets a ON e.area_key = a.code
"""

ORDER_SITE_PROFILE_SQL = "WITH answered AS (" + ENRICH_VIA_SERVICE_SQL + """), parsed AS (
    SELECT msg_offset, CASE WHEN json_valid(response) THEN response END AS j FROM answered
), points AS (
    SELECT msg_offset, TRY_CAST(j ->> '$.LAT' AS DOUBLE) AS Latitude,
           TRY_CAST(j ->> '$.LON' AS DOUBLE) AS Longitude,
           TRY_CAST(j ->> '$.GeoScore' AS DOUBLE) AS GeoScore FROM parsed
), located AS (
    SELECT * FROM points WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
), site_src AS (SELECT location_key, lat, lon FROM locations)
""" + bisection_geohash_sql("order_hash", "located", "msg_offset", "Latitude", "Longitude") \
    + bisection_geohash_sql("site_hash", "site_src", "location_key", "lat", "lon") + f"""
, pairs AS (
    SELECT o.msg_offset, s.location_key, {_haversine_sql('o.lat', 'o.lon', 's.lat', 's.lon')} AS d
    FROM order_hash o JOIN site_hash s ON substr(o.geohash11, 1, 5) = substr(s.geohash11, 1, 5)
), nearest AS (
    SELECT msg_offset, arg_min(location_key, (d, location_key)) AS site_key, min(d) AS Distance
    FROM pairs GROUP BY msg_offset
)
SELECT l.*, site_key, Distance, area_key, population, households, median_income, median_age
FROM located l JOIN nearest USING (msg_offset) JOIN demographics ON location_key = site_key
"""
