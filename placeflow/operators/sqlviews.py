"""Parameterised SQL over named views, with the library's functions callable.

Two SQL functions are registered for the session:

* ``valid_hours(ts, n, as_of)``: true when ts falls on as_of's day in hours
  H - n .. H, H being as_of's hour;
* ``geohash(lat, lon, len)``: the geohash of a point, 1 to 12 characters.

Both are SQL expressions, so Catalyst inlines them and they run in
generated code like any built-in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from placeflow.functions.geo import _WOVEN

MAX_GEOHASH = 12


def _geohash_sql() -> str:
    def cell(value: str, half: int) -> str:
        size = repr(2.0 * half / (1 << 30)) + "D"
        guess = f"floor(({value} + {half}D) / {size})"
        return (f"CAST(least(greatest({guess} - CASE WHEN {value} < {guess} * {size} - {half}D "
                f"THEN 1 ELSE 0 END, 0), {(1 << 30) - 1}) AS BIGINT)")

    def bits(number: str, first: int, count: int) -> str:
        return f"(shiftright({number}, {30 - first - count}) & {(1 << count) - 1})"

    x, y = cell("lon", 180), cell("lat", 90)
    chars = []
    for i in range(MAX_GEOHASH):
        if i % 2 == 0:
            three, two = bits(x, 5 * i // 2, 3), bits(y, 5 * i // 2, 2)
        else:
            three, two = bits(y, (5 * i - 1) // 2, 3), bits(x, (5 * i + 1) // 2, 2)
        chars.append(f"substring('{_WOVEN}', CAST({three} * 4 + {two} + 1 AS INT), 1)")
    return ("CASE WHEN lat IS NULL OR lon IS NULL THEN NULL ELSE substring(concat("
            + ", ".join(chars) + "), 1, len) END")


FUNCTIONS_SQL = [
    """CREATE OR REPLACE TEMPORARY FUNCTION valid_hours(ts TIMESTAMP, n INT, as_of TIMESTAMP)
       RETURNS BOOLEAN
       RETURN to_date(ts) = to_date(as_of) AND hour(ts) BETWEEN hour(as_of) - n AND hour(as_of)""",
    "CREATE OR REPLACE TEMPORARY FUNCTION geohash(lat DOUBLE, lon DOUBLE, len INT) "
    "RETURNS STRING RETURN " + _geohash_sql(),
]


def register_functions(spark: SparkSession) -> None:
    for statement in FUNCTIONS_SQL:
        spark.sql(statement)


def query_views(spark: SparkSession, sql: str, views: Mapping[str, DataFrame],
                params: Mapping[str, object] | None = None) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``sql`` with named parameters."""
    register_functions(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))
