import datetime as dt

from placeflow.operators.sqlviews import query_views, register_functions
from placeflow.plans import status as st
from placeflow.plans import views


def test_sql_functions(spark):
    register_functions(spark)
    row = spark.sql(
        "SELECT geohash(57.64911D, 10.40744D, 11) AS g, geohash(-90D, -180D, 5) AS z, "
        "geohash(NULL, 1D, 5) AS n, "
        "valid_hours(TIMESTAMP'2026-03-31 08:00:00', 10, TIMESTAMP'2026-03-31 18:30:00') AS a, "
        "valid_hours(TIMESTAMP'2026-03-31 07:59:59', 10, TIMESTAMP'2026-03-31 18:30:00') AS b, "
        "valid_hours(TIMESTAMP'2026-03-30 18:00:00', 10, TIMESTAMP'2026-03-31 18:30:00') AS c").first()
    assert (row.g, row.z, row.n, row.a, row.b, row.c) == ("u4pruydqqvj", "00000", None, True, False, False)


def test_parameterised_sql_matches_report(spark, sf001):
    out = views.query_views(spark, sf001)
    recent = {r.name: r.n for r in out.where("report = 'recent_state'").collect()}
    want = {r.state: r["count"] for r in st.state_recent(spark, sf001).collect()}
    assert recent == want
    sites = out.where("report = 'site_cell'").groupBy().sum("n").first()[0]
    assert sites == views.addresses.locations(spark, sf001).where("lat IS NOT NULL AND lon IS NOT NULL").count()


def test_caller_views_and_params(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "k int, v string")
    out = query_views(spark, "SELECT v, count(*) AS n FROM t WHERE k >= :lo GROUP BY v", {"t": df},
                      {"lo": 2})
    assert sorted(map(tuple, out.collect())) == [("a", 1), ("b", 1)]
    assert dt.date(2026, 3, 31) == st.AS_OF.date()


def test_query_views_matches_sql(spark, sf001):
    from tests.oracle import assert_same
    assert_same(views.query_views(spark, sf001), sf001, views.QUERY_VIEWS_SQL)
