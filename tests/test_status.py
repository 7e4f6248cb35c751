import pytest

from placeflow.plans import status as st
from tests.oracle import assert_same

CASES = [
    ("status_parse", st.status_parse, st.STATUS_PARSE_SQL),
    ("status_rejects", st.status_rejects, st.STATUS_REJECTS_SQL),
    ("late_status_events", st.late_status_events, st.LATE_STATUS_EVENTS_SQL),
    ("first_rows", st.first_rows, st.FIRST_ROWS_SQL),
    ("country_stats", st.country_stats, st.COUNTRY_STATS_SQL),
    ("state_stats", st.state_stats, st.STATE_STATS_SQL),
    ("city_stats", st.city_stats, st.CITY_STATS_SQL),
    ("stats_date_hour", st.stats_date_hour, st.STATS_DATE_HOUR_SQL),
    ("recent_hours_filter", st.recent_hours_filter, st.RECENT_HOURS_FILTER_SQL),
    ("country_recent", st.country_recent, st.COUNTRY_RECENT_SQL),
    ("state_recent", st.state_recent, st.STATE_RECENT_SQL),
    ("city_recent", st.city_recent, st.CITY_RECENT_SQL),
    ("country_hourly", st.country_hourly, st.COUNTRY_HOURLY_SQL),
    ("state_hourly", st.state_hourly, st.STATE_HOURLY_SQL),
    ("city_hourly", st.city_hourly, st.CITY_HOURLY_SQL),
    ("country_weekly", st.country_weekly, st.COUNTRY_WEEKLY_SQL),
    ("state_weekly", st.state_weekly, st.STATE_WEEKLY_SQL),
    ("city_weekly", st.city_weekly, st.CITY_WEEKLY_SQL),
    ("country_monthly", st.country_monthly, st.COUNTRY_MONTHLY_SQL),
    ("state_monthly", st.state_monthly, st.STATE_MONTHLY_SQL),
    ("city_monthly", st.city_monthly, st.CITY_MONTHLY_SQL),
    ("state_weekly_by_year", st.state_weekly_by_year, st.STATE_WEEKLY_BY_YEAR_SQL),
    ("city_failure_share", st.city_failure_share, st.CITY_FAILURE_SHARE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_status_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_parse_and_rejects_cover_all_messages(spark, sf001):
    lines = st.status_lines(spark, sf001)
    distinct = lines.select("msg_offset").distinct().count()
    assert st.status_parse(spark, sf001).count() + st.status_rejects(spark, sf001).count() == distinct


def test_weekly_and_monthly_totals_equal_event_count(spark, sf001):
    n = st.status_parse(spark, sf001).count()
    for job in (st.country_weekly, st.state_monthly, st.city_weekly):
        assert job(spark, sf001).groupBy().sum("count").first()[0] == n


def test_month_by_year_keeps_years_apart(spark, sf001):
    from pyspark.sql import functions as F

    from placeflow.operators import reports
    events = st.status_parse(spark, sf001)
    by_year = reports.period_totals(events, "state", "month_by_year")
    merged = st.state_monthly(spark, sf001)
    folded = by_year.groupBy("month", "state").agg(F.sum("count").alias("count"))
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)
    assert by_year.select("year").distinct().count() == 2
