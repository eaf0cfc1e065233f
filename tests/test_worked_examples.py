"""Tests using small examples whose expected results can be verified by hand."""

from datetime import date, datetime

import pytest

from listenlake.plans.audience.subscriptions import signup_cohort_retention
from listenlake.plans.monitoring.traffic import (
    build_request_report,
    sales_ledger,
    aggregate_trailing_ledger_sales,
    aggregate_trailing_sales,
)
from listenlake.plans.warehouse.mart import mart_daily_listens
from listenlake.plans.warehouse.reports import (
    device_platform_mix,
    genre_audience,
    segment_activity,
    top_tracks,
)
from listenlake.plans.warehouse.star_reports import publish_star_reports
from tests.sales_series import generate_sales_series
from tests.support import (
    assert_rows_match,
    create_df,
    count_scanned_rows,
    stopped_at,
    to_sorted_tuples,
    write_parquet_tables,
)

# Ten days from 1 May 2024. Each entry pairs the listens (user/track, suffixed x if incomplete) with the expected mart metrics.
DAYS = [
    ("1/1 1/3 2/5 3/9x", (4, 3, 75.0)),
    ("1/2 4/7 5/3", (3, 3, 100.0)),
    ("2/5 2/6x 3/9 3/10", (4, 2, 75.0)),
    ("1/1 1/3 1/5 4/4", (4, 2, 100.0)),
    ("5/8 5/7x 2/1", (3, 2, 66.7)),
    ("3/3 4/5", (2, 2, 100.0)),
    ("1/9 2/3 5/3", (3, 3, 100.0)),
    ("3/5 1/1", (2, 2, 100.0)),
    ("4/7 2/5", (2, 2, 100.0)),
    ("5/9 3/9x 1/3", (3, 3, 66.7)),
]
TRACKS_BY_GENRE = {
    "Rock": [1, 2, 7, 8],
    "Electronic": [3, 4],
    "Hip-Hop": [5, 6],
    "Pop": [9, 10],
    "Jazz": [],
}
COUNTRIES = ["RU", "RU", "US", "DE", "UK"]


@pytest.fixture(scope="module")
def ten_days(spark, tmp_path_factory):
    listens = []
    for day, (encoded_listens, _) in enumerate(DAYS, 1):
        for token in encoded_listens.split():
            user_id, track_id = map(int, token.rstrip("x").split("/"))
            extra_fields = dict(
                listened_at=datetime(2024, 5, day, 12),
                completed=not token.endswith("x"),
            )
            listens.append(
                dict(
                    id=len(listens), user_id=user_id, track_id=track_id, **extra_fields
                )
            )
    genres = list(enumerate(TRACKS_BY_GENRE))
    return write_parquet_tables(
        tmp_path_factory.mktemp("ten_days"),
        subscriptions=[dict(id=1, name="Premium")],
        users=[
            dict(id=i, username="u", country=country, subscription_id=i)
            for i, country in enumerate(COUNTRIES, 1)
        ],
        genres=[dict(id=genre_id, name=name) for genre_id, name in genres],
        tracks=[
            dict(id=i, title=f"Track {i}", genre_id=genre_id)
            for genre_id, name in genres
            for i in TRACKS_BY_GENRE[name]
        ],
        listening_history=listens,
    )


def test_daily_mart_matches_expected_metrics(spark, ten_days):
    mart_df = mart_daily_listens(spark, ten_days).drop("day_name", "is_weekend")
    assert_rows_match(
        mart_df,
        [(date(2024, 5, day), *metrics) for day, (_, metrics) in enumerate(DAYS, 1)],
    )


def test_reports_match_expected_metrics(spark, ten_days):
    assert [row.listens for row in top_tracks(spark, ten_days, k=5).collect()] == [
        7,
        6,
        5,
        4,
        3,
    ]
    expected_audiences = [
        ("Rock", 9, 4),
        ("Electronic", 8, 5),
        ("Hip-Hop", 7, 4),
        ("Pop", 6, 3),
    ]
    assert_rows_match(genre_audience(spark, ten_days), expected_audiences)
    expected_segments = [
        ("RU", 9, 100.0),
        ("RU", 6, 83.3),
        ("US", 6, 66.7),
        ("UK", 5, 80.0),
        ("DE", 4, 100.0),
    ]
    assert_rows_match(
        segment_activity(spark, ten_days).select(
            "country", "total_listens", "completion_pct"
        ),
        expected_segments,
    )


def test_reports_from_stored_star_schema_match_direct_reports_after_failure(
    spark, ten_days, lake
):
    with stopped_at("reports/genres"):
        publish_star_reports(spark, ten_days, lake.root)
    direct_jobs = dict(
        top_tracks=top_tracks,
        genres=genre_audience,
        segments=segment_activity,
        devices=device_platform_mix,
    )
    assert not any(lake.table(f"reports/{name}").exists for name in direct_jobs)

    publish_star_reports(spark, "no such folder", lake.root, use_stored_star=True)

    expected_daily = [
        (date(2024, 5, day), *metrics) for day, (_, metrics) in enumerate(DAYS, 1)
    ]
    assert_rows_match(lake.read("reports/daily"), expected_daily)
    for name, job in direct_jobs.items():
        assert to_sorted_tuples(lake.read(f"reports/{name}")) == to_sorted_tuples(
            job(spark, ten_days)
        )
        assert lake.table(f"reports/{name}").notes == lake.table("reports/daily").notes


def test_cohort_retention(spark, tmp_path):
    signup_dates = [
        date(2025, 11, 30),
        date(2025, 11, 1),
        date(2025, 11, 9),
        date(2026, 2, 1),
        None,
    ]
    listens = [
        (0, 2025, 11),
        (0, 2025, 11),
        (1, 2025, 11),
        (0, 2026, 1),
        (2, 2025, 10),
        (2, 2026, 2),
        (3, 2026, 1),
    ]
    source_dir = write_parquet_tables(
        tmp_path,
        users=[
            dict(id=user_id, date_joined=signup_date)
            for user_id, signup_date in enumerate(signup_dates)
        ],
        listening_history=[
            dict(id=i, user_id=listen[0], listened_at=datetime(*listen[1:], 2))
            for i, listen in enumerate(listens)
        ],
    )
    expected_metrics = [(0, 3, 2, 3, 66.7), (1, 3, 0, 0, 0.0), (2, 3, 1, 1, 33.3)]
    assert_rows_match(
        signup_cohort_retention(spark, source_dir),
        [(date(2025, 11, 1), *metrics) for metrics in expected_metrics],
    )


def test_trailing_sales_aggregates_last_month_of_million_row_series(spark):
    sales_df = generate_sales_series(spark, 1_000_000)
    totals = aggregate_trailing_sales(sales_df).first()
    assert (totals.period_start, totals.sale_count) == (
        datetime(2025, 10, 25, 10, 39),
        44_641,
    )
    last_month_sales = (
        sales_df.filter("sale_date >= '2025-10-25 10:39:00'")
        .select("quantity", "price")
        .collect()
    )
    assert totals.quantity_sum == sum(sale.quantity for sale in last_month_sales)
    assert totals.revenue == round(
        sum(sale.quantity * sale.price for sale in last_month_sales), 2
    )


def test_trailing_sales_ignores_non_finite_values_and_rows_with_null_dates(spark):
    schema = "sale_date timestamp_ntz, quantity double, price double"
    sale_date = datetime(2024, 3, 31)
    sales_df = create_df(
        spark,
        schema,
        [
            (sale_date, 2.0, None),
            (sale_date, float("nan"), 1.0),
            (sale_date, 1.0, 3.0),
            (None, 9.0, 9.0),
        ],
    )
    assert_rows_match(
        aggregate_trailing_sales(sales_df), [(datetime(2024, 2, 29), 3, 3.0, 3.0)]
    )
    assert_rows_match(
        aggregate_trailing_sales(sales_df.filter("sale_date IS NULL")),
        [(None, 0, None, None)],
    )


def test_trailing_ledger_sales_scans_only_recent_months(spark, lake):
    schema = "sale_date timestamp_ntz, quantity double, price double"
    ledger = sales_ledger(lake).replace(create_df(spark, schema, [(None, 9.0, 9.0)]))
    assert_rows_match(aggregate_trailing_ledger_sales(ledger), [(None, 0, None, None)])

    full_year_sales = [
        (datetime(2024, month, day), 1.0, 2.0)
        for month in range(1, 13)
        for day in (1, 20)
    ]
    ledger.append(create_df(spark, schema, full_year_sales)).append(
        create_df(spark, schema, [(datetime(2025, 1, 20), 3.0, 1.0)])
    )
    assert_rows_match(
        aggregate_trailing_ledger_sales(ledger), [(datetime(2024, 12, 20), 2, 4.0, 5.0)]
    )
    assert count_scanned_rows(aggregate_trailing_ledger_sales(ledger)) <= 3
    assert_rows_match(
        aggregate_trailing_ledger_sales(ledger, 3),
        aggregate_trailing_sales(ledger.read(), 3),
    )


def test_request_report_breaks_ties_by_item_with_nulls_last(spark):
    nine_am = datetime(2024, 5, 1, 9)
    ten_am = datetime(2024, 5, 1, 10)
    requests_df = create_df(
        spark,
        "logged_at timestamp_ntz, client string, url string, status int, size double",
        [
            (nine_am, "9", "/a", 500, 1.0),
            (ten_am, "10", "/a", 503, None),
            (ten_am, None, None, 302, 5.0),
            (ten_am, "8", None, 200, 5.0),
        ],
    )
    expected = [
        ("top_client", "10", 1, None),
        ("top_client", "8", 1, None),
        ("status_share", "2xx", 1, 25.0),
        ("status_share", "4xx", 0, 0.0),
        ("status_share", "5xx", 2, 50.0),
        ("top_url", "/a", 2, 1.0),
        ("peak_error_hour", "09", 1, None),
    ]
    assert_rows_match(build_request_report(requests_df, clients=2), expected)
