"""Test that approximate queries stay within their error bounds relative to exact results."""

from collections import Counter, defaultdict

import pytest

from forecourt.estimates import queries, summaries
from forecourt.plans.spec_sql import COMPLETE_SALES
from tests.support import to_multiset, read_export, run_sql, make_source_df

pytestmark = pytest.mark.usefixtures("plans_that_scale")


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in read_export(data_dir, "after_sales_raw"):
        if day := row["service_date"]:
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                rows_by_period[period].append(row)
    estimates_df = queries.approx_serviced_vehicles(spark, data_dir)
    assert to_multiset(estimates_df, "periode", "ticket_rows") == to_multiset(
        (key, len(v)) for key, v in rows_by_period.items()
    )
    for estimate in estimates_df.collect():
        for metric, column in (("vehicles", "vin"), ("customers", "customer_id")):
            exact_count = len(
                {row[column] for row in rows_by_period[estimate.periode]} - {None}
            )
            assert estimate[metric] == pytest.approx(exact_count, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    prices_by_group = defaultdict(list)
    for row in run_sql(data_dir, f"{COMPLETE_SALES} ORDER BY price").to_pylist():
        prices_by_group[row["invoice_date"].year, row["model"]].append(row["price"])
    estimates_df = queries.approx_price_quantiles(spark, data_dir)
    assert to_multiset(estimates_df, "sale_year", "model", "units") == to_multiset(
        (*key, len(v)) for key, v in prices_by_group.items()
    )
    for row in estimates_df.collect():
        ranked = list(enumerate(prices_by_group[row.sale_year, row.model], start=1))
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            tolerance = 0.01 * row.units + 1
            assert estimate in [
                price
                for rank, price in ranked
                if abs(rank - quantile * row.units) <= tolerance
            ]


def test_detects_all_hot_keys(spark, data_dir):
    tickets = read_export(data_dir, "after_sales_raw")
    hot_keys = to_multiset(queries.approx_hot_keys(spark, data_dir))
    for column in ("customer_id", "vin"):
        exact_counts = Counter(
            str(row[column]) for row in tickets if row[column] is not None
        )
        estimates = {value: count for name, value, count in hot_keys if name == column}
        error_bound = exact_counts.total() / 1000
        assert {
            value for value, count in exact_counts.items() if count >= 2 * error_bound
        } <= set(estimates)
        for value, count in estimates.items():
            assert exact_counts[value] >= error_bound
            assert abs(count - exact_counts[value]) <= error_bound


def test_orphan_screen_never_flags_sold_vehicles(spark, data_dir):
    sold_vins = {row["vin"] for row in read_export(data_dir, "sales_raw")} | {None}
    ticket_counts = Counter(
        row["vin"] for row in read_export(data_dir, "after_sales_raw")
    )
    orphans = to_multiset(
        (vin, count) for vin, count in ticket_counts.items() if vin not in sold_vins
    )
    reported = to_multiset(queries.approx_orphan_screen(spark, data_dir))
    assert reported <= orphans
    assert len(reported) >= 0.98 * len(orphans)


def test_all_vehicles_are_orphans_without_sales(spark, warehouse_with):
    warehouse = warehouse_with(sales_raw=[{"vin": None}])
    summaries.refresh_sold_vin_filter(warehouse)
    tickets_df = make_source_df(spark, "after_sales_raw", [{"vin": ""}, {"vin": None}])
    assert to_multiset(
        summaries.screen_for_orphans(warehouse, tickets_df)
    ) == to_multiset([("", 1)])
