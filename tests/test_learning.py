"""Tests that the models beat their baselines on holdout data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median
from typing import NamedTuple

import numpy as np
import pytest

from forecourt.learning import double_entries, queries, segments
from forecourt.learning.sales_volume import forecast_units
from forecourt.plans.spec_sql import REVENUE_SALES, STRICT_PRICE
from forecourt.schemas import SOURCE_TABLES
from tests import dealer
from tests.simulated import SALES_BY_MONTH, generate_source_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_export,
    run_sql,
    make_source_df,
    write_exports,
)

pytestmark = pytest.mark.usefixtures("plans_that_scale")

LAST_YEAR = 2026


class HistoryFolders(NamedTuple):
    """Directories of the original tables and of copies with the holdout year modified to detect leakage."""

    original: str
    other_verdicts: str
    other_sales_and_visits: str


@pytest.fixture(scope="module", params=["sample", "simulated"])
def history(request, larger_sample_dir, tmp_path_factory):
    if request.param == "sample":
        tables = {name: read_export(larger_sample_dir, name) for name in SOURCE_TABLES}
    else:
        tables = generate_source_tables(LAST_YEAR)

    def write_snapshot():
        return write_exports(tmp_path_factory.mktemp("history"), tables)

    def get_holdout_rows(table, date_column):
        return [
            row
            for row in tables[table]
            if row.get(date_column) and row[date_column].year == LAST_YEAR
        ]

    original_dir = write_snapshot()
    for row in get_holdout_rows("duplicate_reviews", "invoice_date"):
        row["is_double_entry"] = {0: 1, 1: 0}.get(row["is_double_entry"])
    flipped_labels_dir = write_snapshot()
    for row in get_holdout_rows("after_sales_raw", "service_date"):
        row["vin"] = "SOMETHING ELSE"
    for row in get_holdout_rows("sales_raw", "invoice_date"):
        row.update(
            price="123",
            customer_id=row["customer_id"] if row["invoice_date"].day > 15 else 1,
        )
    return HistoryFolders(original_dir, flipped_labels_dir, write_snapshot())


def test_classifier_scores_duplicates_above_genuine_orders(spark, history):
    groups_df = queries.duplicate_sale_classifier(spark, history.original)
    scores_by_label = defaultdict(list)
    for row in groups_df.filter("split = 'test'").collect():
        scores_by_label[row.label].append(row.score)
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in scores_by_label[1]
            for neg in scores_by_label[0]
        )
        >= 0.8
    )

    perturbed_df = queries.duplicate_sale_classifier(spark, history.other_verdicts)
    assert to_multiset(perturbed_df.drop("label")) == to_multiset(
        groups_df.drop("label")
    )


def test_price_imputation_median_error_is_within_eight_percent(spark, history):
    sales_df = queries.price_imputation(spark, history.original)
    holdout_rows = sales_df.filter("split = 'test'").collect()
    assert (
        median(abs(row.predicted_price / row.price - 1) for row in holdout_rows) <= 0.08
    )

    perturbed_df = queries.price_imputation(spark, history.other_sales_and_visits)
    assert to_multiset(perturbed_df.drop("price", "split")) == to_multiset(
        sales_df.drop("price", "split")
    )


def test_service_forecast_beats_prior_year_baseline(spark, history):
    forecast_df = queries.service_count_forecast(spark, history.original)
    counts = np.array(
        forecast_df.select(
            "actual_count", "predicted_count", "previous_count"
        ).collect()
    )
    actual, predicted, baseline = counts.T
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(baseline - actual)

    perturbed_df = queries.service_count_forecast(spark, history.other_sales_and_visits)
    assert to_multiset(perturbed_df.drop("actual_count")) == to_multiset(
        forecast_df.drop("actual_count")
    )


def test_sales_forecast_beats_prior_year_baseline(spark, history):
    forecast_df = queries.sales_forecast(spark, history.original)
    units = np.array(
        forecast_df.select(
            "actual_units", "forecast_units", "last_year_units"
        ).collect()
    )
    actual, predicted, baseline = units.T
    assert abs(predicted - actual).sum() < 0.9 * abs(baseline - actual).sum()

    perturbed_df = queries.sales_forecast(spark, history.other_sales_and_visits)
    assert to_multiset(perturbed_df) != to_multiset(forecast_df)
    assert to_multiset(perturbed_df.drop("actual_units")) == to_multiset(
        forecast_df.drop("actual_units")
    )


@pytest.mark.parametrize(
    ("months", "strays"),
    [
        (51, []),
        (54, [date(2012, 5, 1)]),
        (51, [date(1900, 1, 1), date(2019, 3, 3), date(2022, 1, 9)]),
        (132, []),
    ],
    ids=["partial_first_year", "stray_old_date", "several_strays", "ten_years"],
)
def test_sales_forecast_is_robust_to_history_length_and_outlier_dates(
    spark, months, strays
):
    rng, invoice_dates = np.random.default_rng(months), list(strays)
    for month_offset in range(-months, 0):
        year = LAST_YEAR + 1 + month_offset // 12
        month = month_offset % 12
        invoice_dates += [date(year, month + 1, 15)] * rng.poisson(
            SALES_BY_MONTH[month] * (16 + month_offset / 10)
        )
    rows = [
        dealer.make_sale(None, n, f"M{rng.integers(6)}", str(day), None)
        for n, day in enumerate(invoice_dates)
    ]
    forecast_df = forecast_units(make_source_df(spark, "sales_raw", rows))
    actual, baseline, predicted = np.array(
        forecast_df.drop("model", "periode").collect()
    ).T
    assert abs(predicted - actual).sum() < 0.9 * abs(baseline - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.07)


def test_poor_fit_and_non_convergence_are_logged(
    spark, sample_dir, larger_sample_dir, monkeypatch, caplog
):
    monkeypatch.setattr(segments, "GOOD_FIT", 0.0)
    monkeypatch.setattr(segments, "MAX_STARTS", 1)
    monkeypatch.setattr(double_entries, "MAX_ITERATIONS", 1)
    queries.customer_segments(spark, sample_dir)
    queries.duplicate_sale_classifier(spark, larger_sample_dir)
    assert "variance unexplained" in caplog.text
    assert "not converged" in caplog.text


@pytest.mark.parametrize("folder", ["sample_dir", "larger_sample_dir", "awkward_dir"])
def test_segments_explain_most_of_the_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    customers_df = queries.customer_segments(spark, data_dir)
    features_sql = f"""
        SELECT id, (SELECT count(*) FROM sales_raw WHERE customer_id = id) AS sale_rows,
               (SELECT coalesce(sum(greatest({STRICT_PRICE}, 0)), 0)::BIGINT
                FROM sales_raw WHERE customer_id = id) AS spend,
               (SELECT count(*) FROM after_sales_raw WHERE customer_id = id) AS ticket_rows
        FROM customers_raw"""
    assert_matches_sql(customers_df.drop("segment"), data_dir, features_sql)

    rows = np.array(customers_df.drop("id").collect(), dtype=float)
    log_features = np.log1p(rows[:, :3])
    segment_ids = rows[:, 3]
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    clusters = [scaled_features[segment_ids == segment_id] for segment_id in range(5)]
    assert sum(map(len, clusters)) == len(rows)
    assert (
        sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)
        <= 0.3 * scaled_features.size
    )
    assert len(np.unique(rows, axis=0)) == len(np.unique(log_features, axis=0))


def test_classifier_groups_and_labels_match_sql_on_edge_cases(spark, awkward_dir):
    groups_df = queries.duplicate_sale_classifier(spark, awkward_dir)
    expected_sql = """
        SELECT *, CASE WHEN label IS NULL THEN 'unlabelled'
                       WHEN year(invoice_date) = max(year(invoice_date)) FILTER (label IS NOT NULL) OVER ()
                       THEN 'test' ELSE 'train' END AS split
        FROM (
            SELECT customer_id, model, invoice_date, count(*) AS sale_rows FROM sales_raw
            WHERE customer_id IS NOT NULL AND model IS NOT NULL AND invoice_date IS NOT NULL
            GROUP BY ALL HAVING count(*) > 1
        ) LEFT JOIN (
            SELECT customer_id, model, invoice_date, arg_max(is_double_entry, review_id) AS label
            FROM duplicate_reviews GROUP BY ALL
        ) USING (customer_id, model, invoice_date)"""
    assert_matches_sql(groups_df.drop("score"), awkward_dir, expected_sql)
    assert all(0 <= row.score <= 1 for row in groups_df.collect())


def test_price_imputation_predicts_valid_prices_on_edge_cases(spark, awkward_dir):
    sales_df = queries.price_imputation(spark, awkward_dir)
    expected_sql = f"""
        SELECT *, CASE WHEN coalesce(price, 0) <= 0 THEN 'impute'
                       WHEN year(invoice_date) = {LAST_YEAR} THEN 'test' ELSE 'train' END AS split
        FROM (SELECT vin, model, invoice_date, {STRICT_PRICE} AS price FROM sales_raw)
        WHERE model IS NOT NULL AND invoice_date IS NOT NULL"""
    assert_matches_sql(sales_df.drop("predicted_price"), awkward_dir, expected_sql)
    assert all(0 < row.predicted_price < math.inf for row in sales_df.collect())


def test_service_forecast_deduplicates_visits_on_edge_cases(spark, awkward_dir):
    forecast_df = queries.service_count_forecast(spark, awkward_dir)
    expected_sql = f"""
        SELECT vin, count(*) FILTER (year(service_date) = {LAST_YEAR} - 1) AS previous_count,
               count(*) FILTER (year(service_date) = {LAST_YEAR}) AS actual_count
        FROM (SELECT DISTINCT service_ticket, vin, service_date FROM after_sales_raw)
        WHERE service_ticket IS NOT NULL
          AND vin IN (SELECT vin FROM sales_raw WHERE year(invoice_date) < {LAST_YEAR})
        GROUP BY vin HAVING year(min(service_date)) < {LAST_YEAR}"""
    assert_matches_sql(
        forecast_df.select("vin", "previous_count", "actual_count"),
        awkward_dir,
        expected_sql,
    )
    assert all(0 <= row.predicted_count < math.inf for row in forecast_df.collect())


def test_sales_forecast_covers_twelve_months_per_previously_sold_model(
    spark, awkward_dir
):
    sales_sql = f"SELECT model, strftime(invoice_date, '%Y-%m') FROM ({REVENUE_SALES})"
    units = Counter(
        {
            key: count
            for key, count in to_multiset(run_sql(awkward_dir, sales_sql)).items()
            if None not in key
        }
    )
    month_pairs = [
        (f"{LAST_YEAR}-{month:02}", f"{LAST_YEAR - 1}-{month:02}")
        for month in range(1, 13)
    ]
    models = {model for model, month in units if month < str(LAST_YEAR)}
    forecast_df = queries.sales_forecast(spark, awkward_dir)
    assert to_multiset(forecast_df.drop("forecast_units")) == to_multiset(
        (model, month, units[model, month], units[model, prior_year_month])
        for model in models
        for month, prior_year_month in month_pairs
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecast_df.collect())


def test_models_fall_back_to_defaults_with_insufficient_history(spark, tmp_path):
    data_dir = write_exports(tmp_path, dealer.TABLES)
    assert to_multiset(
        queries.duplicate_sale_classifier(spark, data_dir), "score"
    ) == to_multiset([(0.5,)])
    assert set(
        to_multiset(queries.price_imputation(spark, data_dir), "predicted_price")
    ) == {(None,)}
    forecast_df = queries.service_count_forecast(spark, data_dir)
    assert to_multiset(
        forecast_df, "predicted_count", "predicted_priority"
    ) == to_multiset([(1.0, "LOW"), (5.0, "MED")])
    assert len(to_multiset(queries.customer_segments(spark, data_dir), "segment")) == 4


@pytest.mark.parametrize(
    "query",
    [
        queries.duplicate_sale_classifier,
        queries.price_imputation,
        queries.service_count_forecast,
        queries.sales_forecast,
        queries.customer_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
