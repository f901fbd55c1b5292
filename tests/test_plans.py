"""Tests that the large jobs avoid unnecessary scans and shuffles."""

import re
from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from forecourt import Warehouse
from forecourt.jobs import incremental, marts, queries, refresh
from forecourt.jobs.raw_layer import set_up_raw_layer
from forecourt.schemas import ACTIVITY_MART, SALES_MART
from forecourt.sources.warehouse import shallow_clone
from tests import dealer
from tests.dealer import make_address, make_sale, make_ticket
from tests.support import (
    write_address_file,
    get_physical_plan,
    settings,
    make_source_df,
)

NEW = datetime(2030, 1, 1)
DUPLICATE_KEY_SHUFFLE = (
    r"Exchange hashpartitioning\(customer_id#\d+L, model#\d+, invoice_date#\d+, \d+\)"
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written to a table or to scratch storage."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write(df)
    )
    monkeypatch.setattr(dataframe_cls, "write", write_spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans


def get_operators_above_scans(plan, table):
    """For each scan of the table, yield the operators from the scan up to the plan root."""
    stack = []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        stack = [
            (depth, ancestor)
            for depth, ancestor in stack
            if depth < len(line) - len(operator)
        ]
        stack.append((len(line) - len(operator), operator))
        if operator.startswith("FileScan") and f"/{table}" in operator:
            yield [operator for _, operator in reversed(stack)]


def test_sales_update_scans_only_affected_months(spark, warehouse_with, written_plans):
    late_arriving_sale = make_sale("X", 1, "ALTO", "2025-02-11", "1", NEW)
    warehouse = warehouse_with(
        sales_raw=[*dealer.TABLES["sales_raw"], late_arriving_sale]
    )
    incremental.publish_as_of(warehouse, SALES_MART, NEW)
    written_plans.clear()
    incremental.update_sales_mart(warehouse, NEW)
    ((scan, *_),) = get_operators_above_scans("\n".join(written_plans), "sales_raw")
    assert (
        "GreaterThanOrEqual(invoice_date,2025-02-01), LessThanOrEqual(invoice_date,2025-02-28)"
        in scan
    )


def test_stored_sales_are_clustered_by_invoice_date(
    spark, as_if_large, warehouse, sample_dir
):
    set_up_raw_layer(
        warehouse, {"sales_raw": Warehouse(spark, sample_dir).read("sales_raw")}
    )
    files = warehouse.read("sales_raw").inputFiles()
    dates_per_file = [
        pq.read_table(file)["invoice_date"].drop_null().to_pylist() for file in files
    ]
    date_ranges = sorted((min(dates), max(dates)) for dates in dates_per_file)
    assert len(date_ranges) > 1
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(date_ranges))


def test_activity_update_filters_inputs_with_semi_join_before_shuffle(
    spark, sample_dir, written_plans
):
    warehouse = shallow_clone(spark, sample_dir)
    marts.refresh_marts(warehouse, [ACTIVITY_MART], marts.rows_from_raw)
    new_ticket = make_ticket("T", "X", 1, "2026-01-01", NEW)
    warehouse.append(
        "after_sales_raw", make_source_df(spark, "after_sales_raw", [new_ticket])
    )
    written_plans.clear()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        incremental.update_activity_mart(warehouse, NEW)
    for table in ("sales_raw", "customers_raw", "customer_addresses_raw"):
        scans = get_operators_above_scans("\n".join(written_plans), table)
        full_scans = [
            operators
            for operators in scans
            if not re.search(rf"PushedFilters.*{NEW.date()}", operators[0])
        ]
        assert full_scans
        for operators in full_scans:
            first_shuffle_or_join = next(
                operator
                for operator in operators
                if re.match(r"Exchange|\w+Join", operator)
            )
            assert re.match("BroadcastHashJoin .* LeftSemi", first_shuffle_or_join)


def test_refresh_counts_duplicate_keys_once(
    spark, as_if_large, warehouse_with, drop, written_plans
):
    def count_duplicate_key_aggregations():
        pattern = rf"{DUPLICATE_KEY_SHUFFLE}.*\n.*partial_count"
        return len(re.findall(pattern, "\n".join(written_plans)))

    warehouse = warehouse_with(**dealer.TABLES)
    write_address_file(drop, "20260201", *dealer.ADDRESS_RECORDS)
    refresh.run_full_refresh(warehouse, drop)
    assert count_duplicate_key_aggregations() == 1
    written_plans.clear()
    queries.clean_layer_lenient(spark, warehouse.root)
    assert count_duplicate_key_aggregations() == 1


def test_ticket_counts_are_shuffled_by_customer_once(spark, as_if_large, sample_dir):
    plan = get_physical_plan(
        marts.rows_from_raw(ACTIVITY_MART, Warehouse(spark, sample_dir).read)
    )
    (operators,) = get_operators_above_scans(plan, "after_sales_raw")
    assert (
        sum(
            operator.startswith("Exchange hashpartitioning(customer_id")
            for operator in operators
        )
        == 1
    )


def test_names_and_addresses_are_shuffled_once_to_join_ticket_counts(
    as_if_large, warehouse_with, written_plans
):
    # Synthetic customers, each with one address and one service ticket.
    customer_ids = range(60)
    warehouse = warehouse_with(
        customers_raw=[{"id": n, "name": f"Name {n}"} for n in customer_ids],
        customer_addresses_raw=[
            make_address(n, n, f"Street {n}", "Bogor", None) for n in customer_ids
        ],
        after_sales_raw=[
            make_ticket(f"T{n}", f"V{n}", n, "2025-01-01") for n in customer_ids
        ],
    )
    plan = get_physical_plan(marts.rows_from_raw(ACTIVITY_MART, warehouse.read))
    assert written_plans == []
    for table in ("customers_raw", "customer_addresses_raw"):
        (operators,) = get_operators_above_scans(plan, table)
        assert (
            sum(
                operator.startswith("Exchange hashpartitioning(customer_id")
                for operator in operators
            )
            == 1
        )
