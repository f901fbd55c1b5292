"""Tests for customer merging, landing table repair, and PII erasure. All personal data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt import Warehouse
from forecourt.jobs import (
    address_book,
    customer_merge,
    erasure,
    landing,
    marts,
    queries,
    refresh,
)
from forecourt.jobs.landing import LANDING_TABLE
from forecourt.jobs.landing_repair import REMOVED_ADDRESSES, repair_landing_table
from forecourt.jobs.raw_layer import set_up_raw_layer
from tests.dealer import make_address, make_sale, make_ticket
from tests.support import to_multiset, write_address_file, make_source_df

EARLY = datetime(2022, 1, 1)
LATE = datetime(2025, 1, 1)
CUT_OFF = date(2024, 1, 1)


def test_merges_duplicate_customers_and_remaps_foreign_keys(warehouse_with):
    warehouse = warehouse_with(
        customers_raw=[
            {"id": 1, "name": "Sari Dewi", "dob": "1991-07-05", "created_at": EARLY},
            {"id": 2, "name": "sari dewy", "dob": "5/7/1991"},
            {"id": 3, "name": "SARI DEWY", "dob": "junk", "created_at": LATE},
            {"id": 4, "name": "Wira"},
        ],
        sales_raw=[
            make_sale("A", buyer_id, "ALTO", "2025-01-01", "1")
            for buyer_id in (1, 3, 99, None)
        ],
        after_sales_raw=[make_ticket("T", "A", 2, None)] * 3,
        customer_addresses_raw=[
            make_address(customer_id, customer_id, "Jl. Satu", "Bogor", None)
            for customer_id in (2, 3)
        ],
    )
    customer_merge.merge_customers(warehouse)
    assert to_multiset(
        customer_merge.merged_customer_metrics(warehouse)
    ) == to_multiset(
        [
            (1, "SARI DEWY", date(1991, 7, 5), EARLY, 3, 2, 3, 2, 2),
            (4, "Wira", None, None, 1, 0, 0, 0, 0),
        ]
    )
    buyer_ids = to_multiset(warehouse.read(customer_merge.MERGED_SALES), "customer_id")
    assert buyer_ids == to_multiset([(1,), (1,), (99,), (None,)])


def test_customer_merge_returns_no_rows_for_empty_input(spark, empty_dir):
    assert queries.customer_merge(spark, empty_dir).isEmpty()


def test_repair_recovers_from_failure_and_preserves_unaffected_files(
    warehouse, drop, monkeypatch
):
    reloaded_file = write_address_file(
        drop, "20260301", "1,7,First", "2,7,Same", ",7,No id"
    )
    landing.append_files(warehouse, drop, now=EARLY)
    write_address_file(
        drop, "20260301", "1,7,Again", "2,7,Same", "2,7,Same", ",7,No id"
    )
    unaffected_file = write_address_file(drop, "20260302", "1,7,Other file")
    landing.append_files(warehouse, drop, now=LATE)
    original_df = warehouse.read(LANDING_TABLE)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "write_partitioned", lambda *_: 1 / 0)
        repair_landing_table(warehouse)
    assert to_multiset(warehouse.read(LANDING_TABLE)) == to_multiset(original_df)

    assert to_multiset(
        repair_landing_table(warehouse), "address", "removed_rows"
    ) == to_multiset(
        [("First", 1), ("Same", 2), ("No id", 0), ("No id", 0), ("Other file", 0)]
    )
    assert set(to_multiset(repair_landing_table(warehouse), "removed_rows")) == {(0,)}
    assert to_multiset(
        warehouse.read(REMOVED_ADDRESSES), "address", "copies"
    ) == to_multiset([("Again", 1), ("Same", 2)])
    unchanged_paths = set(original_df.inputFiles()) & set(
        warehouse.read(LANDING_TABLE).inputFiles()
    )
    assert [unaffected_file in path for path in unchanged_paths] == [True]

    write_address_file(drop, "20260301", "1,7,Third", "3,7,New")
    assert to_multiset(
        landing.land_files(warehouse, drop).added, "id", "source_file"
    ) == to_multiset([(3, reloaded_file)])


def read_warehouse_as_text(warehouse):
    files = Path(warehouse.root.removeprefix("file:")).rglob("part-*.parquet")
    return str([pq.ParquetFile(file).read().to_pylist() for file in files])


def test_rerunning_interrupted_erasure_removes_all_inactive_customer_pii(
    spark, warehouse, drop, monkeypatch
):
    tables = {
        "customers_raw": [
            {"id": 1, "name": "Gone Name", "dob": "Gone Date", "created_at": EARLY},
            {"id": 2, "name": "Active", "dob": "Kept Date", "created_at": EARLY},
            {"id": 3, "name": "Undated"},
        ],
        "after_sales_raw": [
            make_ticket("T1", "A", 1, "2023-12-31"),
            make_ticket("T2", "B", 2, "2024-01-01"),
        ],
    }
    set_up_raw_layer(
        warehouse,
        {name: make_source_df(spark, name, rows) for name, rows in tables.items()},
    )
    records = [
        f"1,1,Gone Street,,,{EARLY}",
        ",1,Gone Lane",
        "2,2,Kept Street",
        "3,99,Stranger",
    ]
    write_address_file(drop, "20260301", *records)
    refresh.run_full_refresh(warehouse, drop)
    address_book.merge_files(warehouse, drop)
    address_book.refresh_address_history(warehouse)
    marts.refresh_latest_address_mart(warehouse)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "refresh_datamart", lambda *_: 1 / 0)
        erasure.erase_inactive_customers(warehouse, CUT_OFF)
    assert "Gone" in read_warehouse_as_text(warehouse)
    assert erasure.erase_inactive_customers(warehouse, CUT_OFF) == []

    assert "Gone" not in read_warehouse_as_text(warehouse)
    assert all(
        value in read_warehouse_as_text(warehouse)
        for value in ("Kept Date", "Kept Street", "Stranger", "T1")
    )
    assert to_multiset(erasure.erasure_report(warehouse)) == to_multiset(
        [
            (1, None, None, date(2023, 12, 31), 1, 0, 2),
            (2, "Active", None, CUT_OFF, 0, 1, 0),
            (3, "Undated", None, None, 0, 0, 0),
        ]
    )


def test_erasure_reports_files_from_other_runs_without_deleting_them(
    spark, warehouse_with
):
    earlier_run = warehouse_with(
        customers_raw=[{"id": 1, "name": "Gone Name", "created_at": EARLY}]
    )
    earlier_run.replace("customers_clean", earlier_run.read("customers_raw"))
    pii_paths = {
        earlier_run.content(name).parts[0].path
        for name in ("customers_raw", "customers_clean")
    }
    assert pii_paths <= set(
        erasure.erase_inactive_customers(Warehouse(spark, earlier_run.root), CUT_OFF)
    )
    assert all(Path(path.removeprefix("file:")).exists() for path in pii_paths)
