"""Tests for batch job outputs, rejected rows, and table state after failures."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from forecourt.errors import ConstraintError, MissingTableError, StepFailedError
from forecourt.jobs import clean_layer, corrections, incremental, marts, refresh
from forecourt.jobs.checked import rejected_table_name
from forecourt.jobs.raw_layer import set_up_raw_layer
from forecourt.schemas import ACTIVITY_MART, CUSTOMERS_RAW, SALES_MART
from forecourt.sources.warehouse import shallow_clone
from tests import dealer
from tests.dealer import make_sale, make_ticket
from tests.support import to_multiset, write_address_file, make_source_df

MONDAY = datetime(2026, 3, 2, 6)
TUESDAY = datetime(2026, 3, 3, 6)


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(**dealer.TABLES)


def add(warehouse, table, *rows):
    warehouse.append(table, make_source_df(warehouse.spark, table, list(rows)))


def collect_mart_rows(warehouse, mart):
    return [tuple(row) for row in marts.read_mart(warehouse, mart).collect()]


def test_full_refresh_builds_expected_marts(warehouse, drop):
    write_address_file(drop, "20260201", *dealer.ADDRESS_RECORDS)
    totals = to_multiset(refresh.run_full_refresh(warehouse, drop, now=MONDAY))

    assert collect_mart_rows(warehouse, SALES_MART) == [
        (*row, MONDAY) for row in dealer.EXPECTED_SALES_SUMMARY
    ]
    assert collect_mart_rows(warehouse, ACTIVITY_MART) == [
        (*row, MONDAY) for row in dealer.EXPECTED_ACTIVITY
    ]
    assert to_multiset(warehouse.read("duplicate_sales_report"), "vin") == to_multiset(
        [("CAR4",), ("CAR5",)]
    )
    assert to_multiset(warehouse.read("orphan_tickets_report"), "vin") == to_multiset(
        [("ELSEWHERE",)]
    )
    assert to_multiset(
        warehouse.read("rejected_values"), "row_key", "reason"
    ) == to_multiset([("3", "sentinel")])
    assert totals == to_multiset(
        [
            ("customer_addresses_raw", 2, 2),
            ("customers_clean", 4, 2),
            ("sales_clean", 5, 2),
            ("after_sales_clean", 7, 1),
            ("customer_addresses_clean", 2, 2),
            ("dm_sales_summary", 2, 1_010_000_000),
            ("dm_aftersales_activity", 3, 7),
        ]
    )


def test_full_refresh_reports_failed_step_and_recovers_on_rerun(
    warehouse, drop, monkeypatch
):
    write_address_file(drop, "20260201", *dealer.ADDRESS_RECORDS)
    with monkeypatch.context() as patch:
        patch.setattr(clean_layer, "clean_tickets", lambda *_: 1 / 0)
        with pytest.raises(StepFailedError) as exc_info:
            refresh.run_full_refresh(warehouse, drop)
    assert exc_info.value.step == "after_sales_clean"
    assert not any(map(warehouse.exists, refresh.DERIVED_TABLES))
    with pytest.raises(MissingTableError):
        refresh.count_rows(warehouse)

    refresh.run_full_refresh(warehouse, drop, now=MONDAY)
    assert collect_mart_rows(warehouse, ACTIVITY_MART) == [
        (*row, MONDAY) for row in dealer.EXPECTED_ACTIVITY
    ]


def test_failed_landing_publishes_no_derived_tables(warehouse, drop, monkeypatch):
    monkeypatch.setattr(refresh, "land_files", lambda *_, **__: 1 / 0)
    with pytest.raises(StepFailedError, match="step landing failed"):
        refresh.run_full_refresh(warehouse, drop)
    assert not any(map(warehouse.exists, refresh.DERIVED_TABLES))


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_setup_fails_on_duplicate_or_null_customer_id(spark, warehouse, ids):
    customers_df = make_source_df(
        spark, "customers_raw", [{"id": customer_id} for customer_id in ids]
    )
    with pytest.raises(StepFailedError, match="must be unique and not null"):
        set_up_raw_layer(warehouse, {"customers_raw": customers_df})
    assert warehouse.read("sales_raw").count() == 5


def test_setup_rejects_rows_exceeding_column_length_limits(spark, warehouse):
    rows = [
        {"id": 1, "name": "🏠" * 100},
        {"id": 2, "name": "n" * 101, "dob": "d" * 21},
    ]
    set_up_raw_layer(
        warehouse, {"customers_raw": make_source_df(spark, "customers_raw", rows)}
    )
    assert to_multiset(warehouse.read("customers_raw"), "id") == to_multiset([(1,)])
    rejected_df = warehouse.read(rejected_table_name(CUSTOMERS_RAW))
    assert to_multiset(rejected_df, "id", "broken_rules") == to_multiset(
        [(2, "name_too_long,dob_too_long")]
    )


def test_unparseable_prices_are_reported_or_raise_when_configured(warehouse):
    add(warehouse, "sales_raw", make_sale("CAR6", 3, "ALTO", "2025-07-01", "Rp 1"))
    with pytest.raises(ConstraintError, match="Rp 1"):
        clean_layer.refresh_clean_layer(warehouse, fail_on_unreadable_price=True)
    assert not any(map(warehouse.exists, clean_layer.CLEAN_TABLES))
    clean_layer.refresh_clean_layer(warehouse, tables=["sales_clean"])
    assert to_multiset(
        warehouse.read(clean_layer.UNREADABLE_PRICES), "vin", "price"
    ) == to_multiset([("CAR6", "Rp 1")])


def test_constraint_violation_blocks_mart_refresh_or_rejects_row(warehouse):
    marts.refresh_marts_if_valid(warehouse, rows=marts.rows_from_raw, now=MONDAY)
    add(warehouse, "sales_raw", make_sale("CAR6", 3, None, "2025-07-01", "1"))
    report_df = marts.refresh_marts_if_valid(
        warehouse, rows=marts.rows_from_raw, now=TUESDAY
    )
    assert set(to_multiset(report_df, "mart", "published")) == {
        (SALES_MART.name, 0),
        (ACTIVITY_MART.name, 1),
    }
    assert collect_mart_rows(warehouse, SALES_MART) == [
        (*row, MONDAY) for row in dealer.EXPECTED_SALES_SUMMARY
    ]
    assert set(to_multiset(warehouse.read(ACTIVITY_MART.name), "updated_at")) == {
        (TUESDAY,)
    }

    marts.refresh_marts(warehouse, [SALES_MART], marts.rows_from_raw, TUESDAY)
    assert collect_mart_rows(warehouse, SALES_MART) == [
        (*row, TUESDAY) for row in dealer.EXPECTED_SALES_SUMMARY
    ]
    assert to_multiset(
        warehouse.read(rejected_table_name(SALES_MART)), "broken_rules"
    ) == to_multiset([("model_null",)])


def test_mart_refresh_fails_on_revenue_overflow(warehouse):
    add(
        warehouse,
        "sales_raw",
        *[
            make_sale("X", buyer_id, "ALTO", "2025-07-01", str(2**62))
            for buyer_id in (1, 2)
        ],
    )
    with pytest.raises(StepFailedError, match="(?i)overflow"):
        marts.refresh_marts(warehouse, [SALES_MART], marts.rows_from_raw)


def test_incremental_update_retracts_duplicate_sale_and_preserves_other_rows(warehouse):
    add(warehouse, "sales_raw", make_sale("CAR0", 3, "ALTO", "2024-01-01", "5"))
    marts.refresh_marts(warehouse, [SALES_MART], marts.rows_from_raw, MONDAY)
    add(
        warehouse, "sales_raw", make_sale("CAR6", 1, "ALTO", "2025-02-03", "1", TUESDAY)
    )
    add(
        warehouse, "sales_raw", make_sale("CAR7", 3, "ALTO", "2025-02-04", "7", TUESDAY)
    )

    assert to_multiset(
        incremental.update_sales_mart(warehouse, TUESDAY, now=TUESDAY)
    ) == to_multiset(
        [
            ("2025-02", "LOW", "ALTO", 180_000_000, None, "deleted"),
            ("2025-02", "UNKNOWN", "ALTO", None, 7, "inserted"),
        ]
    )
    assert collect_mart_rows(warehouse, SALES_MART) == [
        ("2024-01", "UNKNOWN", "ALTO", 5, MONDAY),
        ("2025-02", "HIGH", "BORA", 830_000_000, MONDAY),
        ("2025-02", "UNKNOWN", "ALTO", 7, TUESDAY),
    ]


@pytest.mark.parametrize(
    ("mart", "update"),
    [
        (SALES_MART, incremental.update_sales_mart),
        (ACTIVITY_MART, incremental.update_activity_mart),
    ],
    ids=["sales", "activity"],
)
def test_incremental_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, mart, update
):
    updated = shallow_clone(spark, awkward_dir)
    rebuilt = shallow_clone(spark, awkward_dir)
    cutoff = datetime(2026, 12, 2)
    incremental.publish_as_of(updated, mart, cutoff)
    assert not update(updated, cutoff).isEmpty()
    marts.refresh_marts(rebuilt, [mart], marts.rows_from_raw)
    for table in (mart.name, rejected_table_name(mart)):
        assert to_multiset(updated.read(table), *mart.columns) == to_multiset(
            rebuilt.read(table), *mart.columns
        )

    version = updated.version(mart.name)
    assert update(updated, cutoff).isEmpty()
    assert updated.version(mart.name) == version


def test_deduplication_records_dropped_rows(warehouse):
    duplicate_sale = dealer.TABLES["sales_raw"][0]
    add(
        warehouse,
        "sales_raw",
        duplicate_sale,
        duplicate_sale,
        duplicate_sale | {"price": "junk"},
    )
    corrections.remove_double_entries(warehouse)
    assert warehouse.read(corrections.SURVIVING_SALES).count() == 5
    dropped_df = warehouse.read(corrections.DROPPED_ENTRIES)
    assert to_multiset(dropped_df, "vin", "price", "copies") == to_multiset(
        [("CAR1", "180.000.000", 2), ("CAR1", "junk", 1)]
    )


def test_late_arriving_sale_clears_stored_orphan_flag(warehouse):
    add(warehouse, "after_sales_raw", make_ticket("T9", None, 1, "2025-08-01"))
    corrections.flag_tickets_as_entered(warehouse)
    add(
        warehouse,
        "sales_raw",
        make_sale("ELSEWHERE", 3, "ALTO", "2025-01-01", "1", datetime(2025, 9, 11)),
    )

    assert to_multiset(
        corrections.recheck_orphans(warehouse), "service_ticket", "days_orphaned"
    ) == to_multiset([("T2", 10)])
    assert corrections.recheck_orphans(warehouse).isEmpty()
    assert to_multiset(
        warehouse.read(corrections.FLAGGED_TICKETS), "is_orphan_vin"
    ) == to_multiset([(0,)] * 7 + [(1,)])


@pytest.mark.usefixtures("as_if_large")
def test_exported_worklist_is_sorted_across_files(spark, sample_dir):
    warehouse = shallow_clone(spark, sample_dir)
    marts.export_worklist(warehouse)
    files = sorted(warehouse.read(marts.WORKLIST).inputFiles())
    sort_keys = [
        (row["periode"], row["list_no"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert sort_keys == sorted(sort_keys)
