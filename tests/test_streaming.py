"""Tests for streaming table state after each batch. Every batch restarts its streaming query."""

import os
from datetime import date, datetime
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.jobs.delivery import REJECTED_FILES
from forecourt.jobs.landing import LANDING_LOG, LANDING_TABLE
from forecourt.streaming import addresses, sales, service, sinks
from tests.dealer import make_sale, make_ticket
from tests.support import make_arrow_table, to_multiset, write_address_file, settings

EARLY = datetime(2025, 1, 1)
LATE = datetime(2026, 1, 1)


@pytest.fixture
def batch(spark, warehouse, tmp_path):
    """Yield a helper that writes rows to the raw tables' source directories and runs a streaming job once."""

    def run_batch(start_query, **rows_by_table):
        for table, rows in rows_by_table.items():
            (tmp_path / table).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(table, rows),
                    tmp_path / table / f"{uuid4().hex}.parquet",
                )
        streams = [
            sinks.read_table_stream(spark, table, tmp_path / table)
            for table in rows_by_table
        ]
        start_query(warehouse, *streams).awaitTermination()

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_batch


def crash_after(patch, warehouse, method_name):
    """Patch a warehouse method to fail after publishing a batch, before the checkpoint is committed."""
    publish = getattr(warehouse, method_name)

    def publish_and_crash(*args):
        publish(*args)
        raise RuntimeError("power cut")

    patch.setattr(warehouse, method_name, publish_and_crash)


def test_duplicate_sale_retracts_revenue_exactly_once(warehouse, batch, monkeypatch):
    def read_summary():
        return to_multiset(
            warehouse.read(sales.LIVE_SALES_SUMMARY), "class", "units", "total"
        )

    first_sale, second_sale, unpriced_sale, max_price_sale = (
        make_sale("CAR", buyer_id, "ALTO", "2025-02-03", price)
        for buyer_id, price in enumerate(
            ["100.000.000", "200.000.000", None, str(2**63 - 1)]
        )
    )
    batch(
        sales.follow_summary,
        sales_raw=[
            first_sale,
            second_sale,
            unpriced_sale,
            max_price_sale,
            max_price_sale,
        ],
    )
    assert read_summary() == to_multiset([("LOW", 2, 300_000_000)])

    duplicates = [
        first_sale | {"price": "500.000.000"},
        first_sale,
        unpriced_sale | {"price": "7"},
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after(patch, warehouse, "replace")
        batch(sales.follow_summary, sales_raw=duplicates)
    batch(sales.follow_summary, sales_raw=[first_sale])
    assert read_summary() == to_multiset([("LOW", 1, 200_000_000)])

    batch(sales.follow_summary, sales_raw=[second_sale | {"price": None}])
    assert not read_summary()


def test_service_counts_are_correct_after_crash_and_log_compaction(
    warehouse, batch, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_LOGGED_BATCHES", 2)
    ticket = make_ticket("T1", "CAR", 1, "2025-05-05")
    incomplete_tickets = [
        make_ticket(None, "CAR", 1, "2024-01-01"),
        ticket | {"vin": None},
        ticket | {"service_date": None},
    ]
    batch(service.follow_priorities, after_sales_raw=[ticket] * 4 + incomplete_tickets)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        crash_after(patch, warehouse, "append")
        batch(service.follow_priorities, after_sales_raw=[ticket] * 5)
    batch(service.follow_priorities, after_sales_raw=[ticket])

    table = service.SERVICE_PRIORITIES
    assert to_multiset(table.read(warehouse)) == to_multiset(
        [("2025", "CAR", 10, "MED"), ("2024", "CAR", 0, "LOW")]
    )
    assert len(warehouse.version(table.log).content.parts) == 1


def test_sale_clears_orphan_vehicle_regardless_of_arrival_order(warehouse, batch):
    def make_sales(vin):
        return [make_sale(vin, 1, "ALTO", None, None)]

    def make_tickets(service_date, *vins):
        return [make_ticket("T", vin, 1, service_date) for vin in vins]

    batch(
        service.follow_orphans,
        after_sales_raw=make_tickets("2025-05-05", "A", "B", None),
        sales_raw=make_sales("C"),
    )
    assert to_multiset(service.ORPHAN_VEHICLES.read(warehouse), "vin") == to_multiset(
        [("A",), ("B",)]
    )
    batch(
        service.follow_orphans,
        after_sales_raw=make_tickets("2024-04-04", "B", "C"),
        sales_raw=make_sales("A"),
    )
    assert to_multiset(service.ORPHAN_VEHICLES.read(warehouse)) == to_multiset(
        [("B", 2, date(2024, 4, 4), date(2025, 5, 5))]
    )


def test_older_ticket_does_not_overwrite_newer_ticket(warehouse, batch):
    null_key_ticket = make_ticket(None, "LOST", 1, None)
    for t1_time, t2_time in ((LATE, EARLY), (EARLY, LATE)):
        tickets = [
            make_ticket("T1", str(t1_time.year), 1, None, t1_time),
            make_ticket("T2", str(t2_time.year), 1, None, t2_time),
        ]
        batch(service.follow_tickets, after_sales_raw=[*tickets, null_key_ticket])
    current_df = service.CURRENT_TICKETS.read(warehouse)
    assert to_multiset(
        current_df, "service_ticket", "vin", "deliveries"
    ) == to_multiset([("T1", "2026", 2), ("T2", "2026", 2)])
    assert to_multiset(
        warehouse.read(service.UNNUMBERED_TICKETS), "vin"
    ) == to_multiset([("LOST",)] * 2)


def test_older_address_does_not_overwrite_newer_address(warehouse, batch):
    batch(addresses.follow_current_addresses, customer_addresses_raw=[])
    assert addresses.CURRENT_ADDRESSES.read(warehouse).isEmpty()
    for city, created_at in ((" new TOWN", LATE), ("old town", EARLY)):
        rows = [
            {"customer_id": customer_id, "city": city, "created_at": created_at}
            for customer_id in (1, None)
        ]
        batch(addresses.follow_current_addresses, customer_addresses_raw=rows)
    current_df = addresses.CURRENT_ADDRESSES.read(warehouse)
    assert to_multiset(current_df, "customer_id", "city", "rows_seen") == to_multiset(
        [(1, "New Town", 2)]
    )


def test_daily_quality_metrics_include_late_arriving_rows(warehouse, batch):
    batch(
        sales.follow_quality,
        sales_raw=[make_sale("A", 1, "ALTO", "2026-01-01", "1", LATE)],
    )
    late_sales = [
        make_sale(None, 1, "ALTO", "2024-12-31", "Rp 1", EARLY),
        make_sale("B", 1, "ALTO", None, None, None),
    ]
    batch(sales.follow_quality, sales_raw=late_sales)
    daily_metrics_df = sales.SALES_QUALITY.read(warehouse)
    assert to_multiset(daily_metrics_df) == to_multiset(
        [(LATE.date(), 1, 0, 0, 0), (EARLY.date(), 1, 1, 1, 1)]
    )


def test_each_file_is_ingested_exactly_once(warehouse, drop):
    def run_ingestion():
        addresses.start_file_ingestion(warehouse, drop).awaitTermination()

    first_file = write_address_file(drop, "20260302", "1,7,Jl. Satu")
    invalid_file = write_address_file(drop, "20260303", "2", header="id")
    empty_file = "customer_address_empty.csv"
    (drop / empty_file).touch()
    (drop / "notes.csv").write_text("id\n1\n")
    run_ingestion()
    late_file = write_address_file(
        drop,
        "20260101",
        "7,3",
        header="customer_id,id,address,city,province,created_at",
    )
    os.utime(drop / late_file, (0, 0))
    run_ingestion()
    run_ingestion()

    landing_df = warehouse.read(LANDING_TABLE)
    assert to_multiset(landing_df, "id", "customer_id", "source_file") == to_multiset(
        [(1, 7, first_file), (3, 7, late_file)]
    )
    assert to_multiset(warehouse.read(LANDING_LOG), "source_file") == to_multiset(
        [(first_file,), (late_file,)]
    )
    assert to_multiset(warehouse.read(REJECTED_FILES), "source_file") == to_multiset(
        [(invalid_file,), (empty_file,)]
    )
