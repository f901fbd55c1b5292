"""Tests comparing reports on synthetic dealer data with manually calculated results."""

from datetime import date, datetime

import pytest

from forecourt.analytics import queries as analytics
from forecourt.jobs import queries as jobs
from forecourt.quality import queries as quality
from tests.dealer import make_address, make_sale, make_ticket
from tests.support import ADDRESS_CSV_HEADER, to_multiset, write_exports

M = 1_000_000
FILE = "customer_address_20250101.csv"
BARE_FILE = "customer_address_20250102.csv"

TABLES = {
    "customers_raw": [
        {"id": 1, "name": "Sari", "dob": "1994-12-25"},
        {"id": 2, "name": "Yayasan Budi", "dob": "1900-01-01"},
        {"id": 3, "name": "CV Laju"},
    ],
    # C and D are a single two-car order that gets flagged as a duplicate. E has an unparseable price.
    "sales_raw": [
        make_sale(
            "A", 1, "ALTO", "2024-11-03", "200.000.000", datetime(2024, 11, 3, 9)
        ),
        make_sale("B", 1, "ALTO", "2025-01-20", "250.000.000", datetime(2025, 1, 27)),
        make_sale("C", 3, "BORA", "2025-01-09", "400.000.000", datetime(2025, 1, 9)),
        make_sale("D", 3, "BORA", "2025-01-09", "410.000.000", datetime(2025, 1, 9)),
        make_sale("E", 2, "BORA", "2025-01-10", "call", datetime(2025, 3, 1)),
    ],
    # X is an orphan VIN with no matching sale.
    "after_sales_raw": [
        make_ticket("T0", "A", 1, "2024-12-01", datetime(2024, 12, 1))
        | {"service_type": "GR"},
        *[
            make_ticket(f"T{n}", "A", 1, f"2025-11-0{n}", None)
            | {"service_type": " pm"}
            for n in range(1, 6)
        ],
        make_ticket("T6", "C", 3, "2025-02-01", None) | {"service_type": "BP"},
        make_ticket("T7", "X", 9, "2024-05-05", datetime(2024, 5, 4)),
    ],
    "customer_addresses_raw": [
        make_address(
            1, 1, "Jl. Satu", "Bogor", "Jawa Barat", datetime(2024, 1, 1), FILE
        ),
        make_address(
            2, 1, "Jl. Dua", " DEPOK", "jawa barat", datetime(2025, 1, 20, 23), FILE
        ),
        make_address(
            3, 3, "Jl. Tiga", "Bekasi", "Jawa Barat", datetime(2020, 1, 1), FILE
        ),
    ],
    "address_files": [
        {"file_name": FILE, "header_line": ADDRESS_CSV_HEADER},
        {"file_name": BARE_FILE, "header_line": ADDRESS_CSV_HEADER},
        {"file_name": "customer_address_20250103.csv", "header_line": "id"},
    ],
    "address_file_records": [
        {"record_id": record_id, "file_name": FILE, "record_text": record_text}
        for record_id, record_text in enumerate(
            [
                "1,1,Jl. Satu,BOGOR,JAWA BARAT,2024-01-01 00:00:00",
                "2,1,Jl. Baru",
                "4,2",
                "5,2",
                "5,3",
            ]
        )
    ],
}

EXPECTED = {
    analytics.sales_summary_cube: [
        *[
            (year, price_class, model, 1, 200 * M)
            for year, price_class in [(2024, "LOW"), (2024, None), (None, "LOW")]
            for model in ("ALTO", None)
        ],
        *[
            (year, price_class, model, 1, 250 * M)
            for year, price_class in [(2025, "MEDIUM"), (2025, None), (None, "MEDIUM")]
            for model in ("ALTO", None)
        ],
        (None, None, "ALTO", 2, 450 * M),
        (None, None, None, 2, 450 * M),
    ],
    analytics.sales_trend: [
        ("ALTO", "2024-11", 200 * M, None, None, 200 * M, None),
        ("ALTO", "2024-12", 0, 200 * M, None, 200 * M, None),
        ("ALTO", "2025-01", 250 * M, 0, None, 250 * M, None),
    ],
    analytics.regional_sales: [
        (2024, "Jawa Barat", "Bogor", 1, 200 * M),
        (2025, "Jawa Barat", "Depok", 1, 250 * M),
        (2025, "Unknown", "Unknown", 1, 0),
    ],
    analytics.buyer_age_mix: [
        ("INDIVIDUAL", 20, "LOW", 1, 200 * M),
        ("INDIVIDUAL", 30, "MEDIUM", 1, 250 * M),
        ("INDIVIDUAL", -1, "UNKNOWN", 1, 0),
    ],
    analytics.customer_overview: [
        (
            1,
            "Sari",
            date(1994, 12, 25),
            "INDIVIDUAL",
            2,
            0,
            450 * M,
            6,
            date(2025, 11, 5),
            "Depok",
        ),
        (2, "Yayasan Budi", None, "INDIVIDUAL", 1, 0, 0, 0, date(2025, 1, 10), None),
        (3, "CV Laju", None, "COMPANY", 0, 2, 0, 1, date(2025, 2, 1), "Bekasi"),
    ],
    analytics.top_service_customers: [
        ("2024", "Jawa Barat", 1, 1, "Sari", 1, 1),
        ("2024", "Unknown", 1, 9, None, 1, 1),
        ("2025", "Jawa Barat", 1, 1, "Sari", 5, 1),
        ("2025", "Jawa Barat", 2, 3, "CV Laju", 1, 1),
    ],
    analytics.vehicle_service_history: [
        (
            "A",
            1,
            date(2024, 11, 3),
            6,
            5,
            1,
            0,
            6,
            date(2024, 12, 1),
            date(2025, 11, 5),
            335,
        ),
        ("B", 1, date(2025, 1, 20), 0, 0, 0, 0, 0, None, None, None),
        (
            "C",
            1,
            date(2025, 1, 9),
            1,
            0,
            0,
            1,
            1,
            date(2025, 2, 1),
            date(2025, 2, 1),
            None,
        ),
        ("D", 1, date(2025, 1, 9), 0, 0, 0, 0, 0, None, None, None),
        ("E", 1, date(2025, 1, 10), 0, 0, 0, 0, 0, None, None, None),
        ("X", 0, None, 1, 0, 0, 0, 1, date(2024, 5, 5), date(2024, 5, 5), None),
    ],
    analytics.priority_transitions: [
        ("2025", "LOW", "MED", 1),
        ("2025", "NONE", "LOW", 1),
        ("2025", "LOW", "NONE", 1),
    ],
    analytics.service_retention_cohorts: [
        ("2024-11", 1, 1, 1, 1.0),
        ("2024-11", 2, 1, 1, 1.0),
        ("2025-01", 1, 4, 1, 0.25),
    ],
    quality.address_reload_preview: [(FILE, 2, 1, 1, 1), (BARE_FILE, 0, 0, 0, 0)],
    quality.entry_delay_profile: [
        ("sales_raw", 2024, "same_day", 1, 0, 1.0),
        ("sales_raw", 2025, "same_day", 2, 0, 0.5),
        ("sales_raw", 2025, "within_week", 1, 7, 0.25),
        ("sales_raw", 2025, "within_year", 1, 50, 0.25),
        ("after_sales_raw", 2024, "same_day", 1, 0, 0.5),
        ("after_sales_raw", 2024, "in_advance", 1, -1, 0.5),
    ],
    quality.recoverable_revenue: [
        ("2024-11", 200 * M, 0, 0),
        ("2025-01", 250 * M, 2, 810 * M),
    ],
}

# Variants of the same values that differ in case, accents or trailing whitespace.
SPELLING_VARIANT_TABLES = {
    "customers_raw": [
        {"id": 1, "name": "andré"},
        {"id": 2, "name": "Andre"},
        {"id": 3, "name": "Andre "},
    ],
    "sales_raw": [
        make_sale("CAR1", 1, "alto", "2025-01-01", "100"),
        make_sale("cár1", 2, "Álto", "2025-01-02", "20"),
        make_sale("CAR2", 3, "Alto", "2025-01-03", None),
        make_sale("CAR3", 3, "ALTO", "2025-01-04", "5000"),
        make_sale("CAR4", 3, "altö", "2025-01-04", "6000"),
        make_sale("CAR5", 3, "alto ", "2025-01-04", "3"),
        make_sale("CAR6", 3, None, "2025-01-05", "7"),
    ],
    "after_sales_raw": [
        make_ticket("T1", "car1", 1, "2025-02-01"),
        make_ticket("T2", "Car1", 2, "2025-03-01"),
        make_ticket("T3", "CÄR1", 2, "2025-04-01"),
        make_ticket("T4", "car1", 3, "2025-05-01"),
        make_ticket("T5", None, 3, "2025-05-01"),
    ],
    "customer_addresses_raw": [
        make_address(1, 1, "JL. SATU", "jakartá utara", "BALÍ"),
        make_address(2, 2, "Jl. Satu", "JAKARTA UTARA", "bali"),
    ],
}

FOLDED = {
    jobs.sales_summary_folded: [
        ("2025-01", "UNKNOWN", "Alto", 120),
        ("2025-01", "UNKNOWN", "alto ", 3),
    ],
    jobs.aftersales_activity_folded: [
        ("2025", "Car1", "Andre", "JL. SATU, Jakarta Utara, Bali", 6, "MED"),
        ("2025", "car1", "Andre ", "", 2, "LOW"),
    ],
}


@pytest.fixture(scope="module")
def dealer_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("dealer"), TABLES)


@pytest.fixture(scope="module")
def spellings_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("spellings"), SPELLING_VARIANT_TABLES)


@pytest.mark.parametrize(
    ("tables", "query"),
    [("dealer", query) for query in EXPECTED]
    + [("spellings", query) for query in FOLDED],
)
def test_report_matches_expected_rows(results, tables, query):
    assert to_multiset(results[tables, query].result()) == to_multiset(
        (EXPECTED | FOLDED)[query]
    )


def test_customer_type_breakdown_is_sorted_by_count_descending(spark, dealer_dir):
    assert quality.customer_type_breakdown(spark, dealer_dir).collect() == [
        ("lenient", "COMPANY", 2),
        ("lenient", "INDIVIDUAL", 1),
        ("strict", "INDIVIDUAL", 2),
        ("strict", "COMPANY", 1),
    ]
