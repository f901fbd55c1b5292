"""Tests for configurable cleaning options. The misspelled values are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt import LENIENT, STRICT
from forecourt.plans.cleaning import clean_customers, clean_sales, clean_tickets
from tests import dealer
from tests.dealer import make_sale, make_ticket
from tests.support import to_multiset, make_source_df


def test_supports_custom_date_formats_and_company_prefixes(spark):
    rules = replace(
        STRICT, date_layouts=("yyyy-dd-MM", "d.M.yyyy"), company_prefixes=("P.T.",)
    )
    rows = [
        {"name": "p.t. Maju", "dob": "1998-08-04"},
        {"name": "PUTU Maju", "dob": "8.4.1998"},
    ]
    customers_df = clean_customers(make_source_df(spark, "customers_raw", rows), rules)
    dob = date(1998, 4, 8)
    assert to_multiset(customers_df, "dob", "customer_type") == to_multiset(
        [(dob, "COMPANY"), (dob, "INDIVIDUAL")]
    )


def test_parses_free_form_birth_dates_when_enabled(spark):
    dob = date(1998, 8, 4)
    expected = {
        "4 Agustus 98": dob,
        "1998/08/04": dob,
        "31/04/05": None,
        "1900-01-01": None,
    }
    rows = [
        {"name": raw_dob, "dob": raw_dob, "created_at": dealer.DEFAULT_CREATED_AT}
        for raw_dob in expected
    ]
    customers_df = make_source_df(spark, "customers_raw", rows)
    cleaned_df = clean_customers(customers_df, replace(LENIENT, reads_free_dates=True))
    assert to_multiset(cleaned_df, "name", "dob") == to_multiset(expected.items())
    assert clean_customers(customers_df, LENIENT).dropna(subset="dob").count() == 1


def test_flags_duplicates_by_custom_key(spark):
    sales_df = make_source_df(spark, "sales_raw", dealer.TABLES["sales_raw"])
    unique_df = clean_sales(sales_df, key=["customer_id"]).filter(
        "is_duplicate_flag = 0"
    )
    assert to_multiset(unique_df, "vin") == to_multiset([("CAR2",)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rules", [STRICT, LENIENT])
def test_collated_keys_ignore_case_and_accents(spark, rules):
    def make_collated_df(table, rows):
        collated_columns = {
            column: F.collate(column, "UNICODE_CI_AI") for column in ("vin", "model")
        }
        return make_source_df(spark, table, rows).withColumns(collated_columns)

    models = ["ALTO"] * 20 + ["alto", "Álto", "BORA"]
    sales_df = make_collated_df(
        "sales_raw",
        [make_sale(f"cár{n}", 1, model, None, "1") for n, model in enumerate(models)],
    )
    tickets_df = make_collated_df(
        "after_sales_raw", [make_ticket("T", "CAR1", 1, None)] * 40
    )
    assert to_multiset(
        clean_sales(sales_df, rules), "is_duplicate_flag"
    ) == to_multiset([(1,)] * 22 + [(0,)])
    assert to_multiset(
        clean_tickets(tickets_df, sales_df, rules), "is_orphan_vin"
    ) == to_multiset([(0,)] * 40)
