"""Tests for data repair and record linkage against brute-force references. Names and typos are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest

from forecourt.jobs import spec_sql
from forecourt.jobs.queries import customer_identity_clusters
from forecourt.matching import queries
from forecourt.matching.birth_dates import parse_free_form_birth_dates
from forecourt.matching.prices import repair_prices
from forecourt.operators.edits import (
    fuzzy_match_dictionary,
    half_blocking_keys,
    nearest_within_one_edit,
)
from forecourt.quality.queries import overlooked_companies
from forecourt.sources.scratch import create_small_dataframe
from tests.brute_force import find_components, edit_distance
from tests.support import (
    to_multiset,
    read_export,
    run_sql,
    make_source_df,
    write_exports,
)

pytestmark = pytest.mark.usefixtures("plans_that_scale")

# All short strings over a small alphabet, to cover every kind of near match and repeated-character run.
WORDS = [
    "".join(letters)
    for length in range(6)
    for letters in product("aé🏠", repeat=length)
]


def make_string_df(spark, column_name, values):
    return create_small_dataframe(
        spark, [(value,) for value in values], f"{column_name} string"
    )


def brute_force_nearest(text, entries, max_edits):
    """Return the minimum edit distance and the sorted nearest entries, or (None, []) if none is within max_edits."""
    distances = {
        e: edit_distance(text, e)
        for e in entries
        if abs(len(e) - len(text)) <= max_edits
    }
    min_distance = min(
        (distance for distance in distances.values() if distance <= max_edits),
        default=None,
    )
    return min_distance, sorted(
        entry for entry, distance in distances.items() if distance == min_distance
    )


def test_strings_within_one_edit_share_a_blocking_key(spark):
    blocking_keys = dict(
        make_string_df(spark, "text", WORDS)
        .select("text", half_blocking_keys("text"))
        .collect()
    )
    for a, b in combinations(WORDS, 2):
        assert set(blocking_keys[a]) & set(blocking_keys[b]) or edit_distance(a, b) > 1


def test_nearest_within_one_edit_matches_brute_force(spark):
    entries = random.Random(5).sample(WORDS, 70)
    matches = {text: brute_force_nearest(text, entries, 1) for text in WORDS}
    expected = [
        (text, min_distance, len(candidates), candidates[0])
        for text, (min_distance, candidates) in matches.items()
        if candidates
    ]
    actual_df = nearest_within_one_edit(
        make_string_df(spark, "text", WORDS), make_string_df(spark, "entry", entries)
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_match_dictionary_matches_brute_force(spark, max_edits):
    entries = ["", "a", "aé", "aéaéaéa", *random.Random(6).sample(WORDS[20:], 30)]
    distances = [
        (text, entry, edit_distance(text, entry)) for text in WORDS for entry in entries
    ]
    actual_df = fuzzy_match_dictionary(
        make_string_df(spark, "text", WORDS),
        make_string_df(spark, "entry", entries),
        max_edits,
    )
    assert to_multiset(actual_df) == to_multiset(
        row for row in distances if row[2] <= max_edits
    )


def test_vin_repair(spark, data_dir):
    sold_vins = {row["vin"] for row in read_export(data_dir, "sales_raw")} - {None}
    normalized_vins = {vin.strip().upper() for vin in sold_vins} - {""}
    expected = []
    for vin, row_count in Counter(
        row["vin"] for row in read_export(data_dir, "after_sales_raw")
    ).items():
        if vin is not None and vin not in sold_vins:
            min_distance, candidates = brute_force_nearest(
                vin.strip().upper(), normalized_vins if vin.strip() else [], 1
            )
            expected.append(
                (
                    vin,
                    row_count,
                    min_distance,
                    len(candidates),
                    candidates[0] if len(candidates) == 1 else None,
                )
            )
    assert to_multiset(queries.orphan_vin_repair(spark, data_dir)) == to_multiset(
        expected
    )


def test_city_repair(spark, data_dir):
    reference_cities = defaultdict(set)
    for row in read_export(data_dir, "place_names"):
        reference_cities[row["city"].strip().lower()].add(row["city"])
    addresses = read_export(data_dir, "customer_addresses_raw")
    expected = []
    for spelling, row_count in Counter(
        (row["city"] or "").strip().lower() for row in addresses
    ).items():
        if spelling and spelling not in reference_cities:
            min_distance, candidates = brute_force_nearest(
                spelling, reference_cities, 2
            )
            cities = [
                city for candidate in candidates for city in reference_cities[candidate]
            ]
            expected.append(
                (
                    spelling,
                    row_count,
                    min(cities, default=None),
                    min_distance,
                    len(cities),
                )
            )
    assert to_multiset(queries.city_spelling_repair(spark, data_dir)) == to_multiset(
        expected
    )


def test_identity_clusters(spark, data_dir):
    def normalize_text(text):
        return " ".join((text or "").lower().split())

    customers = run_sql(data_dir, spec_sql.LENIENT_CUSTOMERS).to_pylist()
    names = {row["id"]: normalize_text(row["name"]) for row in customers}
    match_keys = defaultdict(
        set, {row["id"]: {row["dob"]} - {None} for row in customers}
    )
    for row in read_export(data_dir, "customer_addresses_raw"):
        street = normalize_text(row["address"])
        city = normalize_text(row["city"])
        if city and any(map(str.isalpha, street)):
            match_keys[row["customer_id"]].add((street, city))
    edges = [(customer_id, customer_id) for customer_id in names] + [
        (a, b)
        for a, b in combinations(names, 2)
        if match_keys[a] & match_keys[b]
        and names[a]
        and names[b]
        and edit_distance(names[a], names[b]) <= 1
    ]
    expected = [
        (customer_id, min(component), len(component))
        for component in find_components(edges)
        for customer_id in component
    ]
    assert to_multiset(customer_identity_clusters(spark, data_dir)) == to_multiset(
        expected
    )


def test_vehicle_networks(spark, data_dir):
    sales = read_export(data_dir, "sales_raw")
    tickets = read_export(data_dir, "after_sales_raw")
    sold_vins = {row["vin"] for row in sales} - {None}
    edges = [(row["customer_id"], row["vin"]) for row in sales + tickets]
    expected = [
        (
            customer_id,
            min(component - sold_vins),
            len(component - sold_vins),
            len(component & sold_vins),
        )
        for component in find_components(
            edge for edge in edges if edge[0] is not None and edge[1] in sold_vins
        )
        for customer_id in component - sold_vins
    ]
    assert to_multiset(
        queries.customer_vehicle_networks(spark, data_dir)
    ) == to_multiset(expected)


def read_birth_dates(spark, texts):
    rows = [
        {"id": 1, "dob": text, "created_at": datetime(2024, 6, 1)} for text in texts
    ]
    parsed_df = parse_free_form_birth_dates(
        make_source_df(spark, "customers_raw", rows)
    )
    return {row.dob_text: (row.dob, row.reading) for row in parsed_df.collect()}


def test_free_form_dates_round_trip(spark):
    date_formats = [
        "%Y-%m-%d",
        "%Y.%m.%d",
        "%Y%m%d",
        "%d-%m-%Y",
        "%d.%m.%y",
        "%d %m %Y",
        "%d%m%y",
        "%d %B %Y",
        "%d%b%Y",
        "%b %d, %Y",
        "%B %d '%y",
        "%Y %b %d",
        "%A, %d %B %Y",
        "%Y-%m-%dT08:30:00Z",
        " %d/%m/%Y 8:30 pm\t",
    ]
    dates = [date(1930, 1, 1) + timedelta(offset) for offset in range(0, 34_000, 173)]
    expected = {
        day.strftime(date_format): day for day in dates for date_format in date_formats
    }
    assert {
        text: day for text, (day, _) in read_birth_dates(spark, expected).items()
    } == expected


def test_free_form_date_parser_reports_field_order_or_failure_reason(spark):
    expected = {
        "3/4/95": (date(1995, 4, 3), "day_first"),
        "17 Agustus 1985": (date(1985, 8, 17), "day_first"),
        "the 2nd of May, 2001": (date(2001, 5, 2), "day_first"),
        "12.25.1995": (date(1995, 12, 25), "month_first"),
        "98-08-04": (date(1998, 8, 4), "year_first"),
        "1998 4 Aug": (date(1998, 8, 4), "year_first"),
        "25121995": (date(1995, 12, 25), "day_first"),
        " 1900-01-01": (None, "filler"),
        " ": (None, "missing"),
        None: (None, "missing"),
    }
    unparseable = [
        "31/04/05",
        "30/02/01",
        "30 Feb 2001",
        "0000-00-00",
        "May 1990",
        "1995-25-12",
        "unknown",
    ]
    expected |= dict.fromkeys(unparseable, (None, "unreadable"))
    assert read_birth_dates(spark, expected) == expected


def test_free_form_dates_match_lenient_rules(spark, data_dir):
    lenient_dobs = run_sql(
        data_dir,
        f"SELECT id, dob FROM ({spec_sql.LENIENT_CUSTOMERS}) WHERE dob IS NOT NULL",
    )
    assert to_multiset(lenient_dobs) <= to_multiset(
        queries.dob_free_form_parse(spark, data_dir), "id", "dob"
    )


def test_formatted_prices_round_trip(spark, tmp_path):
    rng = random.Random(7)
    expected = {}
    for price in (
        rng.randrange(1, 10 ** rng.randrange(1, 9)) * 100_000 for _ in range(100)
    ):
        dot_separated = f"{price:,}".replace(",", ".")
        texts = [
            f"Rp {dot_separated},-",
            f"{dot_separated},00",
            f"IDR {price:,}.5",
            f"{price:.9e}",
            f"{price / 1e6} jt",
        ]
        expected |= dict.fromkeys(texts, price)
    data_dir = write_exports(
        tmp_path, {"sales_raw": [{"price": text} for text in expected]}
    )
    repaired_df = queries.price_text_repair(spark, data_dir)
    assert to_multiset(repaired_df, "price_text", "repaired_price") == to_multiset(
        expected.items()
    )


def test_price_notations(spark):
    expected = {
        "Rp 121.700.000": (121_700_000, "whole"),
        "Rp.107.100.000,-": (107_100_000, "whole"),
        "105,100,000 IDR": (105_100_000, "whole"),
        "-1 500": (-1500, "whole"),
        "102.500.000,50": (102_500_000, "with_cents"),
        "102,500,000.00": (102_500_000, "with_cents"),
        "3.1E+08": (310_000_000, "scientific"),
        "275 jt": (275_000_000, "in_words"),
        "Rp 1,25 miliar": (1_250_000_000, "in_words"),
        "9" * 20: (None, "whole"),
        "9e99": (None, "scientific"),
    } | dict.fromkeys(["TBD", "", "1,2,3", "1.000,000"], (None, None))
    sales_df = make_source_df(
        spark, "sales_raw", [{"price": price} for price in [*expected, "1.000", None]]
    )
    repaired_rows = repair_prices(sales_df).collect()
    assert {
        row.price_text: (row.repaired_price, row.notation) for row in repaired_rows
    } == expected


def test_finds_misclassified_companies(spark, tmp_path):
    expected = {
        "PT. Maju": "PT",
        "p.t.Ma": "PT",
        " CV\xa0Maju": "CV",
        "Ma, U.D.": "UD",
        "Yayasan X": "YAYASAN",
    }
    unflagged_names = ["PT Maju", "Ptolemy", "Daud", "PT", "A. Udin", "", None]
    customers = [
        {"id": customer_id, "name": name}
        for customer_id, name in enumerate([*expected, *unflagged_names])
    ]
    companies_df = overlooked_companies(
        spark, write_exports(tmp_path, {"customers_raw": customers})
    )
    assert to_multiset(companies_df, "name", "legal_form") == to_multiset(
        expected.items()
    )
