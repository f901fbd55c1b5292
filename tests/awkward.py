"""Synthetic source tables that cover edge cases.

Values are sampled from small pools to produce duplicate keys, frequent ties and a hot key holding a
third of a table. Every column has nulls, and the pools include each rule's boundary cases.
"""

from __future__ import annotations

import random
from datetime import date, datetime

from tests.support import ADDRESS_CSV_HEADER, Rows

CUSTOMER_IDS = [*range(1, 41), -5, 0, 2**62]
NAMES = [
    "Ana Lim",
    "ana  lim",
    "Ana Lin",
    "Anna Lin",
    "Anna Linn",
    " ANA\tLIM ",
    "Ána Lim",
    "Budi",
    "Budy",
    "A",
    "B",
    "",
    " ",
    "PT Maju",
    "pt maju",
    "PT. Maju",
    "PTMaju",
    " PT Maju",
    "PT",
    "CV\tMaju",
    "UD ",
    "Koperasi Maju",
    "YAYASAN Maju",
    "青岚",
    "青🏠",
    "N" * 100,
    "N" * 101,
]
BIRTH_DATES = [
    "1990-02-03",
    "1990/02/03",
    "03/02/1990",
    " 1990-02-03\t",
    "1990-2-3",
    "3/2/1990",
    "12/25/1995",
    "1996-02-29",
    "2001-02-30",
    "1900-01-01",
    " 1900-01-01",
    "01/01/1900",
    "0000-01-01",
    "0001-01-01",
    "2030-06-01",
    "1990-13-01",
    "1990-02-03\n",
    "١٩٩٠-٠٢-٠٣",
    "3 Feb 1990",
    "",
    "  ",
    "x" * 21,
]
VINS = [
    *[f"VIN{number:03}" for number in range(30)],
    "vin001",
    " VIN002",
    "VÍN003",
    "VIN0001",
    "VIN01",
    "IVN004",
    "",
    " ",
    "-",
    "V" * 20,
    "V" * 21,
]
UNSOLD_VINS = [
    "VIN0O5",
    "vin006 ",
    "VIN1",
    "VIN0000",
    "VIN00",
    "VIŃ007",
    "UNKNOWN",
    "\t",
    "X",
]
MODELS = [
    "ALTO",
    "ALTO",
    "BORA",
    "BORA",
    "alto",
    "ALTO ",
    "ÁLTO",
    "A\u0301LTO",
    "",
    "M" * 50,
    "M" * 51,
]
PRICES = [
    "99.999.999",
    "100.000.000",
    "249.999.999",
    "250.000.000",
    "399.999.999",
    "400.000.000",
    " 300.000.000 ",
    "\t300.000.000",
    ". 7",
    "300,000,000",
    "1.000,50",
    "+5",
    "-150.000.000",
    "0",
    "007",
    "Rp 1.000",
    "1e3",
    "1_000",
    "",
    "...",
    "5\n",
    "9" * 20,
    "1" * 16,
    "0" * 21,
]
DAYS = [
    date(year, month, day)
    for year in (2022, 2024, 2025, 2026)
    for month, day in ((1, 1), (2, 25), (2, 28), (3, 1), (3, 4), (12, 30), (12, 31))
]
TIMES = [
    datetime(2022, 1, 1),
    datetime(2024, 2, 28, 23, 59, 59, 999000),
    datetime(2024, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 12, 31, 8, 0, 0, 123456),
    datetime(2026, 11, 30, 23, 59, 59),
    datetime(2026, 12, 1),
    datetime(2026, 12, 31, 12),
]
STREETS = [
    "Jl. Satu 1",
    "jl.  satu 1 ",
    "Jl. Dua, RT 2",
    "Jl. Tiga\nLt. 2",
    "-",
    "12",
    "",
    " ",
    "S" * 520,
]
CITIES = [
    "Jakarta Pusat",
    "JAKARTA PUSAT",
    " jakarta pusat",
    "Jakarta Pust",
    "bau-BAU",
    "Bau Bau",
    "Baubau",
    "ma'rang\xa0",
    "BÉLA",
    "bela",
    "Bola",
    "Bx",
    "3rd town",
    "",
    "\u3000",
]
PROVINCES = [
    "DKI JAKARTA",
    "Dki Jakarta",
    "jawa barat",
    "jawa barat ",
    "D.I. UTARA",
    "",
    "Nowhere",
]
PLACES = [
    ("Jakarta Pusat", "DKI Jakarta"),
    ("Bau-Bau", "Jawa Barat"),
    ("Bau-Bau", "D.I. Utara"),
    ("BAU-BAU", "Jawa Barat"),
    ("Ma'Rang", "Jawa Barat"),
    ("Béla", "Jawa Barat"),
    ("Bila", "DKI Jakarta"),
    ("Bila", "DKI Jakarta"),
    ("Y", "DKI Jakarta"),
]

HEADERS = {
    "customer_address_20260101.csv": ADDRESS_CSV_HEADER,
    "customer_address_20260102.csv": "\ufeffcreated_at,province,city,address,customer_id,id",
    "customer_address_20260103.csv": '"id","a, ""b""","customer_id",address,city,province,created_at,id',
    "customer_address_20260104.CSV": ADDRESS_CSV_HEADER,
    "customer_address_20260105.csv": "id,customer_id,address, city,Province,created_at",
    "customer_address_20260107.csv": ADDRESS_CSV_HEADER + ",",
    "customer_address_20260108.csv": None,
    "customer_address_20250230.csv": ADDRESS_CSV_HEADER,
    "customer_address_.csv": ADDRESS_CSV_HEADER,
    "customer_address_a b+c%20[1]{é},*.csv": ADDRESS_CSV_HEADER,
    "customer_address_blank.csv": "",
    "other_20260101.csv": ADDRESS_CSV_HEADER,
}
FILES_WITHOUT_RECORDS = {
    "customer_address_20251231.csv": ADDRESS_CSV_HEADER,
    "customer_address_void.csv": None,
}
FIELDS = {
    "id": [
        *map(str, range(25)),
        "+3",
        "007",
        "",
        "NA",
        '"NULL"',
        " 1",
        "1.0",
        str(2**63),
        str(-(2**63)),
    ],
    "customer_id": [*map(str, range(1, 20)), '"2"', "", "#N/A N/A", "C7"],
    "address": [
        "Jl. Satu 1",
        '"Jl. Dua, RT 2"',
        '"Jl. ""Tiga""\n\nLt. 2,\n"',
        "back\\",
        '"back\\"',
        " ",
        '""',
        "None",
        " NA",
        '"' + "long, " * 600 + '"',
        "🏠" * 300,
        "#1",
    ],
    "city": ["JAKARTA PUSAT", "\tbau-BAU ", '"ma\'rang"', "nan", "", "c" * 120],
    "province": ["dki jakarta", "D.I. UTARA\u3000", "n/a", "  "],
    "created_at": [
        *["2026-01-01 08:00:00", "2026-01-01 08:00:00.120", '"2022-01-01 00:00:00"']
        * 4,
        "",
        "null",
        "2026-02-30 08:00:00",
        "2026-01-01",
        "2026-01-01 24:00:00",
        "2026-01-01 08:00:00.1",
        "0000-01-01 00:00:00",
        "2026-01-01 23:59:60",
    ],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: list) -> Rows:
        rows = [
            {
                column: None if rng.random() < 0.06 else rng.choice(pool)
                for column, pool in pools.items()
            }
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    def with_hot_key(pool: list) -> list:
        return pool + pool[:1] * (len(pool) // 2)

    customers = generate_rows(
        len(CUSTOMER_IDS) + 150, name=NAMES, dob=BIRTH_DATES, created_at=TIMES
    )
    ids = [*CUSTOMER_IDS, *range(1000, 1000 + len(customers))]
    skewed_customer_ids = with_hot_key([*CUSTOMER_IDS, 999])
    files = HEADERS | FILES_WITHOUT_RECORDS
    sales = generate_rows(
        500,
        vin=VINS + [f"ONE{n}" for n in range(300)],
        customer_id=skewed_customer_ids,
        model=MODELS,
        invoice_date=DAYS,
        price=PRICES,
        created_at=TIMES,
    )
    reviews = [
        sale | {"is_double_entry": rng.choice([0, 1, None])}
        for sale in rng.choices(sales, k=300)
    ]
    return {
        "customers_raw": [
            row | {"id": key} for row, key in zip(customers, ids, strict=False)
        ],
        "sales_raw": sales,
        "after_sales_raw": generate_rows(
            900,
            service_ticket=[*map(str, range(300)), "", "T" * 21],
            vin=with_hot_key(VINS + UNSOLD_VINS),
            customer_id=skewed_customer_ids,
            model=MODELS,
            service_date=DAYS,
            service_type=["PM", "pm ", "GR", "\tBP", "PM+GR", "", "t" * 11],
            created_at=TIMES,
        ),
        "customer_addresses_raw": generate_rows(
            150,
            id=list(range(20)),
            customer_id=with_hot_key(CUSTOMER_IDS[:30]),
            address=STREETS,
            city=CITIES,
            province=PROVINCES,
            created_at=TIMES,
            ingested_at=TIMES,
            source_file=[*files, "customer_address_20260106.csv"],
        ),
        "address_files": [
            {"file_name": name, "header_line": header, "arrived_at": rng.choice(TIMES)}
            for name, header in files.items()
        ],
        "address_file_records": [
            {
                "record_id": record_id,
                "file_name": name,
                "record_text": _random_csv_record(
                    rng, HEADERS[name] or ADDRESS_CSV_HEADER
                ),
            }
            for record_id in rng.sample(range(-100, 10_000), 600)
            for name in [rng.choice(with_hot_key(list(HEADERS)))]
        ],
        "place_names": [
            {"city": city, "province": province} for city, province in PLACES
        ],
        "duplicate_reviews": [
            row | {"review_id": review_id} for review_id, row in enumerate(reviews)
        ],
    }


def _random_csv_record(rng: random.Random, header: str) -> str:
    columns = (
        header.lstrip("\ufeff")
        .replace('"a, ""b"""', "note")
        .replace('"', "")
        .split(",")
    )
    fields = [rng.choice(FIELDS.get(column, ["x", '"y,\nz"'])) for column in columns]
    return ",".join(
        rng.choice([fields] * 12 + [fields[:3], [*fields, ""], [*fields, "x"], []])
    )
