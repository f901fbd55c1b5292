"""Synthetic dealership data, small enough to compute the expected marts by hand."""

from datetime import date, datetime

DEFAULT_CREATED_AT = datetime(2025, 9, 1)


def make_sale(
    vin, customer_id, model, invoice_date, price, created_at=DEFAULT_CREATED_AT
):
    return {
        "vin": vin,
        "customer_id": customer_id,
        "model": model,
        "invoice_date": invoice_date and date.fromisoformat(invoice_date),
        "price": price,
        "created_at": created_at,
    }


def make_ticket(
    service_ticket, vin, customer_id, service_date, created_at=DEFAULT_CREATED_AT
):
    return {
        "service_ticket": service_ticket,
        "vin": vin,
        "customer_id": customer_id,
        "service_date": service_date and date.fromisoformat(service_date),
        "created_at": created_at,
    }


def make_address(
    address_id, customer_id, street, city, province, created_at=None, source_file=None
):
    return {
        "id": address_id,
        "customer_id": customer_id,
        "address": street,
        "city": city,
        "province": province,
        "created_at": created_at,
        "source_file": source_file,
    }


TABLES = {
    "customers_raw": [
        {"id": 1, "name": "Sari", "dob": "1991-07-05"},
        {"id": 2, "name": "Wira", "dob": "21/02/1984"},
        {"id": 3, "name": "Tono", "dob": "1900-01-01"},
        {"id": 4, "name": "CV Laju", "dob": None},
    ],
    "sales_raw": [
        make_sale("CAR1", 1, "ALTO", "2025-02-03", "180.000.000"),
        make_sale("CAR2", 2, "BORA", "2025-02-20", "410.000.000"),
        make_sale("CAR3", 1, "BORA", "2025-02-21", "420.000.000"),
        make_sale("CAR4", 4, "ALTO", "2025-06-09", "185.000.000"),
        make_sale("CAR5", 4, "ALTO", "2025-06-09", "185.000.000"),
    ],
    "after_sales_raw": [
        make_ticket("T1", "CAR1", 1, "2025-08-01"),
        make_ticket("T2", "ELSEWHERE", 3, "2026-01-10"),
        *[
            make_ticket(f"T{month}", "CAR2", 2, f"2025-0{month}-25")
            for month in range(3, 8)
        ],
    ],
}

ADDRESS_RECORDS = (
    '1,1,"Jl. Satu, RT 4",JAKARTA TIMUR,DKI JAKARTA,2026-02-01 09:00:00.500',
    "2,2,Jl. Dua,bandung barat,JAWA BARAT,2026-02-01 09:30:00",
)

EXPECTED_SALES_SUMMARY = [
    ("2025-02", "HIGH", "BORA", 830_000_000),
    ("2025-02", "LOW", "ALTO", 180_000_000),
]

EXPECTED_ACTIVITY = [
    ("2025", "CAR2", "Wira", "Jl. Dua, Bandung barat, Jawa Barat", 5, "MED"),
    ("2025", "CAR1", "Sari", "Jl. Satu, RT 4, Jakarta Timur, DKI Jakarta", 1, "LOW"),
    ("2026", "ELSEWHERE", "Tono", "", 1, "LOW"),
]
