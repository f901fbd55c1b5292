"""Generate five years of synthetic dealership data, with learnable patterns and noise models should ignore."""

from __future__ import annotations

import random
import string
from datetime import date, datetime, time, timedelta
from itertools import count, product

from tests.support import Rows

# Vehicle model -> (relative sales weight, initial price).
MODELS = {"ALTO": (5, 150_000_000), "BORA": (3, 300_000_000), "CIMA": (2, 900_000_000)}
SALES_BY_MONTH = (12, 10, 18, 9, 12, 14, 16, 17, 13, 13, 15, 22)
SALES_GROWTH = 0.5
PRICE_GROWTH = 1.12
NUM_CUSTOMERS = 2000


def generate_source_tables(last_year: int, seed: int = 0) -> dict[str, Rows]:
    rng, id_counter = random.Random(seed), count()
    start_date = date(last_year - 4, 1, 1)
    end_date = date(last_year, 12, 31)
    sales, tickets, reviews = [], [], []

    def generate_vin() -> str:
        return "".join(rng.choices(string.ascii_uppercase, k=10))

    def generate_sale(day: date) -> dict:
        (model,) = rng.choices(list(MODELS), [weight for weight, _ in MODELS.values()])
        price = (
            MODELS[model][1]
            * PRICE_GROWTH ** ((day - start_date).days / 365)
            * rng.uniform(0.95, 1.05)
        )
        return {
            "vin": generate_vin(),
            "customer_id": rng.randrange(NUM_CUSTOMERS),
            "model": rng.choice([model] * 60 + [f" {model.lower()}", None]),
            "invoice_date": day,
            "price": rng.choice(
                [f"{price:.0f}"] * 30 + [f"{price:.2f}", "350", "-1", "TBD", None]
            ),
            "created_at": datetime.combine(day, time(9)),
        }

    def generate_suspected_duplicate(sale: dict) -> dict:
        is_double_entry = rng.random() < 0.4
        vin = (
            rng.choice([sale["vin"], sale["vin"][:-1], None])
            if is_double_entry
            else generate_vin()
        )
        delay = timedelta(minutes=rng.randrange(2000 if is_double_entry else 90))
        label = rng.choice(
            [int(is_double_entry)] * 18 + [int(not is_double_entry), None]
        )
        reviews.append(sale | {"review_id": next(id_counter), "is_double_entry": label})
        return sale | {"vin": vin, "created_at": sale["created_at"] + delay}

    for year_offset, month in product(range(5), range(1, 13)):
        for _ in range(
            round(SALES_BY_MONTH[month - 1] * (1 + SALES_GROWTH * year_offset))
        ):
            day = date(start_date.year + year_offset, month, rng.randrange(1, 29))
            sale = generate_sale(day)
            sales += (
                [sale, generate_suspected_duplicate(sale)]
                if rng.random() < 0.1
                else [sale]
            )
            visits_per_day = rng.uniform(1, 6) / 365
            while (day := day + timedelta(rng.expovariate(visits_per_day))) <= end_date:
                visit = {
                    "service_ticket": f"T{next(id_counter)}",
                    "vin": sale["vin"],
                    "service_date": day,
                }
                tickets += rng.choice(
                    [[visit]] * 20 + [[visit, visit], [visit | {"vin": None}]]
                )

    names = ["Sari", "Wira", "PT Laju", None]
    return {
        "customers_raw": [
            {"id": key, "name": rng.choice(names)} for key in range(10, NUM_CUSTOMERS)
        ],
        "sales_raw": [
            *sales,
            generate_sale(end_date) | {"model": "NEVER SEEN"},
            {},
            {},
        ],
        "after_sales_raw": [*tickets, {}],
        "duplicate_reviews": reviews,
    }
