"""Streaming tables for service tickets. There is no watermark, so late-arriving tickets are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.rows import max_row_per_key, union_by_name
from forecourt.plans.service import compute_vehicle_priorities
from forecourt.schemas import TICKETS_RAW
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import LiveTable

SERVICE_PRIORITIES = LiveTable("service_priorities", ("periode", "vin"))
ORPHAN_VEHICLES = LiveTable("orphan_vehicles", ("vin",))
CURRENT_TICKETS = LiveTable("current_tickets", ("service_ticket",))
UNNUMBERED_TICKETS = "unnumbered_tickets"

# Deduplication order: of a ticket's records, the one that sorts highest by these columns is current.
_TICKET_ORDER = (
    "created_at",
    "service_date",
    "vin",
    "customer_id",
    "model",
    "service_type",
)


def follow_priorities(
    warehouse: Warehouse, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SERVICE_PRIORITIES``: each vehicle's service count and priority per year."""
    return SERVICE_PRIORITIES.follow(
        warehouse, compute_vehicle_priorities(tickets), every
    )


def follow_orphans(
    warehouse: Warehouse, tickets: DataFrame, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ORPHAN_VEHICLES``: serviced vehicles with no matching sale, removed once the sale arrives.

    Aggregating the union of both streams keeps one state row per VIN; a join would retain every ticket.
    """
    events = union_by_name(
        [
            tickets.select("vin", "service_date", F.lit(False).alias("is_sale")),
            sales.select("vin", F.lit(True).alias("is_sale")),
        ]
    )
    vehicles = (
        events.dropna(subset="vin")
        .groupBy("vin")
        .agg(
            F.count_if(~F.col("is_sale")).alias("ticket_rows"),
            F.min("service_date").alias("first_visit"),
            F.max("service_date").alias("last_visit"),
            F.bool_or("is_sale").alias("is_deleted"),
        )
    )
    return ORPHAN_VEHICLES.follow(
        warehouse, vehicles.filter(F.col("ticket_rows") > 0), every
    )


def follow_tickets(
    warehouse: Warehouse, tickets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``CURRENT_TICKETS``: the latest record per ticket. Null-key rows go to ``UNNUMBERED_TICKETS``."""
    has_null_key = F.isnull("service_ticket")
    latest_tickets = max_row_per_key(
        tickets.filter(~has_null_key),
        ["service_ticket"],
        _TICKET_ORDER,
        F.count("*").alias("deliveries"),
    )
    updates = union_by_name(
        [
            latest_tickets.select(*TICKETS_RAW.columns, "deliveries"),
            tickets.filter(has_null_key),
        ]
    )
    return CURRENT_TICKETS.follow(
        warehouse, updates, every, keyless_table=UNNUMBERED_TICKETS
    )
