"""Jobs that resolve duplicate sales, duplicate customers and tickets orphaned by late-arriving sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import flag
from forecourt.matching.customers import build_identity_clusters
from forecourt.operators.joins import lookup_join
from forecourt.plans.sales import get_dropped_duplicates, deduplicate_sales
from forecourt.schemas import TICKETS_RAW
from forecourt.sources.warehouse import Warehouse

SURVIVING_SALES = "sales_surviving"
DROPPED_ENTRIES = "sales_dropped_entries"
MASTER_IDS = "customer_master_ids"
FLAGGED_TICKETS = "after_sales_flagged"


def remove_double_entries(warehouse: Warehouse) -> None:
    """Publish deduplicated sales and an audit table of the dropped duplicates."""
    sales = warehouse.read("sales_raw")
    deduplicated = warehouse.write(SURVIVING_SALES, deduplicate_sales(sales))
    warehouse.replace(
        DROPPED_ENTRIES,
        get_dropped_duplicates(sales, deduplicated.read(warehouse.spark)),
    )
    warehouse.replace(SURVIVING_SALES, deduplicated.drop("price_text"))


def refresh_master_ids(warehouse: Warehouse) -> None:
    """Publish the mapping from each customer id to its master id, the first id of the same customer."""
    customers = warehouse.read("customers_raw")
    addresses = warehouse.read("customer_addresses_raw")
    warehouse.replace(MASTER_IDS, build_identity_clusters(customers, addresses))


def flag_tickets_as_entered(warehouse: Warehouse) -> None:
    """Publish all tickets with their orphan flag as of ticket creation."""
    tickets = _with_first_sale(
        warehouse.read("after_sales_raw"), warehouse.read("sales_raw")
    )
    was_orphan = F.isnull("is_sold") | (F.col("known_at") > F.col("created_at"))
    flagged = tickets.select(
        *TICKETS_RAW.columns,
        flag(was_orphan).alias("is_orphan_vin"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
    )
    # Write orphans to separate files so that a recheck can skip the rest using file statistics.
    matched, orphans = warehouse.write_split(
        FLAGGED_TICKETS, flagged, F.col("is_orphan_vin") == 1
    )
    warehouse.replace(FLAGGED_TICKETS, matched + orphans)


def recheck_orphans(warehouse: Warehouse) -> DataFrame:
    """Clear the orphan flag on tickets whose sale has since arrived; only orphans are rewritten.

    Returns the resolved tickets with their resolution time and the number of days they were orphaned.
    """
    tickets = warehouse.read(FLAGGED_TICKETS)
    orphans = _with_first_sale(
        tickets.filter(F.col("is_orphan_vin") == 1), warehouse.read("sales_raw")
    )
    rechecked = orphans.withColumns(
        {"is_orphan_vin": flag(F.isnull("is_sold")), "resolved_at": F.col("known_at")}
    )
    write_result = warehouse.write(FLAGGED_TICKETS, rechecked.select(tickets.columns))
    warehouse.replace_where(FLAGGED_TICKETS, write_result, "is_orphan_vin", [1])

    resolved = write_result.read(warehouse.spark).filter(F.col("is_orphan_vin") == 0)
    days_orphaned = F.datediff("resolved_at", "created_at").alias("days_orphaned")
    return resolved.select(
        "service_ticket", "vin", "created_at", "resolved_at", days_orphaned
    )


def _with_first_sale(tickets: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``is_sold`` and ``known_at``; a sale with a null ``created_at`` is treated as always known."""
    known_at = F.when(F.bool_and(F.isnotnull("created_at")), F.min("created_at"))
    first_sales = sales.groupBy("vin").agg(
        known_at.alias("known_at"), F.lit(True).alias("is_sold")
    )
    return lookup_join(tickets, first_sales, ["vin"])
