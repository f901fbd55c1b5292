"""Incrementally update published marts with the raw rows entered since a cutoff.

Updates are not append-only: a duplicate removes the matching sale's revenue, and a new address or a
resale changes a vehicle's earlier years. The affected months or vehicles are therefore recomputed and
diffed against the stored rows. Only the differences are applied, so updates are idempotent.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.conditions import isin_null_safe
from forecourt.functions.dates import (
    in_months,
    timestamp_ntz_literal,
    month_label,
    month_start,
    run_timestamp,
)
from forecourt.jobs.checked import rejected_table_name, write_validated
from forecourt.jobs.marts import refresh_marts, rows_from_raw
from forecourt.operators.constraints import broken_rules
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import diff_rows, union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.plans.sales import get_revenue_sales, build_sales_summary
from forecourt.plans.service import build_activity_from_raw
from forecourt.schemas import ACTIVITY_MART, SALES_MART, Table
from forecourt.sources.scratch import materialize
from forecourt.sources.warehouse import Warehouse


def latest_entry_month(df: DataFrame) -> datetime:
    """Return the start of the latest ``created_at`` month, or ``datetime.max`` if there are no timestamps."""
    month = df.agg(month_start(F.max("created_at").cast("date"))).first()[0]
    return datetime.combine(month, time.min) if month else datetime.max


def publish_as_of(warehouse: Warehouse, mart: Table, cutoff: datetime) -> None:
    """Publish a mart from the raw rows whose entry timestamp is before the cutoff or null."""

    def read_before_cutoff(name: str) -> DataFrame:
        return warehouse.read(name).filter(~_is_entered_since(name, cutoff))

    refresh_marts(
        warehouse, [mart], lambda table, _: rows_from_raw(table, read_before_cutoff)
    )


def update_sales_mart(
    warehouse: Warehouse, since: datetime, now: datetime | None = None
) -> DataFrame:
    """Merge sales entered at or after ``since`` into the sales mart, rewriting only the affected months.

    Returns each changed group with ``old_total``, ``new_total`` and an ``outcome``. Groups that violate
    the mart's constraints are treated as absent.
    """
    sales = warehouse.read("sales_raw")
    month = month_start("invoice_date")
    affected_months = (
        sales.filter(_is_entered_since("sales_raw", since))
        .select(month.alias("month"))
        .distinct()
    )
    month_labels = dict(affected_months.select("month", month_label("month")).collect())

    recomputed = build_sales_summary(
        get_revenue_sales(sales.filter(in_months("invoice_date", list(month_labels))))
    )
    stored = _read_stored_rows(warehouse, SALES_MART)
    stale = stored.filter(isin_null_safe(F.col("periode"), list(month_labels.values())))
    changes = _apply_changes(warehouse, SALES_MART, stale, recomputed, now)

    outcome = (
        F.when(F.isnull("old_total"), "inserted")
        .when(F.isnull("new_total"), "deleted")
        .otherwise("updated")
    )
    return (
        changes.filter(broken_rules(SALES_MART) == "")
        .groupBy("periode", "class", "model")
        .agg(
            F.max(F.when(F.col("delta") < 0, F.col("total"))).alias("old_total"),
            F.max(F.when(F.col("delta") > 0, F.col("total"))).alias("new_total"),
        )
        .withColumn("outcome", outcome)
    )


def update_activity_mart(
    warehouse: Warehouse, since: datetime, now: datetime | None = None
) -> DataFrame:
    """Merge tickets, sales, customers and addresses entered at or after ``since`` into the activity mart.

    Returns each changed mart row with ``delta``, the number of copies added or removed.
    """
    read = warehouse.read
    vehicles = _find_affected_vehicles(warehouse, since)

    def filter_affected(df: DataFrame, year: Column) -> DataFrame:
        matched = lookup_join(df, vehicles, ["vin"], "inner", nulls_match=True)
        return matched.filter(
            F.isnull("from_year") | (year >= F.col("from_year"))
        ).drop("from_year")

    # Filter each input to the affected vehicles or their customers before any shuffle.
    tickets = filter_affected(read("after_sales_raw"), F.year("service_date"))
    tickets = materialize(
        tickets.select("service_ticket", "vin", "customer_id", "service_date")
    )
    customer_ids = with_accurate_size(tickets.select("customer_id").distinct())
    recomputed = build_activity_from_raw(
        tickets,
        lookup_join(read("sales_raw"), vehicles, ["vin"], "left_semi"),
        read("customers_raw").join(customer_ids.toDF("id"), "id", "left_semi"),
        lookup_join(
            read("customer_addresses_raw"), customer_ids, ["customer_id"], "left_semi"
        ),
    )
    stale = filter_affected(
        _read_stored_rows(warehouse, ACTIVITY_MART), F.col("periode").cast("int")
    )
    changes = _apply_changes(warehouse, ACTIVITY_MART, stale, recomputed, now)
    published = changes.filter(broken_rules(ACTIVITY_MART) == "")
    return published.select(*ACTIVITY_MART.columns, F.col("delta").cast("int"))


def _is_entered_since(table: str, since: datetime) -> Column:
    entered_at = F.col(
        "ingested_at" if table == "customer_addresses_raw" else "created_at"
    )
    return entered_at.isNotNull() & (entered_at >= timestamp_ntz_literal(since))


def _find_affected_vehicles(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Return each ``vin`` whose mart rows may have changed, starting at ``from_year`` (null means all years).

    A new ticket affects its service year. A new sale affects all years, as does a new registration or
    address for any customer who has a service ticket for the vehicle.
    """

    def read_new(table: str, *columns: str) -> DataFrame:
        return (
            warehouse.read(table)
            .filter(_is_entered_since(table, since))
            .select(*columns)
        )

    customers = read_new("customer_addresses_raw", "customer_id").union(
        read_new("customers_raw", "id")
    )
    visits = warehouse.read("after_sales_raw").select("customer_id", "vin")
    matched = lookup_join(
        visits, with_accurate_size(customers.distinct()), ["customer_id"], "left_semi"
    )
    events = union_by_name(
        [
            read_new("after_sales_raw", "vin", "service_date"),
            read_new("sales_raw", "vin"),
            matched,
        ]
    )
    from_year = F.when(
        F.bool_and(F.isnotnull("service_date")), F.year(F.min("service_date"))
    )
    return materialize(events.groupBy("vin").agg(from_year.alias("from_year")))


def _read_stored_rows(warehouse: Warehouse, mart: Table) -> DataFrame:
    """Return the union of a mart's published and rejected rows."""
    return union_by_name(
        [
            warehouse.read(mart.name),
            warehouse.read(rejected_table_name(mart)).drop("broken_rules"),
        ]
    )


def _apply_changes(
    warehouse: Warehouse,
    mart: Table,
    stale: DataFrame,
    recomputed: DataFrame,
    now: datetime | None,
) -> DataFrame:
    """Replace the ``stale`` stored rows with ``recomputed``. Unchanged rows keep their ``updated_at``."""
    changes = materialize(diff_rows(stale.select(mart.columns), recomputed))
    if periods := [
        row.periode for row in changes.select("periode").distinct().collect()
    ]:
        stored = _read_stored_rows(warehouse, mart).filter(
            isin_null_safe(F.col("periode"), periods)
        )
        changed = changes.select(mart.columns)
        unchanged = lookup_join(
            stored, changed, mart.columns, "left_anti", nulls_match=True
        )
        timestamp_per_copy = F.array_repeat(
            run_timestamp(now), F.col("copies").cast("int")
        )
        added = changes.withColumn("updated_at", F.explode(timestamp_per_copy))
        valid, rejected = write_validated(
            warehouse, mart, union_by_name([unchanged, added.select(unchanged.columns)])
        )
        warehouse.replace_where(rejected_table_name(mart), rejected, "periode", periods)
        warehouse.replace_where(mart.name, valid, "periode", periods)
    return changes
