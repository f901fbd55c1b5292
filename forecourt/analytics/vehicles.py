"""Vehicle reports on service history, priority transitions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start, year_label
from forecourt.functions.text import normalize_upper
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.plans.service import count_yearly_services
from forecourt.rules import service_priority

# Periodic maintenance, general repair, body paint.
SERVICE_TYPES = ("PM", "GR", "BP")
OWNERSHIP_YEAR_DAYS = 365


def build_vehicle_register(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Summarize sales, visits by type and the longest gap between visits for each sold or serviced vehicle.

    Gaps are computed on one row per VIN and day, so window partitions stay small even for placeholder VINs.
    """
    events = union_by_name(
        [
            sales.select("vin", "invoice_date", F.lit(True).alias("is_sale")),
            tickets.select(
                "vin",
                "service_date",
                normalize_upper("service_type").alias("kind"),
                F.lit(False).alias("is_sale"),
            ),
        ]
    )
    count_conditions = {"ticket_rows": ~F.col("is_sale")} | {
        f"{service_type.lower()}_rows": F.col("kind") == service_type
        for service_type in SERVICE_TYPES
    }
    daily_stats = (
        events.dropna(subset="vin")
        .groupBy("vin", "service_date")
        .agg(
            F.count_if("is_sale").alias("sale_rows"),
            F.min("invoice_date").alias("first_sold"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    previous_visit = F.lag("service_date").over(
        Window.partitionBy("vin").orderBy("service_date")
    )
    return (
        daily_stats.withColumn("gap", F.datediff("service_date", previous_visit))
        .groupBy("vin")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.min("first_sold").alias("first_sold"),
            *[F.sum(name).alias(name) for name in count_conditions],
            F.count("service_date").alias("visit_days"),
            F.min("service_date").alias("first_visit"),
            F.max("service_date").alias("last_visit"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def priority_transitions(tickets: DataFrame) -> DataFrame:
    """Count vehicles by year-over-year priority transition; NONE marks a year with no visits."""
    visits = tickets.dropna(subset=["service_ticket", "vin", "service_date"])
    year = F.col("year")
    service_count = F.col("count_service")
    zero = F.lit(0).cast("long")
    # Each yearly count is the "after" value of that year's transition and the "before" value of the next.
    transition_rows = F.array(
        F.struct(
            year.alias("year"), zero.alias("before"), service_count.alias("after")
        ),
        F.struct(
            (year + 1).alias("year"), service_count.alias("before"), zero.alias("after")
        ),
    )
    transitions = (
        count_yearly_services(visits, ["vin"])
        .select("vin", F.inline(transition_rows))
        .groupBy("vin", "year")
        .agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    )
    priority_columns = [
        F.when(F.col(count_column) == 0, "NONE")
        .otherwise(service_priority(count_column))
        .alias(name)
        for count_column, name in (
            ("before", "from_priority"),
            ("after", "to_priority"),
        )
    ]
    min_year, max_year = (
        visits.agg(F.year(agg_fn("service_date"))).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        transitions.filter((year > min_year) & (year <= max_year))
        .groupBy(year_label(year).alias("periode"), *priority_columns)
        .agg(F.count("*").alias("vehicles"))
    )


def retention_cohorts(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute the share of vehicles serviced in each ownership year, by cohort (month of first sale)."""
    first_sales = (
        sales.dropna(subset=["vin", "invoice_date"])
        .groupBy("vin")
        .agg(F.min("invoice_date").alias("sold_on"))
    )
    cohort = month_start("sold_on").alias("cohort")
    cohort_sizes = first_sales.groupBy(cohort).agg(
        F.count("*").alias("cohort_vehicles")
    )

    days_owned = F.datediff("service_date", "sold_on")
    ownership_year = (F.floor(days_owned / OWNERSHIP_YEAR_DAYS) + 1).cast("int")
    serviced_counts = (
        lookup_join(
            tickets.select("vin", "service_date"), first_sales, ["vin"], "inner"
        )
        .filter(days_owned >= 0)
        .groupBy(cohort, ownership_year.alias("ownership_year"))
        .agg(F.count_distinct("vin").alias("serviced_vehicles"))
    )
    return serviced_counts.join(cohort_sizes, "cohort").select(
        month_label("cohort").alias("cohort"),
        "ownership_year",
        "cohort_vehicles",
        "serviced_vehicles",
        (F.col("serviced_vehicles") / F.col("cohort_vehicles")).alias("retention"),
    )
