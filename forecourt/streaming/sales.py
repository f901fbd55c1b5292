"""Streaming tables for the sales feed. There is no watermark, so late-arriving sales are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import month_label, month_start
from forecourt.operators.rows import union_by_name
from forecourt.rules import DUPLICATE_KEY, STRICT, price_class
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.sinks import LiveTable, start_stream

SALES_QUALITY = LiveTable("sales_feed_quality", ("entry_date",))
LIVE_SALES_SUMMARY = "live_sales_summary"

_METRIC_COLUMNS = ("rows", "priced_rows", "amount")


def follow_quality(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``SALES_QUALITY``: counts of unparseable prices, incomplete rows and late rows per entry date.

    A row is late if it was invoiced in an earlier month, which has already been reported.
    """
    entry_date = F.col("created_at").cast("date")
    null_checks = [F.isnull(column) for column in ("vin", *DUPLICATE_KEY, "price")]
    daily_metrics = (
        sales.dropna(subset="created_at")
        .groupBy(entry_date.alias("entry_date"))
        .agg(
            F.count("*").alias("sale_rows"),
            (F.count("price") - F.count(STRICT.price())).alias("unreadable_prices"),
            F.count_if(F.greatest(*null_checks)).alias("incomplete_rows"),
            F.count_if(F.col("invoice_date") < month_start(entry_date)).alias(
                "late_rows"
            ),
        )
    )
    return SALES_QUALITY.follow(warehouse, daily_metrics, every)


def follow_summary(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LIVE_SALES_SUMMARY``, retracting a sale's revenue when a duplicate arrives.

    The streaming state holds running totals per duplicate key. Each micro-batch contains the updated
    totals and its new sales, and subtracting the sales gives the previous totals. This identifies which
    sales to add or retract without rescanning earlier ones.
    """
    price = STRICT.price()
    new_sales = sales.dropna(subset=["model", "invoice_date"]).select(
        *DUPLICATE_KEY,
        F.lit(1).alias("rows"),
        price.isNotNull().cast("int").alias("priced_rows"),
        # Use decimal so that the prices of a large duplicate group can safely sum beyond 64 bits.
        F.coalesce(price, F.lit(0)).cast("decimal(28, 0)").alias("amount"),
    )
    running_totals = new_sales.groupBy(*DUPLICATE_KEY).agg(
        *[F.sum(name).alias(f"all_{name}") for name in _METRIC_COLUMNS]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary = (
            union_by_name(
                [warehouse.read(LIVE_SALES_SUMMARY), _compute_sales_deltas(batch_df)]
            )
            .groupBy("periode", "class", "model")
            .agg(F.sum("units").alias("units"), F.sum("total").alias("total"))
        )
        warehouse.replace(
            LIVE_SALES_SUMMARY, summary.filter(F.col("units") > 0), batch_id
        )

    updates = union_by_name([running_totals, new_sales])
    warehouse.create_if_absent(
        LIVE_SALES_SUMMARY, _compute_sales_deltas(updates).schema
    )
    return start_stream(warehouse, LIVE_SALES_SUMMARY, updates, process_batch, every)


def _compute_sales_deltas(batch_df: DataFrame) -> DataFrame:
    """Return a micro-batch's deltas: +1 unit per newly counted sale and -1 per retracted sale."""
    metrics_by_key = batch_df.groupBy(*DUPLICATE_KEY).agg(
        F.struct(*[F.max(f"all_{name}").alias(name) for name in _METRIC_COLUMNS]).alias(
            "after"
        ),
        F.struct(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS]).alias(
            "arrived"
        ),
    )
    running_totals = F.col("after")
    batch_totals = F.col("arrived")

    def build_delta(
        units: int, row_count: Column, priced_count: Column, amount: Column
    ) -> Column:
        price = F.when((row_count == 1) & (priced_count == 1), amount.cast("long"))
        return F.struct(F.lit(units).cast("long").alias("units"), price.alias("price"))

    deltas = F.array(
        build_delta(1, *[running_totals[name] for name in _METRIC_COLUMNS]),
        build_delta(
            -1, *[running_totals[name] - batch_totals[name] for name in _METRIC_COLUMNS]
        ),
    )
    return (
        metrics_by_key.select("model", "invoice_date", F.inline(deltas))
        .dropna(subset="price")
        .select(
            month_label("invoice_date").alias("periode"),
            price_class().alias("class"),
            "model",
            "units",
            (F.col("units") * F.col("price")).alias("total"),
        )
    )
