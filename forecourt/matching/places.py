"""Match cities and provinces against the dealer's reference list of places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import (
    normalize_lower,
    empty_to_null,
    normalize_place_name,
)
from forecourt.operators.edits import fuzzy_match_dictionary
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import with_accurate_size

MAX_CITY_EDITS = 2


def standardise_places(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Apply canonical spellings and add a ``status`` for unknown names and city/province mismatches."""
    join_keys = {
        f"{column}_form": normalize_lower(column) for column in ("city", "province")
    }
    places = places.withColumns(join_keys)
    source = enriched = addresses.select(
        "id", "customer_id", "city", "province"
    ).withColumns(join_keys)
    for column in ("city", "province"):
        canonical_names = places.groupBy(f"{column}_form").agg(
            F.min(column).alias(f"listed_{column}")
        )
        enriched = lookup_join(
            enriched, canonical_names, [f"{column}_form"], skew_from=source
        )
    valid_pairs = places.select(
        *join_keys, F.lit(True).alias("is_listed_pair")
    ).distinct()
    status = (
        F.when(F.isnull("listed_city"), "unknown_city")
        .when(F.isnull("listed_province"), "unknown_province")
        .when(F.isnull("is_listed_pair"), "wrong_province")
        .otherwise("ok")
    )
    return lookup_join(enriched, valid_pairs, list(join_keys), skew_from=source).select(
        "id",
        "customer_id",
        F.coalesce("listed_city", normalize_place_name("city")).alias("city"),
        F.coalesce("listed_province", normalize_place_name("province")).alias(
            "province"
        ),
        status.alias("status"),
    )


def suggest_cities(
    addresses: DataFrame, places: DataFrame, max_edits: int = MAX_CITY_EDITS
) -> DataFrame:
    """Return each unmatched city spelling with the nearest reference city within ``max_edits``, if any."""
    normalised_city = empty_to_null(normalize_lower("city"))
    cities = places.select("city", normalised_city.alias("entry")).dropna().distinct()
    unmatched = with_accurate_size(
        addresses.groupBy(normalised_city.alias("text"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
        .join(cities, F.col("text") == F.col("entry"), "left_anti")
    )
    min_distance = F.min("distance").over(Window.partitionBy("text"))
    nearest = (
        fuzzy_match_dictionary(unmatched, cities, max_edits)
        .withColumn("is_nearest", F.col("distance") == min_distance)
        .filter("is_nearest")
        .groupBy("text", "distance")
        .agg(
            F.min("city").alias("suggested_city"),
            F.count("*").cast("int").alias("tied_cities"),
        )
    )
    return unmatched.join(nearest, "text", "left").select(
        F.col("text").alias("spelling"),
        "row_count",
        "suggested_city",
        "distance",
        F.coalesce("tied_cities", F.lit(0)).alias("tied_cities"),
    )
