"""Customer identity resolution and networks of customers who share vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.text import empty_to_null, normalize_lower_collapsed
from forecourt.operators.edits import half_blocking_keys, explode_wildcard_keys
from forecourt.operators.graph import connected_components
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import union_by_name
from forecourt.operators.skew import with_accurate_size
from forecourt.rules import LENIENT
from forecourt.sources.scratch import materialize


def build_identity_clusters(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each customer's ``master_id`` (the minimum id in their cluster) and ``cluster_size``.

    Two records are linked if their names are within one edit and they share a birth date or an
    address. Records that all match each other are linked to their minimum id rather than pairwise.
    """
    candidates = _filter_match_candidates(
        _extract_match_attributes(customers, addresses)
    )
    name_groups = candidates.groupBy("trait", "name").agg(F.min("id").alias("first_id"))
    exact_edges = lookup_join(
        candidates, name_groups, ["trait", "name"], "inner"
    ).select("id", "first_id")
    # Each name has many keys, so shuffle them as 128-bit hashes. A window partition holds only
    # distinct names, so its size is bounded by the alphabet size.
    key_hashes = [F.xxhash64(F.lit(seed), "slot", "trait", "rest") for seed in (0, 1)]
    min_match_id = F.min("first_id").over(Window.partitionBy(*key_hashes))
    fuzzy_edges = explode_wildcard_keys(name_groups, "name").select(
        "first_id", min_match_id
    )

    clusters = connected_components(exact_edges.union(fuzzy_edges))
    return customers.join(clusters, F.col("id") == F.col("node"), "left").select(
        "id",
        F.coalesce("component", "id").alias("master_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def _extract_match_attributes(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return ``id``, normalised ``name`` and a ``trait`` for each customer birth date and address."""
    normalised = customers.select(
        "id", empty_to_null(normalize_lower_collapsed("name")).alias("name"), "dob"
    )
    dob_attrs = normalised.select(
        "id", "name", LENIENT.birth_date().cast("string").alias("trait")
    )
    # Normalised text has no newlines, so an address key cannot collide with another address or a date.
    address_key = F.concat(
        normalize_lower_collapsed("address"),
        F.lit("\n"),
        empty_to_null(normalize_lower_collapsed("city")),
    )
    customer_addresses = addresses.select(
        F.col("customer_id").alias("id"), "address", "city"
    )
    address_attrs = customer_addresses.filter(F.col("address").rlike(r"\p{L}")).select(
        "id", address_key.alias("trait")
    )
    address_attrs = lookup_join(
        address_attrs,
        normalised.drop("dob"),
        ["id"],
        "inner",
        skew_from=customer_addresses,
    )
    return materialize(union_by_name([dob_attrs, address_attrs])).dropna()


def _filter_match_candidates(attributes: DataFrame) -> DataFrame:
    """Keep the few rows that share a blocking key (trait and half the name) with another customer."""
    keyed = attributes.withColumn(
        "half", F.explode(half_blocking_keys("name", "trait"))
    )
    blocks = keyed.groupBy("half").agg((F.min("id") < F.max("id")).alias("is_shared"))
    candidates = lookup_join(
        keyed,
        with_accurate_size(blocks.filter("is_shared").select("half")),
        ["half"],
        "left_semi",
    )
    return materialize(candidates.drop("half").distinct())


def build_vehicle_networks(sales: DataFrame, tickets: DataFrame) -> DataFrame:
    """Group customers who are transitively linked by buying or servicing the same sold vehicles."""
    vehicle_customers = union_by_name(
        [
            sales.select("vin", "customer_id", F.lit(True).alias("is_sold")),
            tickets.select("vin", "customer_id", F.lit(False).alias("is_sold")),
        ]
    )
    # Link a vehicle's customers to their minimum id (the anchor), and count the vehicle under that id.
    vehicles = materialize(
        vehicle_customers.dropna(subset="vin")
        .groupBy("vin")
        .agg(
            F.min("customer_id").alias("anchor"),
            (F.min("customer_id") < F.max("customer_id")).alias("is_shared"),
            F.bool_or("is_sold").alias("has_sale"),
        )
        .filter(F.col("has_sale") & F.isnotnull("anchor"))
    )
    edges = lookup_join(
        vehicle_customers,
        with_accurate_size(vehicles.filter("is_shared").select("vin", "anchor")),
        ["vin"],
        "inner",
    )
    components = connected_components(edges.select("customer_id", "anchor"))

    network_id = F.min(F.coalesce("component", "node"))
    members = materialize(
        union_by_name(
            [vehicles.select(F.col("anchor").alias("node"), "has_sale"), components]
        )
        .groupBy(F.col("node").alias("customer_id"))
        .agg(network_id.alias("network_id"), F.count("has_sale").alias("vehicles"))
    )
    network_sizes = members.groupBy("network_id").agg(
        F.count("*").alias("network_customers"),
        F.sum("vehicles").alias("network_vehicles"),
    )
    return lookup_join(members.drop("vehicles"), network_sizes, ["network_id"])
