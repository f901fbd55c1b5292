"""Tests that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.bloom import build_bloom_filter, filter_definitely_absent
from forecourt.operators.graph import connected_components
from forecourt.operators.joins import as_of_join, fan_out, lookup_join, flag_matches
from forecourt.operators.ordering import lower_median, add_row_number, top_n_per_group
from forecourt.operators.skew import HotKeys, find_frequent_values
from forecourt.sources.scratch import create_small_dataframe
from tests.brute_force import find_components
from tests.support import to_multiset, get_physical_plan, settings

pytestmark = pytest.mark.usefixtures("plans_that_scale")


def make_skewed_df(spark, num_rows, hot_key, value_column):
    """Build a DataFrame in which a third of the rows have the hot key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, hot_key).when(row_id % 6 != 1, row_id % 97)
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), row_id.alias(value_column)
    )


def largest_partition_share(df):
    # Hash all columns so the optimizer cannot eliminate the join being measured.
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_lookup_matches_standard_join(spark, how, nulls_match):
    df = make_skewed_df(spark, 600, 5, "value")
    # The join key has a different type on each side (int here, long in df).
    entries = [(key, f"v{key}") for key in (None, 5, 5, 6, 7, 500)]
    lookup_df = create_small_dataframe(spark, entries, "key int, found string")
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    condition = (
        F.equal_null("key", "other") if nulls_match else F.col("key") == F.col("other")
    )
    salted_df = lookup_join(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert "_slice" in get_physical_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(
        df.join(renamed_df, condition, how).drop("other")
    )


def test_small_lookup_table_is_broadcast(spark):
    plan = get_physical_plan(
        lookup_join(
            make_skewed_df(spark, 10**12, 5, "value"),
            spark.range(10).toDF("key"),
            ["key"],
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_identical_hot_key_rows_are_spread_across_partitions(spark):
    df = make_skewed_df(spark, 30_000, 5, "value").select(
        "key", F.lit(date(2025, 1, 2)).alias("day")
    )
    lookup_df = (
        spark.range(97)
        .groupBy(F.col("id").alias("key"))
        .agg(F.struct(F.max("id")).alias("version"))
    )
    versions_df = lookup_df.withColumn("valid_from", F.lit(date(2025, 1, 1)))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) < 1 / 6
        assert (
            largest_partition_share(as_of_join(df, versions_df, "key", "day")) < 1 / 6
        )
        assert (
            largest_partition_share(
                fan_out(lookup_df, make_skewed_df(spark, 30_000, 5, "value"), "key")
            )
            < 1 / 5
        )


@pytest.mark.usefixtures("as_if_large")
def test_collated_hot_key_is_salted_and_matches_equivalent_spellings(spark):
    spelling = F.lit(["straße", "STRASSE"])[(F.col("value") % 2).cast("int")]
    key = F.when(F.col("key") == 5, spelling).otherwise(F.col("key").cast("string"))
    df = make_skewed_df(spark, 30_000, 5, "value").withColumn(
        "key", F.collate(key, "UNICODE_CI_AI")
    )
    lookup_df = create_small_dataframe(
        spark, [("Strásse", 1), ("7", 2)], "key string, id int"
    )
    lookup_df = lookup_df.withColumn("key", F.collate("key", "UNICODE_CI_AI"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup_join(df, lookup_df, ["key"])
        assert largest_partition_share(joined_df) < 1 / 6
        assert joined_df.dropna().count() == df.join(lookup_df, "key").count() > 10_000


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_from_single_partition_is_spread_across_partitions(spark):
    df = make_skewed_df(spark, 30_000, 5, "value").coalesce(1)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert (
            largest_partition_share(
                lookup_join(df, spark.range(97).toDF("key"), ["key"])
            )
            < 1 / 6
        )


@pytest.mark.usefixtures("as_if_large")
def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys.find(
        spark.range(10_000).select((F.col("id") % 500).alias("key")), ["key"]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_in_table", [5, 6, 1000])
def test_fan_out_matches_left_join_with_skew_on_either_side(spark, hot_in_table):
    left_df = make_skewed_df(spark, 300, 5, "value")
    right_df = make_skewed_df(spark, 60, hot_in_table, "found").withColumn(
        "found", F.col("found") % 2
    )
    assert to_multiset(fan_out(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key", "left")
    )


@pytest.mark.parametrize(
    ("threshold", "table_is_hot"), [("-1", False), ("-1", True), ("10m", True)]
)
def test_fan_out_counts_duplicates_and_joins_details(spark, threshold, table_is_hot):
    left_df = make_skewed_df(spark, 300, 5, "value")
    uniform_df = spark.range(400).select(
        (F.col("id") % 80).alias("key"), F.col("id").alias("found")
    )
    right_df = (
        make_skewed_df(spark, 90, 5, "found") if table_is_hot else uniform_df
    ).withColumn("found", F.col("found") % 3)
    details_df = create_small_dataframe(
        spark,
        [(key, f"v{key}") for key in (None, 5, 5, 6, 95)],
        "key long, name string",
    )
    counts_df = right_df.groupBy("key", "found").agg(F.count("*").alias("copies"))
    expected_df = left_df.join(details_df, "key", "left").join(counts_df, "key", "left")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert to_multiset(
            fan_out(left_df, right_df, "key", count_as="copies", details=details_df)
        ) == to_multiset(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_flag_matches_skips_join_for_rows_with_exactly_one_match(spark):
    df = make_skewed_df(spark, 600, 5, "value").withColumn(
        "key", F.col("key").cast("string")
    )
    keys_df = create_small_dataframe(
        spark, [(key,) for key in (None, "8", *map(str, range(95)))], "key string"
    )
    joined_keys = set()

    def join_and_record_keys(left_df, right_df):
        joined_keys.update(key for (key,) in to_multiset(left_df, "key"))
        return left_df.join(right_df, "key", "left")

    expected_df = df.join(keys_df.withColumn("found", F.lit(True)), "key", "left")
    assert to_multiset(
        flag_matches(df, keys_df, "found", join_and_record_keys)
    ) == to_multiset(expected_df)
    assert joined_keys == {None, "8", "95", "96"}


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    keys = [1, 1, 1, 2, 3, None]
    dates = [date(2025, 1, 1) + timedelta(offset) for offset in range(30)] + [None]
    rows = [(rng.choice([*keys, 4]), rng.choice(dates)) for _ in range(300)]
    versions = [
        (rng.choice(keys), rng.choice(dates), version_id) for version_id in range(40)
    ]

    expected = []
    for key, day in rows:
        key_versions = [
            (valid_from, version_id)
            for k, valid_from, version_id in versions
            if key and k == key and valid_from
        ]
        effective_version = max(
            (version for version in key_versions if day and version[0] <= day),
            default=(None, None),
        )
        expected.append((key, day, effective_version[1], bool(key_versions)))

    versions_df = create_small_dataframe(
        spark, versions, "key int, valid_from date, number int"
    )
    versions_df = versions_df.select(
        "key", "valid_from", F.struct("number").alias("version")
    )
    joined_df = as_of_join(
        create_small_dataframe(spark, rows, "key int, day date"),
        versions_df,
        "key",
        "day",
    )
    assert to_multiset(
        joined_df, "key", "day", "version.number", "has_versions"
    ) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_add_row_number_matches_window_row_number(spark):
    df = make_skewed_df(spark, 2000, 5, "value").dropna()
    window_row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("value"))
    )
    assert to_multiset(
        add_row_number(df, ["key"], [F.desc("value")], "n")
    ) == to_multiset(df.withColumn("n", window_row_number))


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            make_skewed_df(spark, 100, 5, "value"), ["key"], ["value"], 3, "n"
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.usefixtures("as_if_large")
def test_lower_median_matches_sort_based_median(spark):
    rng = random.Random(2)
    rows = [("narrow", 10**9 + rng.randrange(50)) for _ in range(400)]
    rows += [("wide", rng.randrange(1, 2 ** rng.randrange(1, 64))) for _ in range(301)]
    rows += [
        ("pair", 1),
        ("pair", 2**63 - 1),
        ("pair", -4),
        ("none", 0),
        ("none", None),
        (None, 3),
    ]
    values_by_group = defaultdict(list)
    for group, value in rows:
        if value and value > 0:
            values_by_group[group].append(value)
    medians_df = lower_median(
        create_small_dataframe(spark, rows, "name string, value long"),
        ["name"],
        "value",
        "median",
    )
    assert dict(medians_df.collect()) == {
        name: sorted(v)[(len(v) - 1) // 2] for name, v in values_by_group.items()
    }


def test_find_frequent_values_with_low_threshold_for_large_clusters(spark):
    row_id = F.col("id")
    # A third of the rows have one value, 500 values have 0.013% each, and all others are unique.
    value = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 10 == 1, row_id % 5000)
        .otherwise(row_id + 5000)
    )
    df = spark.range(1_500_000, numPartitions=8)
    estimated_counts_df = find_frequent_values(df, value, min_share=0.0001).select(
        "value", "estimated_rows"
    )
    exact_counts_df = df.groupBy(value).count().filter("count > 1")
    assert dict(estimated_counts_df.collect()) == pytest.approx(
        dict(exact_counts_df.collect()), abs=1_500_000 * 0.0001 / 4
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1500)]
    edges += [(9000, leaf) for leaf in range(5000, 6000)]
    edges += [(-rng.randrange(1, 400), -rng.randrange(1, 400)) for _ in range(250)]
    degenerate_edges = [(7000, 7000), (7001, None), edges[0], edges[0][::-1]]
    actual_df = connected_components(
        create_small_dataframe(spark, edges + degenerate_edges, "a long, b long")
    )
    components = [
        component for component in find_components(edges) if len(component) > 1
    ]
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark):
    keys_df = spark.range(100_000).select(
        "id", F.format_string("KEY%07d", "id").alias("key")
    )
    bloom_filter = build_bloom_filter(keys_df.filter("id < 50000"), "key")
    absent_count, min_absent_id = (
        filter_definitely_absent(keys_df, "key", bloom_filter)
        .agg(F.count("*"), F.min("id"))
        .first()
    )
    assert min_absent_id >= 50_000
    assert absent_count > 0.995 * 50_000
    assert bloom_filter.count() * 64 < 2 * 50_000
