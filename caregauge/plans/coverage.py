"""Diagnostics for missing benchmark values and data quality checks on manually maintained lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.functions.labels import normalized_name_key, word_set
from caregauge.operators.joins import partitioned_cross_join, join_group_aggregates
from caregauge.operators.picks import first_per_key
from caregauge.plans.benchmarks import place_tallies
from caregauge.plans.observations import PLACE_KEY
from caregauge.plans.scopes import county_members, local_totals
from caregauge.sources.folders import materialize


def dropped_measures(
    observations: DataFrame,
    catalog: DataFrame,
    counties: DataFrame,
    county_places: DataFrame,
) -> DataFrame:
    """List each county's catalogued measures with no local average. ``reason`` gives the widest scope without data."""
    place_rows = place_tallies(observations, catalog).select(
        *PLACE_KEY, "measure_name", "n_values"
    )
    local_counts = local_totals(
        place_rows, county_members(counties, county_places), ["measure_name"]
    ).drop("state_name")
    state_counts = place_rows.groupBy("state_name", "measure_name").agg(
        F.sum("n_values").alias("state_values")
    )
    national_counts = state_counts.groupBy("measure_name").agg(
        F.sum("state_values").alias("national_values")
    )
    expected = partitioned_cross_join(
        counties.drop("county_name"), "county_id", catalog.select("measure_name")
    )
    missing = join_group_aggregates(
        expected, local_counts, ["county_id", "measure_name"], "left"
    ).filter(F.coalesce("local.n_values", F.lit(0)) == 0)
    missing = join_group_aggregates(
        missing, state_counts, ["state_name", "measure_name"], "left"
    )
    missing = join_group_aggregates(missing, national_counts, ["measure_name"], "left")
    reason = (
        F.when(F.col("national_values").isNull(), "never_observed")
        .when(F.col("state_values").isNull(), "not_in_state")
        .when(F.col("local").isNull(), "no_local_rows")
        .otherwise("all_values_null")
    )
    return missing.join(catalog, "measure_name").select(
        "county_id", "category", "measure_name", reason.alias("reason")
    )


def audit_place_lists(
    observations: DataFrame, counties: DataFrame, county_places: DataFrame
) -> DataFrame:
    """Check that each listed place has observations in its county's state, and report the likely cause if not."""
    observed = materialize(
        observations.dropna(subset=list(PLACE_KEY))
        .groupBy(*PLACE_KEY)
        .agg(F.count("*").alias("n_observations"))
    )
    name_key = normalized_name_key(F.col("place_name")).alias("spelling")
    observed_name_keys = observed.select(
        "state_name", name_key, F.lit(True).alias("spelt_alike")
    ).distinct()
    observed_names = observed.select(
        "place_name", F.lit(True).alias("in_any_state")
    ).distinct()
    listed = (
        county_places.filter(F.col("place_name").isNotNull())
        .groupBy("county_id", "place_name")
        .agg(F.count("*").alias("times_listed"), name_key)
        .join(counties, "county_id", "left")
        .join(observed, list(PLACE_KEY), "left")
    )
    listed = join_group_aggregates(
        listed, observed_name_keys, ["state_name", "spelling"], "left"
    )
    listed = join_group_aggregates(listed, observed_names, ["place_name"], "left")
    finding = (
        F.when(F.col("county_name").isNull(), "unknown_county")
        .when(F.col("n_observations") > 0, "matched")
        .when(F.col("spelt_alike"), "spelling")
        .when(F.col("in_any_state"), "other_state")
        .otherwise("not_found")
    )
    return listed.select(
        "county_id",
        "place_name",
        "times_listed",
        F.coalesce("n_observations", F.lit(0)).alias("n_observations"),
        finding.alias("finding"),
    )


def match_manual_measures(
    manual_rows: DataFrame, catalog: DataFrame, min_similarity: float = 0.3
) -> DataFrame:
    """Fuzzy match each manual row to the catalogued measure whose name has the highest word-level Jaccard similarity.

    Each distinct name is scored once, and only against measures that share at least one word with it.
    """

    def explode_words(df: DataFrame, name_column: str, size_column: str) -> DataFrame:
        words = word_set(F.col("measure_name"))
        names = (
            df.select("measure_name").distinct().withColumn(size_column, F.size(words))
        )
        return names.select(
            F.col("measure_name").alias(name_column),
            size_column,
            F.explode(words).alias("word"),
        )

    n_shared = F.count("*")
    scored = (
        explode_words(manual_rows, "measure_name", "n_words")
        .join(explode_words(catalog, "catalog_measure", "n_catalog_words"), "word")
        .groupBy("measure_name", "catalog_measure")
        .agg(
            (n_shared / (F.max("n_words") + F.max("n_catalog_words") - n_shared)).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    best_matches = first_per_key(
        scored.withColumn("distance", -F.col("similarity")),
        ["measure_name"],
        ["distance", "catalog_measure"],
    )
    matched = join_group_aggregates(manual_rows, best_matches, ["measure_name"], "left")
    return matched.select("entry_id", "measure_name", "catalog_measure", "similarity")


def estimate_place_coverage(
    observations: DataFrame, log2_sketch_size: int = 14
) -> DataFrame:
    """Estimate the number of distinct places with a value for each measure, per year and overall (null ``data_year``).

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the estimate. It is
    exact up to the sketch size; above that, the relative standard error is 1 / sqrt(size), or 0.8% by default.
    """
    valid_rows = observations.dropna(
        subset=[*PLACE_KEY, "measure_name", "data_year", "data_value"]
    )
    sketches = valid_rows.groupBy("measure_name", "data_year").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(F.xxhash64(*PLACE_KEY), log2_sketch_size).alias("places"),
    )
    return sketches.groupingSets(
        [["measure_name", "data_year"], ["measure_name"]], "measure_name", "data_year"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("places", log2_sketch_size)).alias(
            "approx_places"
        ),
    )
