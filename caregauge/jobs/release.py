"""End-to-end release jobs that turn raw input into a published table and keep an audit trail of rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.jobs import ingest, merge
from caregauge.jobs.publish import BENCHMARK_INPUTS, CsvOutput
from caregauge.plans import benchmarks, consolidation
from caregauge.plans.deliveries import is_delivered
from caregauge.plans.name_repair import name_repairs, apply_name_repairs
from caregauge.plans.observations import (
    FIGURE_KEY,
    LOAD_ORDER,
    out_of_range_reason,
    has_null_key,
    missing_key,
)
from caregauge.plans.portals import parse_portal_exports
from caregauge.plans.scopes import county_members
from caregauge.sources.folders import materialize, write_table
from caregauge.sources.tables import Tables

RELEASED_BENCHMARKS = CsvOutput(
    "released_benchmarks",
    f"{benchmarks.COUNTY_TABLE_SCHEMA}, n_figures bigint, n_delivered bigint",
    ("county_id", "row_no"),
    trim=True,
)
SURVEY_FIGURES = CsvOutput(
    "survey_figures", consolidation.FIGURES_SCHEMA, consolidation.BAND_FIGURE_KEY
)


def release_benchmarks(tables: Tables, output_dir: str) -> DataFrame:
    """Publish and return every county's benchmarks, computed from cleaned and deduplicated figures.

    Repairs names, stores the latest version of each figure, upserts later deliveries, and quarantines out-of-range
    values without falling back to an older version. Each computed row reports the number of local figures it
    aggregates (``n_figures``) and how many of those came from deliveries (``n_delivered``).

    ``release_evidence`` holds the merged ``figures`` and the rejected records, each with a reason:
    ``unkeyed_observations``, rejected ``delivery_lines`` and ``impossible_figures``. A rerun overwrites all of it.
    """
    tables.check(*BENCHMARK_INPUTS, "observation_files")
    audit_dir = f"{output_dir}/release_evidence"
    repairs = name_repairs(tables.observations, tables.catalog, tables.counties)
    # Repairs never change whether a name is null, so the null-key filter can run before them.
    null_key_df = apply_name_repairs(
        tables.observations.filter(has_null_key()), repairs
    )
    write_table(
        null_key_df.withColumn("reason", missing_key()),
        audit_dir,
        "unkeyed_observations",
    )
    versions = tables.observations.select(*FIGURE_KEY, "data_value", *LOAD_ORDER)
    target_table = merge.observation_table(tables.spark, audit_dir)
    merge.init_observation_table(
        target_table, materialize(apply_name_repairs(versions, repairs))
    )
    figures = merge.upsert_delivery_lines(
        target_table, ingest.load_deliveries(tables.deliveries, audit_dir).accepted
    )
    figures = figures.withColumn("reason", out_of_range_reason())
    write_table(figures.dropna(subset="reason"), audit_dir, "impossible_figures")

    count_conditions = {"n_figures": F.lit(True), "n_delivered": is_delivered()}
    place_aggregates = benchmarks.place_tallies(
        figures.filter(F.col("reason").isNull()), tables.catalog, **count_conditions
    )
    members = county_members(tables.counties, tables.county_places)
    averages = benchmarks.county_averages(
        materialize(place_aggregates),
        tables.catalog,
        members,
        local_counts=list(count_conditions),
    )
    benchmarks_df = benchmarks.county_tables(
        averages, tables.counties, tables.manual_rows
    )
    return RELEASED_BENCHMARKS.publish_and_keep(benchmarks_df, output_dir)


def release_survey_figures(
    standard_exports: DataFrame, portal_exports: DataFrame, output_dir: str
) -> DataFrame:
    """Publish and return the standard exports' band figures, backfilled from and reconciled with other portals.

    ``portal_verdicts`` records whether each portal file was parsed and, if not, why. A rerun overwrites both outputs.
    """
    parse_result = parse_portal_exports(portal_exports, standard_exports)
    write_table(parse_result.verdicts, output_dir, "portal_verdicts")
    standard_df = consolidation.standard_figures(standard_exports)
    consolidated_df = consolidation.consolidate(
        standard_df, consolidation.portal_figures(parse_result.bands, portal_exports)
    )
    return SURVEY_FIGURES.publish_and_keep(consolidated_df, output_dir)
