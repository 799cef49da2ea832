"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from caregauge.functions.goals import DEFAULT_THRESHOLDS, Thresholds
from caregauge.functions.numbers import MISSING
from caregauge.jobs import ingest, merge, publish, release
from caregauge.plans.benchmarks import Area, ManualRow
from caregauge.plans.charts import SERIES
from caregauge.plans.downloads import FileNamePattern
from caregauge.plans.edits import Dashboard
from caregauge.plans.recipes import KINDS
from caregauge.plans.scopes import county_members
from caregauge.plans.scorecards import session_scorecards
from caregauge.plans.sheets import score
from caregauge.queries.listing import discover_queries
from caregauge.session import build_session
from caregauge.sources import raw_files
from caregauge.sources.csv_tables import read_observation_csv, write_csv
from caregauge.sources.folders import child_names, write_table
from caregauge.sources.keyed_table import KeyedTable
from caregauge.sources.tables import Tables
from caregauge.streaming import activity, indicators, scorecard
from caregauge.streaming.runner import read_folder_stream, await_queries

# Input table for each streaming job.
STREAM_INPUTS = {
    "scorecard": "cell_edits",
    "status-alerts": "cell_edits",
    "edit-activity": "cell_edits",
    "band-profile": "report_files",
    "county-averages": "place_observations",
    "deliveries": "observation_files",
}

# Readers for the tables that merge and streaming jobs maintain in their output directories.
STORED_RESULTS: dict[str, Callable[[Tables, str], DataFrame]] = {
    "band_profile": lambda tables, store_dir: indicators.read_band_profile(
        tables.spark, store_dir
    ),
    "figures": lambda tables, store_dir: merge.observation_table(
        tables.spark, store_dir
    ).read(),
    "sheets": lambda tables, store_dir: score(
        merge.read_sheets(merge.sheet_table(tables.spark, store_dir))
    ),
    "scorecard": lambda tables, store_dir: scorecard.read_scorecard(
        tables.spark, store_dir
    ),
    "status_alerts": lambda tables, store_dir: scorecard.read_status_alerts(
        tables.spark, store_dir
    ),
    "edit_activity": lambda tables, store_dir: activity.read_edit_activity(
        tables.spark, store_dir
    ),
    "delivered_figures": lambda tables, store_dir: indicators.read_delivered_figures(
        tables.spark, store_dir
    ),
    "county_averages": lambda tables, store_dir: indicators.read_county_averages(
        tables.catalog, county_members(tables.counties, tables.county_places), store_dir
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return
    arguments.run(Tables(build_session(), arguments.input, checked=True), arguments)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="caregauge",
        description="County health indicators and KPI scorecards on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str,
        handler: Callable[[Tables, Namespace], None],
        csv_input: str | None = None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input",
            default=".",
            help="the folder of input tables (default: this folder)",
        )
        if name in ("query", "read"):
            subparser.add_argument(
                "--output",
                help="write the rows under this folder instead of showing the first few",
            )
            subparser.add_argument(
                "--format", choices=("parquet", "csv"), default="parquet"
            )
        else:
            subparser.add_argument(
                "--output",
                required=True,
                help="the folder under which results are written",
            )
        if csv_input:
            subparser.add_argument(
                "--csv",
                metavar="PATH",
                help=f"read the {csv_input} from CSV files instead of their table",
            )
        return subparser

    add_command("query", _run_query).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    add_command("publish-all", _publish_all)
    add_command("band-profile", _publish_band_profile, csv_input="exports")
    add_command("chart-series", _publish_chart_series).add_argument(
        "--series", nargs="+", choices=SERIES, default=list(SERIES)
    )
    add_command("county-benchmarks", _publish_county_benchmarks)
    add_command("benchmark-release", _release_benchmarks)
    add_command("survey-figures", _release_survey_figures, csv_input="exports")
    add_command(
        "download-intake", _publish_downloads, csv_input="downloads"
    ).add_argument(
        "--name-pattern",
        default=FileNamePattern.pattern,
        help="a pattern with the year in group 1 and the kind in group 2",
    )

    area_parser = add_command(
        "benchmark-table", _publish_area_benchmarks, csv_input="observations"
    )
    area_parser.add_argument("--state", required=True)
    area_parser.add_argument("--places", nargs="+", required=True)
    area_parser.add_argument(
        "--trim",
        action="store_true",
        help="remove spaces and tabs around the names in --csv",
    )
    area_parser.add_argument(
        "--line-breaks",
        action="store_true",
        help="quoted text in --csv may hold line breaks",
    )
    fields = ManualRow._fields
    area_parser.add_argument(
        "--manual-row", nargs=len(fields), metavar=fields, action="append", default=[]
    )

    scorecard_parser = add_command("scorecard", _write_scorecard)
    scorecard_parser.add_argument(
        "--success-gap", type=float, default=DEFAULT_THRESHOLDS.success
    )
    scorecard_parser.add_argument(
        "--warning-gap", type=float, default=DEFAULT_THRESHOLDS.warning
    )
    scorecard_parser.add_argument(
        "--published",
        metavar="PATH",
        help="edit the benchmarks published there, not the KPI sheets",
    )

    check_parser = add_command("check-exports", _check_exports, csv_input="exports")
    check_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail if an export lacks its section heading",
    )
    add_command("load-observations", _load_observations)
    add_command("repair-names", _repair_names)
    add_command("load-deliveries", _load_deliveries, csv_input="deliveries")
    add_command("load-uploads", _load_uploads, csv_input="uploaded sheets")

    merge_parser = add_command("merge", _run_merge)
    merge_parser.add_argument(
        "what", choices=("exports", "deliveries", "uploads", "benchmarks", "edits")
    )
    merge_parser.add_argument(
        "--published",
        metavar="PATH",
        help="start the sheets from the benchmarks published there",
    )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAM_INPUTS)
    stream_parser.add_argument(
        "--source",
        required=True,
        help="the folder into which new Parquet files are dropped",
    )
    stream_parser.add_argument(
        "--keep-running",
        action="store_true",
        help="wait for more files instead of ending",
    )

    read_parser = add_command("read", _read)
    read_parser.add_argument("name", choices=STORED_RESULTS)
    read_parser.add_argument(
        "--store", required=True, help="the output folder of the merge or stream"
    )
    return parser


def _load_exports(tables: Tables, arguments: Namespace) -> DataFrame:
    return _load_input_files(
        tables, arguments, "exports", partial(raw_files.read_export_folder, kinds=KINDS)
    )


def _load_input_files(
    tables: Tables,
    arguments: Namespace,
    table_name: str,
    reader: Callable[..., raw_files.RawFiles],
) -> DataFrame:
    """Load the files under --csv if given, otherwise return the ``table_name`` property of ``tables``."""
    if arguments.csv is None:
        return getattr(tables, table_name)
    return ingest.quarantine_misplaced_files(
        reader(tables.spark, arguments.csv), arguments.output
    )


def _load_sheets(tables: Tables, arguments: Namespace) -> DataFrame:
    return (
        publish.COUNTY_BENCHMARKS.read(tables.spark, arguments.published)
        if arguments.published
        else tables.sheets
    )


def _show_or_write(df: DataFrame, name: str, arguments: Namespace) -> None:
    if arguments.output is None:
        df.show(truncate=60)
    else:
        (write_csv if arguments.format == "csv" else write_table)(
            df, arguments.output, name
        )


def _run_query(tables: Tables, arguments: Namespace) -> None:
    """Run a ready-made query."""
    _show_or_write(
        discover_queries()[arguments.name](tables.spark, tables.folder),
        arguments.name,
        arguments,
    )


def _publish_all(tables: Tables, arguments: Namespace) -> None:
    """Publish all four outputs, resuming an earlier run."""
    manifest = publish.publish_all(tables.spark, tables.folder, arguments.output)
    manifest.groupBy("output_name").sum("n_rows").show()


def _publish_band_profile(tables: Tables, arguments: Namespace) -> None:
    """Publish poverty and insurance by county, year and age band."""
    publish.publish_band_profile(_load_exports(tables, arguments), arguments.output)


def _publish_downloads(tables: Tables, arguments: Namespace) -> None:
    """Publish the band profile from downloads that are not sorted into folders."""
    downloads = _load_input_files(
        tables, arguments, "downloads", raw_files.read_download_folder
    )
    name_pattern = FileNamePattern(arguments.name_pattern)
    publish.publish_downloads(
        downloads, tables.counties, arguments.output, name_pattern
    ).groupBy("verdict").count().show()


def _publish_chart_series(tables: Tables, arguments: Namespace) -> None:
    """Publish chart series from the existing band profile under --output."""
    series = publish.load_chart_series(tables.spark, arguments.output, arguments.series)
    publish.CHART_SERIES.publish(series, arguments.output)


def _publish_county_benchmarks(tables: Tables, arguments: Namespace) -> None:
    """Publish the benchmark tables of all counties."""
    publish.publish_county_benchmarks(tables, arguments.output)


def _release_benchmarks(tables: Tables, arguments: Namespace) -> None:
    """Publish all county benchmarks from repaired, current and corrected figures, along with the rejected records."""
    release.release_benchmarks(tables, arguments.output)


def _release_survey_figures(tables: Tables, arguments: Namespace) -> None:
    """Publish band figures from the standard exports, backfilled and cross-checked with other portals' exports."""
    figures = release.release_survey_figures(
        _load_exports(tables, arguments), tables.portal_exports, arguments.output
    )
    figures.groupBy("finding").count().show()


def _publish_area_benchmarks(tables: Tables, arguments: Namespace) -> None:
    """Publish the benchmark table for selected places in one state."""
    read_csv = partial(
        read_observation_csv, trim=arguments.trim, line_breaks=arguments.line_breaks
    )
    observations = (
        read_csv(tables.spark, arguments.csv) if arguments.csv else tables.observations
    )
    manual_rows = [
        ManualRow(
            category,
            measure_name,
            *(None if text == MISSING else float(text) for text in raw_values),
        )
        for category, measure_name, *raw_values in arguments.manual_row
    ]
    area = Area(arguments.state, arguments.places)
    publish.publish_area_benchmarks(
        observations, tables.catalog, area, manual_rows, arguments.output
    )


def _write_scorecard(tables: Tables, arguments: Namespace) -> None:
    """Write every session's scorecard."""
    dashboard = Dashboard.open(
        _load_sheets(tables, arguments), tables.sessions, tables.edits
    )
    thresholds = Thresholds(arguments.success_gap, arguments.warning_gap)
    write_table(
        session_scorecards(dashboard, thresholds), arguments.output, "kpi_scorecard"
    )


def _check_exports(tables: Tables, arguments: Namespace) -> None:
    """Validate every export, write the results and quarantine invalid files."""
    ingest.check_exports(
        _load_exports(tables, arguments),
        tables.counties,
        arguments.output,
        arguments.strict,
    )


def _load_observations(tables: Tables, arguments: Namespace) -> None:
    """Write the current observations, partitioned by measure."""
    ingest.write_current_observations(tables.observations, arguments.output)


def _repair_names(tables: Tables, arguments: Namespace) -> None:
    """Write the observations with standardized state, place and measure names, plus a change log."""
    changes = ingest.repair_names(
        tables.observations, tables.catalog, tables.counties, arguments.output
    )
    write_table(changes, arguments.output, "name_repairs")


def _load_deliveries(tables: Tables, arguments: Namespace) -> None:
    """Load delivered observation files and quarantine invalid lines."""
    ingest.load_deliveries(
        _load_input_files(
            tables, arguments, "deliveries", raw_files.read_delivery_folder
        ),
        arguments.output,
    )


def _load_uploads(tables: Tables, arguments: Namespace) -> None:
    """Load uploaded KPI sheets and quarantine invalid files and lines."""
    ingest.load_uploads(
        _load_input_files(tables, arguments, "uploads", raw_files.read_upload_folder),
        arguments.output,
    )


def _run_merge(tables: Tables, arguments: Namespace) -> None:
    """Upsert new input into its target table under --output, creating the table if it does not exist."""
    match arguments.what:
        case "exports":
            merge.upsert_exports(
                merge.profile_table(tables.spark, arguments.output), tables.exports
            )
        case "deliveries":
            table = merge.observation_table(tables.spark, arguments.output)
            if not table.exists():
                merge.init_observation_table(table, tables.observations)
            merge.upsert_deliveries(table, tables.deliveries)
        case "uploads":
            merge.upsert_uploads(
                _get_or_create_sheet_table(tables, arguments), tables.uploads
            )
        case "benchmarks":
            merge.refresh_benchmarks(
                _get_or_create_sheet_table(tables, arguments),
                publish.county_averages(tables),
            )
        case "edits":
            table = _get_or_create_sheet_table(tables, arguments)
            merge.save_edits(
                table,
                Dashboard.open(merge.read_sheets(table), tables.sessions, tables.edits),
            )


def _get_or_create_sheet_table(tables: Tables, arguments: Namespace) -> KeyedTable:
    table = merge.sheet_table(tables.spark, arguments.output)
    if not table.exists():
        merge.init_sheet_table(table, _load_sheets(tables, arguments))
    return table


def _read(tables: Tables, arguments: Namespace) -> None:
    """Read the current rows of a table maintained by a merge or streaming job."""
    if not child_names(tables.spark, arguments.store):
        raise SystemExit(f"nothing is stored under {arguments.store}")
    _show_or_write(
        STORED_RESULTS[arguments.name](tables, arguments.store),
        f"current_{arguments.name}",
        arguments,
    )


def _run_stream(tables: Tables, arguments: Namespace) -> None:
    """Run or resume a streaming job."""
    stream_df = read_folder_stream(
        tables.spark, arguments.source, STREAM_INPUTS[arguments.job]
    )
    options = {"output_dir": arguments.output, "keep_running": arguments.keep_running}
    match arguments.job:
        case "scorecard":
            await_queries(
                scorecard.start_scorecard(
                    Dashboard.open(tables.sheets, tables.sessions, stream_df), **options
                )
            )
        case "status-alerts":
            await_queries(
                scorecard.start_status_alerts(
                    Dashboard.open(tables.sheets, tables.sessions, stream_df), **options
                )
            )
        case "edit-activity":
            await_queries(
                activity.start_edit_activity(stream_df, tables.sessions, **options)
            )
        case "band-profile":
            await_queries(indicators.start_band_profile(stream_df, **options))
        case "county-averages":
            await_queries(
                indicators.start_county_averages(stream_df, tables.catalog, **options)
            )
        case "deliveries":
            await_queries(indicators.start_deliveries(stream_df, **options))
