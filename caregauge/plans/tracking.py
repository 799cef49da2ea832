"""Goal tracking over time: monthly snapshots, quarterly summaries, care gap streaks and forecasts."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.goals import (
    DEFAULT_THRESHOLDS,
    STATUSES_WORST_FIRST,
    Thresholds,
    gap_status,
    gap_to_target,
)
from caregauge.functions.labels import level_rank
from caregauge.functions.numbers import is_percent
from caregauge.operators.cell_edits import get_latest_edits
from caregauge.operators.joins import join_group_aggregates
from caregauge.operators.picks import first_per_key, group_by_hashed_keys, last_per_key
from caregauge.plans.edits import SHARED_EDIT_ORDER, Dashboard, get_applied_edits
from caregauge.plans.scorecards import shared_sheets
from caregauge.plans.sheets import GOAL_KEY, SCORED_COLUMNS, score

MONTHS_IN_QUARTER = 3
DAYS_IN_YEAR = 365


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar months, from the month of ``first`` to the month of ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.n_months < 1:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @property
    def n_months(self) -> int:
        return (
            12 * (self.last.year - self.first.year)
            + self.last.month
            - self.first.month
            + 1
        )

    def month_index(self, timestamp: Column) -> Column:
        """Return the 0-based month offset of ``timestamp`` from the start of the period."""
        return (
            12 * (F.year(timestamp) - self.first.year)
            + F.month(timestamp)
            - self.first.month
        )

    def month_start(self, index: Column) -> Column:
        return F.add_months(F.lit(self.first.replace(day=1)), index)


def monthly_progress(
    dashboard: Dashboard, period: Period, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return month-end snapshots of every sheet row, with the edits from all sessions applied."""
    index = F.col("index")
    months = _build_timelines(dashboard.without_replays(), period).select(
        "kpi_id",
        "county_id",
        "targets",
        "edit_counts",
        F.posexplode_outer("progresses").alias("index", "progress"),
    )
    return score(
        months.withColumn("target_value", F.get("targets", index)), thresholds
    ).select(
        "kpi_id",
        "county_id",
        period.month_start(index).alias("month_start"),
        *SCORED_COLUMNS,
        "gap",
        "status",
        F.coalesce(F.try_element_at("edit_counts", index), F.lit(0)).alias(
            "progress_edits"
        ),
    )


def quarterly_summary(
    dashboard: Dashboard,
    counties: DataFrame,
    period: Period,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count goals by quarter-end status, and those that improved or worsened, per state, category and quarter."""
    quarter_ends = [
        index
        for index in range(period.n_months)
        if (period.first.month + index) % MONTHS_IN_QUARTER == 0
    ]
    index, status = F.col("index"), F.col("status")
    rank_change = level_rank(status, STATUSES_WORST_FIRST) - level_rank(
        F.col("previous_status"), STATUSES_WORST_FIRST
    )
    dashboard_with_states = replace(
        dashboard, sheets=dashboard.sheets.join(counties, "county_id")
    )
    return (
        _build_timelines(dashboard_with_states, period)
        .withColumn("index", F.explode(F.lit(quarter_ends).cast("array<int>")))
        .withColumn("status", _status_at(index, thresholds))
        .withColumn(
            "previous_status", _status_at(index - MONTHS_IN_QUARTER, thresholds)
        )
        .groupBy("state_name", "category", "index")
        .agg(
            period.month_start(index + 1 - MONTHS_IN_QUARTER).alias("quarter_start"),
            *(
                F.count_if(status == name).alias(f"n_{name}")
                for name in ("success", "warning", "danger", "gray")
            ),
            F.count_if(status.isNull()).alias("n_unscored"),
            F.count_if(rank_change > 0).alias("n_improved"),
            F.count_if(rank_change < 0).alias("n_worsened"),
        )
        .drop("index")
    )


def find_care_gap_streaks(
    dashboard: Dashboard,
    period: Period,
    min_months: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months in which a row's month-end status is ``danger``."""
    first, last = F.col("first"), F.col("last")
    n_months = last - first + 1
    gaps = F.zip_with("targets", "progresses", gap_to_target)
    danger_months = F.array_compact(
        F.transform("gaps", lambda gap, index: F.when(gap > thresholds.warning, index))
    )

    def find_streak_boundaries(offset: int) -> Column:
        """Return the month indexes at which streaks start (``offset`` of -1) or end (``offset`` of 1)."""
        return F.filter(
            "in_danger",
            lambda month, pos: ~F.get("in_danger", pos + offset).eqNullSafe(
                month + offset
            ),
        )

    return (
        _build_timelines(dashboard, period)
        .withColumn("gaps", gaps)
        .withColumn("in_danger", danger_months)
        .select(
            "*",
            F.inline(
                F.arrays_zip(
                    find_streak_boundaries(-1).alias("first"),
                    find_streak_boundaries(1).alias("last"),
                )
            ),
        )
        .filter(n_months >= min_months)
        .select(
            "kpi_id",
            "county_id",
            period.month_start(first).alias("first_month"),
            period.month_start(last).alias("last_month"),
            n_months.alias("n_months"),
            F.array_max(F.slice("gaps", first + 1, n_months)).alias("worst_gap"),
            (last == period.n_months - 1).alias("is_open"),
            _status_at(last + 1, thresholds).alias("next_status"),
        )
    )


def stale_goals(dashboard: Dashboard, as_of: date, max_days: int = 90) -> DataFrame:
    """Return the sheet rows whose latest parseable progress report up to ``as_of`` is missing or older than ``max_days``.

    The status colour of these rows may be out of date.
    """
    report_date = F.when(
        F.col("new_value").isNotNull() & (F.to_date("edited_at") <= as_of),
        F.to_date("edited_at"),
    )
    reports = (
        get_applied_edits(dashboard, ("progress",))
        .groupBy(*GOAL_KEY)
        .agg(F.max(report_date).alias("last_report"))
    )
    days_since = F.datediff(F.lit(as_of), "last_report")
    return (
        join_group_aggregates(dashboard.sheets, reports, GOAL_KEY, "left")
        .filter(days_since.isNull() | (days_since > max_days))
        .select(
            "kpi_id", *GOAL_KEY, "last_report", days_since.alias("days_since_report")
        )
    )


def progress_forecast(
    dashboard: Dashboard, horizon: date, min_days: int = 3
) -> DataFrame:
    """Forecast each goal's progress at ``horizon`` by linear regression on the last report of each day."""
    reports = get_applied_edits(dashboard, ("progress",)).filter(
        is_percent(F.col("new_value"))
    )
    # Measure days relative to the horizon so that the intercept is the forecast.
    dated_reports = reports.select(
        *GOAL_KEY,
        F.datediff("edited_at", F.lit(horizon)).alias("day"),
        *SHARED_EDIT_ORDER,
        "new_value",
    )
    trends = (
        last_per_key(dated_reports, [*GOAL_KEY, "day"], SHARED_EDIT_ORDER)
        .groupBy(*GOAL_KEY)
        .agg(
            F.count("*").cast("int").alias("n_days"),
            (DAYS_IN_YEAR * F.regr_slope("new_value", "day")).alias("slope_per_year"),
            F.regr_intercept("new_value", "day").alias("forecast"),
        )
        .filter(F.col("n_days") >= min_days)
    )
    shared_targets = shared_sheets(dashboard, ("target_value",)).select(
        *GOAL_KEY, "kpi_id", "target_value"
    )
    targets = first_per_key(shared_targets, GOAL_KEY, ["kpi_id"]).drop("kpi_id")
    forecast_gap = gap_to_target(F.col("target_value"), F.col("forecast"))
    return trends.join(targets, list(GOAL_KEY)).withColumn("forecast_gap", forecast_gap)


def _build_timelines(dashboard: Dashboard, period: Period) -> DataFrame:
    """Add the month-end value arrays ``targets`` and ``progresses`` and the ``edit_counts`` map to the sheets.

    The edit log is aggregated to one entry per goal and month, with all edits before the period in month -1.
    Months without an entry are forward-filled within each row, after the last shuffle.
    """
    month = F.greatest(period.month_index(F.col("edited_at")), F.lit(-1))
    edits = (
        get_applied_edits(dashboard, SCORED_COLUMNS)
        .withColumn("month", month)
        .filter(F.col("month") < period.n_months)
    )
    monthly_edits = get_latest_edits(
        edits,
        [*GOAL_KEY, "month"],
        SCORED_COLUMNS,
        SHARED_EDIT_ORDER,
        n_edits=F.count_if(F.col("column_name") == "progress"),
    )
    new_values = (
        F.col(f"{column}_edit").dropFields(*SHARED_EDIT_ORDER).alias(column)
        for column in SCORED_COLUMNS
    )
    entries = F.sort_array(
        F.collect_list(F.struct("month", "n_edits", *new_values))
    ).alias("entries")

    def get_changes(column: str) -> Column:
        return F.filter("entries", lambda entry: entry[column].isNotNull())

    return (
        dashboard.sheets.join(
            group_by_hashed_keys(monthly_edits, GOAL_KEY).agg(entries),
            list(GOAL_KEY),
            "left",
        )
        .withColumns(
            {f"{column}_changes": get_changes(column) for column in SCORED_COLUMNS}
        )
        .withColumn(
            "edit_counts", F.map_from_arrays("entries.month", "entries.n_edits")
        )
        .withColumns(
            {
                "targets": _forward_fill_month_ends("target_value", period),
                "progresses": _forward_fill_month_ends("progress", period),
            }
        )
    )


def _forward_fill_month_ends(column: str, period: Period) -> Column:
    """Build an array of month-end values by forward-filling the stored value, then each of ``<column>_changes``."""
    changes = F.col(f"{column}_changes")

    def get_start_month(pos: Column | int) -> Column:
        return F.greatest(
            F.coalesce(F.get(changes, pos)["month"], F.lit(period.n_months)), F.lit(0)
        )

    def repeat_until_next_change(change: Column, pos: Column) -> Column:
        return F.array_repeat(
            change[column]["new_value"], get_start_month(pos + 1) - get_start_month(pos)
        )

    return F.concat(
        F.array_repeat(column, get_start_month(0)),
        F.coalesce(
            F.flatten(F.transform(changes, repeat_until_next_change)), F.array()
        ),
    )


def _status_at(index: Column, thresholds: Thresholds) -> Column:
    """Return a timeline's month-end status at ``index``, or null if it is outside the period."""
    status = gap_status(F.get("targets", index), F.get("progresses", index), thresholds)
    return F.when(index.between(0, F.size("targets") - 1), status)
