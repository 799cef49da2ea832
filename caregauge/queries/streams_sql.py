"""DuckDB SQL equivalents of the final results of ``queries.streams``."""

from caregauge.queries.benchmarks_sql import COUNTY_AVERAGES
from caregauge.queries.fragments_sql import number, status
from caregauge.queries.observations_sql import DELIVERED_FIGURES
from caregauge.queries.reports_sql import BAND_PROFILE
from caregauge.queries.scorecards_sql import (
    APPLIED_EDITS,
    PERCENT_OF_TARGET_COLUMN,
    SESSION_ROWS,
)

STREAM_SCORECARD = f"""
SELECT session_id, kpi_id, last_edit_id, target_value, progress, target_value - progress AS gap,
    {status()} AS status, {PERCENT_OF_TARGET_COLUMN}
FROM ({SESSION_ROWS}) WHERE edited_cells > 0
"""

_VALUES_AFTER_EDIT_SQL = ", ".join(
    f"""coalesce(last_value(if(column_name = '{name}', [new_value], NULL) IGNORE NULLS) OVER goal, [{name}])[1]
        AS {name}_after"""
    for name in ("target_value", "progress")
)
STREAM_STATUS_ALERTS = f"""
WITH steps AS (
    SELECT *, {_VALUES_AFTER_EDIT_SQL} FROM ({APPLIED_EDITS}) JOIN kpi_rows USING (county_id, category, measure_name)
    WINDOW goal AS (PARTITION BY session_id, kpi_id ORDER BY edit_id)
),
scored AS (SELECT *, {status("target_value_after", "progress_after")} AS new_status FROM steps)
SELECT edit_id, kpi_id, session_id,
    if(row_number() OVER history = 1, {status()}, lag(new_status) OVER history) AS old_status,
    new_status, target_value_after - progress_after AS gap
FROM scored WINDOW history AS (PARTITION BY session_id, kpi_id ORDER BY edit_id)
QUALIFY old_status IS DISTINCT FROM new_status
"""

STREAM_EDIT_ACTIVITY = f"""
SELECT county_id, edited_at::DATE AS edit_day, count(*) AS n_edits, count(DISTINCT session_id) AS n_sessions,
    count(*) - count({number("raw_value")}) AS n_unreadable,
    count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS n_late
FROM (SELECT DISTINCT * FROM cell_edits) JOIN dashboard_sessions USING (session_id) GROUP BY ALL
"""

STREAM_BAND_PROFILE = f"SELECT * EXCLUDE (band_rank) FROM ({BAND_PROFILE})"
STREAM_COUNTY_BENCHMARKS = COUNTY_AVERAGES
STREAM_DELIVERIES = f"SELECT * EXCLUDE (delivered_at) FROM ({DELIVERED_FIGURES})"
