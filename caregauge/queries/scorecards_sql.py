"""DuckDB SQL equivalents of the queries in ``queries.scorecards``."""

from caregauge.queries.fragments_sql import number, printed, round_to_tenth, status

_NUMERIC_COLUMNS = (
    "local_avg",
    "state_avg",
    "national_avg",
    "target_value",
    "progress",
)
_NUMERIC_COLUMNS_SQL = ", ".join(_NUMERIC_COLUMNS)
_GOAL_KEY = "county_id, category, measure_name"
_EDITED_VALUES_SQL = ", ".join(
    f"if(bool_or(column_name = '{name}'), max(new_value) FILTER (column_name = '{name}'), max({name})) AS {name}"
    for name in _NUMERIC_COLUMNS
)

VIEW_ROWS = """
SELECT *, 'All' AS view_filter, row_number() OVER (PARTITION BY county_id ORDER BY kpi_id) AS view_row FROM kpi_rows
UNION ALL
SELECT *, category, row_number() OVER (PARTITION BY county_id, category ORDER BY kpi_id)
FROM kpi_rows WHERE category <> 'All'
"""

LOCATED_EDITS = f"""
SELECT edit_id, session_id, county_id, kpi_id, category, measure_name,
    if(col_index BETWEEN 0 AND 6, {["category", "measure_name", *_NUMERIC_COLUMNS]}[col_index::BIGINT + 1], NULL)
        AS column_name,
    {number("raw_value")} AS new_value,
    CASE WHEN county_id IS NULL THEN 'no_session' WHEN kpi_id IS NULL THEN 'bad_row'
        WHEN column_name IS NULL THEN 'bad_column' WHEN col_index < 2 THEN 'text_column'
        WHEN category IS NULL OR measure_name IS NULL THEN 'null_key' ELSE 'applied' END AS outcome,
    edited_at
FROM cell_edits LEFT JOIN (SELECT session_id, county_id FROM dashboard_sessions) USING (session_id)
LEFT JOIN ({VIEW_ROWS}) USING (county_id, view_filter, view_row)
"""

RESOLVED_EDITS = f"SELECT DISTINCT * EXCLUDE (edited_at) FROM ({LOCATED_EDITS})"
APPLIED_EDITS = f"SELECT DISTINCT * EXCLUDE (kpi_id, outcome) FROM ({LOCATED_EDITS}) WHERE outcome = 'applied'"

SESSION_ROWS = f"""
SELECT session_id, kpi_id, category, measure_name, {_EDITED_VALUES_SQL},
    count(edit_id)::INT AS edited_cells, max(edit_id) AS last_edit_id
FROM dashboard_sessions JOIN kpi_rows USING (county_id) LEFT JOIN (
    FROM ({APPLIED_EDITS})
    QUALIFY row_number() OVER (PARTITION BY session_id, {_GOAL_KEY}, column_name ORDER BY edit_id DESC) = 1
) USING (session_id, {_GOAL_KEY})
GROUP BY session_id, kpi_id, category, measure_name
"""

SESSION_SHEETS = f"SELECT * EXCLUDE (last_edit_id) FROM ({SESSION_ROWS})"

_SESSION_VIEWS = f"""
FROM ({SESSION_SHEETS}) JOIN dashboard_sessions USING (session_id) WHERE view_filter IN ('All', category)
"""

# Round to the nearest integer, with ties to even (banker's rounding).
_RAW_PERCENT_OF_TARGET = "(progress / nullif(target_value, 0) * 100)"
PERCENT_OF_TARGET_COLUMN = f"if({_RAW_PERCENT_OF_TARGET} - floor({_RAW_PERCENT_OF_TARGET}) = 0.5, 2 * round({_RAW_PERCENT_OF_TARGET} / 2), round({_RAW_PERCENT_OF_TARGET})) AS percent_of_target"
GAP_LABEL_COLUMN = f"{printed(round_to_tenth('gap'))} || '%' AS gap_label"

KPI_SCORECARD = f"""
SELECT session_id, kpi_id, 'bar_' || row_number() OVER (PARTITION BY session_id ORDER BY kpi_id) AS bar_id,
    category, measure_name, target_value, progress, target_value - progress AS gap, {status()} AS status,
    {PERCENT_OF_TARGET_COLUMN}, {GAP_LABEL_COLUMN}
{_SESSION_VIEWS}
"""

SHEET_PAGE = f"""
SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY
        if(sort_desc, NULL, sort_text) NULLS LAST, if(sort_desc, sort_text, NULL) DESC NULLS LAST,
        if(sort_desc, -sort_number, sort_number) NULLS LAST, kpi_id)::INT AS sort_position,
    count(*) OVER (PARTITION BY session_id)::INT AS view_rows, kpi_id, category, measure_name, {_NUMERIC_COLUMNS_SQL}
FROM (
    SELECT *, CASE sort_col WHEN 0 THEN category WHEN 1 THEN measure_name END AS sort_text,
        if(sort_col BETWEEN 2 AND 6, [{_NUMERIC_COLUMNS_SQL}][sort_col::BIGINT - 1], NULL) AS sort_number
    {_SESSION_VIEWS}
)
QUALIFY sort_position BETWEEN 10 * page_no::BIGINT - 9 AND 10 * page_no::BIGINT
"""

SHARED_SHEETS = f"""
SELECT *, target_value - progress AS gap, {status()} AS status
FROM (
    SELECT kpi_id, county_id, {_EDITED_VALUES_SQL}, first(edit_id ORDER BY edited_at DESC, edit_id DESC) AS last_edit_id
    FROM kpi_rows LEFT JOIN (
        FROM ({APPLIED_EDITS})
        QUALIFY row_number() OVER (PARTITION BY {_GOAL_KEY}, column_name ORDER BY edited_at DESC, edit_id DESC) = 1
    ) USING ({_GOAL_KEY})
    GROUP BY kpi_id, county_id
)
"""

DIRECTIONAL_SCORECARD = f"""
SELECT kpi_id, {_GOAL_KEY}, if(falls, 'lower', 'higher') AS better, target_value, progress,
    if(falls, reported - target_value, gap) AS gap,
    if(falls, {status("(-target_value)", "(-reported)")}, status) AS status, status AS plain_status
FROM (
    SELECT shared.*, category, measure_name, better IS NOT DISTINCT FROM 'lower' AS falls,
        if(shared.progress <> 0 OR edited, shared.progress, NULL) AS reported
    FROM ({SHARED_SHEETS}) shared JOIN kpi_rows USING (kpi_id, county_id)
    LEFT JOIN measure_directions USING (measure_name)
    LEFT JOIN (
        SELECT DISTINCT {_GOAL_KEY}, true AS edited FROM ({APPLIED_EDITS}) WHERE column_name = 'progress'
    ) USING ({_GOAL_KEY})
)
"""

EDIT_AUDIT_TRAIL = f"""
SELECT *, old_value IS DISTINCT FROM new_value AS is_change
FROM (
    SELECT edit_id, session_id, {_GOAL_KEY}, column_name, row_number() OVER cell AS version_no,
        if(row_number() OVER cell = 1, [{_NUMERIC_COLUMNS_SQL}][list_position({list(_NUMERIC_COLUMNS)}, column_name)],
            lag(new_value) OVER cell) AS old_value,
        new_value, edited_at AS valid_from, lead(edited_at) OVER cell AS valid_to
    FROM ({APPLIED_EDITS})
    JOIN (FROM kpi_rows QUALIFY kpi_id = min(kpi_id) OVER (PARTITION BY {_GOAL_KEY})) USING ({_GOAL_KEY})
    WINDOW cell AS (PARTITION BY {_GOAL_KEY}, column_name ORDER BY edited_at, edit_id)
)
"""

EDIT_CONFLICTS = f"""
WITH final_values AS MATERIALIZED (
    SELECT *, max(edited_at) OVER (PARTITION BY session_id) AS ended_at
    FROM ({APPLIED_EDITS}) JOIN (SELECT session_id, opened_at FROM dashboard_sessions) USING (session_id)
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY session_id, {_GOAL_KEY}, column_name)
)
SELECT county_id, a.session_id AS session_a, b.session_id AS session_b, category, measure_name, column_name,
    a.new_value AS value_a, b.new_value AS value_b
FROM final_values a JOIN final_values b USING ({_GOAL_KEY}, column_name)
WHERE a.session_id < b.session_id AND a.opened_at <= b.ended_at AND b.opened_at <= a.ended_at
    AND a.new_value IS DISTINCT FROM b.new_value
"""

_EFFECTIVE_VALUES_SQL = ", ".join(f"""if(bool_or(column_name = '{name}'),
        first(new_value ORDER BY edited_at DESC, edit_id DESC) FILTER (column_name = '{name}'),
        max({name})) AS {name}""" for name in ("target_value", "progress"))
MONTHLY_PROGRESS = f"""
WITH months AS (
    SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM kpi_rows
)
SELECT * EXCLUDE (progress_edits), target_value - progress AS gap, {status()} AS status, progress_edits
FROM (
    SELECT kpi_id, m.county_id, month_start, {_EFFECTIVE_VALUES_SQL},
        count(*) FILTER (column_name = 'progress' AND edited_at >= month_start) AS progress_edits
    FROM months m LEFT JOIN ({APPLIED_EDITS}) e ON e.county_id = m.county_id AND e.category = m.category
        AND e.measure_name = m.measure_name AND edited_at < month_start + INTERVAL 1 MONTH
    GROUP BY kpi_id, m.county_id, month_start
)
"""

QUARTERLY_STATUS_SUMMARY = f"""
WITH quarters AS (
    SELECT kpi_id, status, date_trunc('quarter', month_start)::DATE AS quarter_start,
        list_position(['danger', 'warning', 'success'], status) AS level,
        level - lag(level) OVER (PARTITION BY kpi_id ORDER BY month_start) AS movement
    FROM ({MONTHLY_PROGRESS}) WHERE month(month_start) IN (3, 6, 9, 12)
)
SELECT state_name, category, quarter_start,
    count(*) FILTER (status = 'success') AS n_success, count(*) FILTER (status = 'warning') AS n_warning,
    count(*) FILTER (status = 'danger') AS n_danger, count(*) FILTER (status = 'gray') AS n_gray,
    count(*) - count(status) AS n_unscored,
    count(*) FILTER (movement > 0) AS n_improved, count(*) FILTER (movement < 0) AS n_worsened
FROM quarters JOIN kpi_rows USING (kpi_id) JOIN counties USING (county_id) GROUP BY ALL
"""

CARE_GAP_SPELLS = f"""
WITH months AS (
    SELECT *, lead(status) OVER goal AS following_status,
        count(*) FILTER (status IS DISTINCT FROM 'danger') OVER goal AS run_no
    FROM ({MONTHLY_PROGRESS}) WINDOW goal AS (PARTITION BY kpi_id ORDER BY month_start)
)
SELECT kpi_id, county_id, min(month_start) AS first_month, max(month_start) AS last_month, count(*)::INT AS n_months,
    max(gap) AS worst_gap, last_month = DATE '2025-03-01' AS is_open,
    first(following_status ORDER BY month_start DESC) AS next_status
FROM months WHERE status = 'danger' GROUP BY kpi_id, county_id, run_no HAVING count(*) >= 3
"""

STALE_GOALS = f"""
SELECT kpi_id, {_GOAL_KEY}, max(edited_at)::DATE AS last_report, (DATE '2025-03-31' - last_report)::INT AS days_since_report
FROM kpi_rows LEFT JOIN (
    FROM ({APPLIED_EDITS}) WHERE column_name = 'progress' AND new_value IS NOT NULL AND edited_at < DATE '2025-04-01'
) USING ({_GOAL_KEY})
GROUP BY kpi_id, {_GOAL_KEY} HAVING (days_since_report <= 90) IS NOT TRUE
"""

PROGRESS_FORECAST = f"""
WITH daily AS (
    SELECT *, edited_at::DATE - DATE '2023-01-01' AS day_no FROM ({APPLIED_EDITS})
    WHERE column_name = 'progress' AND new_value BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY {_GOAL_KEY}, day_no ORDER BY edited_at DESC, edit_id DESC) = 1
),
targets AS (
    SELECT k.county_id, category, measure_name, first(shared.target_value ORDER BY kpi_id) AS target_value
    FROM kpi_rows k JOIN ({SHARED_SHEETS}) shared USING (kpi_id) GROUP BY ALL
)
SELECT {_GOAL_KEY}, count(*)::INT AS n_days, 365 * regr_slope(new_value, day_no) AS slope_per_year,
    regr_intercept(new_value, day_no) + regr_slope(new_value, day_no) * (DATE '2026-03-31' - DATE '2023-01-01')
        AS forecast,
    target_value, target_value - forecast AS forecast_gap
FROM daily JOIN targets USING ({_GOAL_KEY}) GROUP BY {_GOAL_KEY}, target_value HAVING count(*) >= 3
"""
