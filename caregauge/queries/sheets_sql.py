"""DuckDB SQL equivalents of the queries in ``queries.sheets``."""

from caregauge.queries.benchmarks_sql import COUNTY_AVERAGES, COUNTY_BENCHMARKS
from caregauge.queries.fragments_sql import (
    blank_to_null,
    parse_file_lines,
    number,
    status,
    trim_whitespace,
)
from caregauge.queries.scorecards_sql import (
    GAP_LABEL_COLUMN,
    PERCENT_OF_TARGET_COLUMN,
    SESSION_SHEETS,
    SHARED_SHEETS,
)

_GOAL_KEY = "county_id, category, measure_name"
_NUMERIC_COLUMNS_SQL = "local_avg, state_avg, national_avg, target_value, progress"


def _get_cell_by_header(header: str) -> str:
    return f"body.cells[list_position(head.cells, '{header}')]"


SHEET_LOAD = f"""
WITH lines AS ({parse_file_lines("sheet_files")})
SELECT upload_id, body.line_no, body.county_id, {_get_cell_by_header("Disparity")} AS category,
    if(list_contains(head.cells, 'Measure'), {_get_cell_by_header("Measure")}, category) AS measure_name,
    {number(_get_cell_by_header("Local Avg"))} AS local_avg, {number(_get_cell_by_header("State Avg"))} AS state_avg,
    {number(_get_cell_by_header("National Avg"))} AS national_avg, {number(_get_cell_by_header("Target"))} AS target_value,
    if(list_contains(head.cells, 'Progress (%)'), {number(_get_cell_by_header("Progress (%)"))}, 0) AS progress
FROM lines body JOIN lines head USING (upload_id)
WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.cells) = len(head.cells)
    AND list_has_all(head.cells, ['Disparity', 'Target'])
"""

SHEET_SCHEMA_INFERENCE = f"""
WITH lines AS ({parse_file_lines("sheet_files")}),
headers AS (
    SELECT upload_id, coalesce(fields, ['']) AS names
    FROM sheet_files LEFT JOIN (FROM lines WHERE line_no = 1) USING (upload_id) WHERE file_text <> ''
),
cells AS (
    SELECT head.upload_id, column_no, column_name, line_no, cells[column_no] AS cell
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no FROM headers) head
    LEFT JOIN lines ON lines.upload_id = head.upload_id AND line_no > 1 AND len(cells) = len(names)
)
SELECT upload_id, column_no, column_name,
    CASE WHEN count(cell) = 0 THEN 'empty' WHEN count({number("cell")}) = count(cell) THEN 'double' ELSE 'string' END
        AS inferred_type,
    count(cell)::INT AS n_values, (count(line_no) - count(cell))::INT AS n_missing
FROM cells GROUP BY ALL
"""

_READABLE_UPLOADS = "SELECT upload_id, county_id, uploaded_at FROM sheet_files SEMI JOIN loaded USING (upload_id)"

SHEET_VERSION_DIFF = f"""
WITH loaded AS MATERIALIZED ({SHEET_LOAD}),
goals AS (FROM loaded QUALIFY line_no = min(line_no) OVER (PARTITION BY upload_id, category, measure_name)),
steps AS (
    SELECT *, lag(upload_id) OVER (PARTITION BY county_id ORDER BY uploaded_at, upload_id) AS previous_upload_id
    FROM ({_READABLE_UPLOADS}) QUALIFY previous_upload_id IS NOT NULL
),
sides AS (
    SELECT steps.*, category, measure_name, target_value, progress, goals.upload_id = steps.upload_id AS is_new
    FROM steps JOIN goals USING (county_id) WHERE goals.upload_id IN (steps.upload_id, previous_upload_id)
)
SELECT upload_id, previous_upload_id, {_GOAL_KEY},
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS change_type,
    max(target_value) FILTER (NOT is_new) AS old_target, max(target_value) FILTER (is_new) AS new_target,
    max(progress) FILTER (NOT is_new) AS old_progress, max(progress) FILTER (is_new) AS new_progress
FROM sides GROUP BY ALL
HAVING count(*) = 1 OR old_target IS DISTINCT FROM new_target OR old_progress IS DISTINCT FROM new_progress
"""

SHEET_CSV_EXPORT = f"""
SELECT * REPLACE ({blank_to_null("category")} AS category, {blank_to_null("measure_name")} AS measure_name)
FROM kpi_rows
"""

CATEGORY_CHOICES = """
SELECT DISTINCT county_id, 1 AS choice_no, 'All' AS choice FROM kpi_rows
UNION ALL
SELECT county_id, (1 + row_number() OVER (PARTITION BY county_id ORDER BY min(kpi_id)))::INT, category
FROM kpi_rows GROUP BY county_id, category
"""

SHEET_UPLOAD_MERGE = f"""
WITH loaded AS MATERIALIZED ({SHEET_LOAD}),
source AS (
    SELECT * EXCLUDE (line_no) FROM loaded
    WHERE category IS NOT NULL AND measure_name IS NOT NULL AND upload_id IN (
        SELECT first(upload_id ORDER BY uploaded_at DESC, upload_id DESC) FROM ({_READABLE_UPLOADS}) GROUP BY county_id)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY {_GOAL_KEY})
)
SELECT {_GOAL_KEY}, kpi_id, local_avg, state_avg, national_avg, target_value, progress, upload_id, change_type
FROM (
    SELECT source.*, kpi_id, if(kpi_id IS NULL, 'inserted', 'updated') AS change_type
    FROM source LEFT JOIN kpi_rows USING ({_GOAL_KEY})
    UNION ALL BY NAME
    SELECT *, 'kept' AS change_type FROM kpi_rows ANTI JOIN source USING ({_GOAL_KEY})
)
"""

SHEET_BENCHMARK_REFRESH = f"""
WITH source AS MATERIALIZED ({COUNTY_AVERAGES})
SELECT {_GOAL_KEY}, kpi_id, source.local_avg, source.state_avg, source.national_avg,
    if(kpi_id IS NULL, source.target_value, kpi_rows.target_value) AS target_value,
    if(kpi_id IS NULL, 0, progress) AS progress, if(kpi_id IS NULL, 'inserted', 'updated') AS change_type
FROM source LEFT JOIN kpi_rows USING ({_GOAL_KEY})
UNION ALL BY NAME
SELECT *, 'kept' AS change_type FROM kpi_rows ANTI JOIN source USING ({_GOAL_KEY})
"""

PUBLISHED_SCORECARD = f"""
WITH kpi_rows AS MATERIALIZED (
    SELECT row_no AS kpi_id, county_id, {blank_to_null(trim_whitespace("category"))} AS category,
        {blank_to_null(trim_whitespace("measure_name"))} AS measure_name, local_avg, state_avg, national_avg, target_value,
        0::DOUBLE AS progress
    FROM ({COUNTY_BENCHMARKS})
)
SELECT session_id, kpi_id AS row_no, {_GOAL_KEY}, {_NUMERIC_COLUMNS_SQL}, target_value - progress AS gap, {status()} AS status,
    {PERCENT_OF_TARGET_COLUMN}, {GAP_LABEL_COLUMN}
FROM ({SESSION_SHEETS}) JOIN dashboard_sessions USING (session_id) WHERE view_filter IN ('All', category)
"""


def _apply_edits_sql(sheets_cte: str, edits_cte: str) -> str:
    """Build SQL that applies edits to sheets whose ``kpi_id`` is a per-county row number."""
    return f"""
    WITH kpi_rows AS (SELECT * EXCLUDE (origin) FROM {sheets_cte}), cell_edits AS (FROM {edits_cte})
    SELECT kpi_id, {_GOAL_KEY}, {_NUMERIC_COLUMNS_SQL}, origin
    FROM ({SHARED_SHEETS}) JOIN (SELECT kpi_id, {_GOAL_KEY}, origin FROM {sheets_cte}) USING (county_id, kpi_id)"""


def _apply_merge_sql(
    sheets_cte: str, merge_sql: str, origin: str, order_by: str
) -> str:
    """Build SQL that applies a merge to sheets, numbering inserted goals after each county's existing rows."""
    return f"""
    WITH kpi_rows AS (SELECT * EXCLUDE (origin) FROM {sheets_cte})
    SELECT row_number() OVER (PARTITION BY county_id ORDER BY merged.kpi_id NULLS LAST, {order_by}) AS kpi_id,
        {_GOAL_KEY}, {_NUMERIC_COLUMNS_SQL}, coalesce(origin, '{origin}') AS origin
    FROM ({merge_sql}) merged LEFT JOIN (SELECT county_id, kpi_id, origin FROM {sheets_cte}) USING (county_id, kpi_id)"""


_UPLOAD_MERGE_WITH_LINES = f"""
FROM ({SHEET_UPLOAD_MERGE})
LEFT JOIN (SELECT upload_id, {_GOAL_KEY}, max(line_no) AS line_no FROM ({SHEET_LOAD}) GROUP BY ALL)
    USING (upload_id, {_GOAL_KEY})
"""

SHEET_LIFECYCLE = f"""
WITH early_edits AS (FROM cell_edits WHERE edited_at < '2025-01-01'),
later_edits AS (FROM cell_edits WHERE edited_at >= '2025-01-01'),
opened AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER (PARTITION BY county_id ORDER BY kpi_id) AS kpi_id), 'stored' AS origin
    FROM kpi_rows
),
edited AS MATERIALIZED ({_apply_edits_sql("opened", "early_edits")}),
uploaded AS MATERIALIZED ({_apply_merge_sql("edited", _UPLOAD_MERGE_WITH_LINES, "upload", "line_no")}),
refreshed AS MATERIALIZED ({_apply_merge_sql("uploaded", SHEET_BENCHMARK_REFRESH, "benchmark", "category, measure_name")})
SELECT county_id, kpi_id::INT AS row_no, origin, category, measure_name, {_NUMERIC_COLUMNS_SQL},
    target_value - progress AS gap, {status()} AS status
FROM ({_apply_edits_sql("refreshed", "later_edits")})
"""
