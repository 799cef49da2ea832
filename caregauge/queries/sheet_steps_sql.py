"""DuckDB SQL equivalents of the queries in ``queries.sheet_steps``."""

from caregauge.queries.fragments_sql import number, status
from caregauge.queries.scorecards_sql import (
    GAP_LABEL_COLUMN,
    LOCATED_EDITS,
    PERCENT_OF_TARGET_COLUMN,
    SHARED_SHEETS,
)

ENSURE_COLUMN_DEFAULT = "SELECT *, 0::DOUBLE AS progress FROM manual_rows"

DISTINCT_CHOICES = """
WITH sheets AS (FROM kpi_rows JOIN counties USING (county_id))
SELECT DISTINCT state_name, 1 AS choice_no, 'All' AS choice FROM sheets
UNION ALL
SELECT state_name, (1 + row_number() OVER (PARTITION BY state_name ORDER BY min(kpi_id)))::INT, category
FROM sheets GROUP BY state_name, category
"""

FILTER_OPTIONAL = """
SELECT 'All' AS choice, * FROM kpi_rows UNION ALL SELECT category, * FROM kpi_rows WHERE category = 'Breathing'
"""

PAGE_ROWS = "SELECT * FROM kpi_rows ORDER BY local_avg DESC NULLS LAST, kpi_id LIMIT 10"

LENIENT_NUMBER = f"""
SELECT raw_value, count(*) AS n_edits, {number("raw_value")} AS new_value FROM cell_edits GROUP BY raw_value
"""

RESOLVE_VIEW_CELL = f"SELECT edit_id, kpi_id, column_name FROM ({LOCATED_EDITS})"
APPLY_CELL_EDITS = (
    f"SELECT * EXCLUDE (last_edit_id, gap, status) FROM ({SHARED_SHEETS})"
)

GAP_TO_TARGET = "SELECT kpi_id, target_value, progress, target_value - progress AS gap FROM kpi_rows"
GAP_STATUS = (
    f"SELECT kpi_id, target_value, progress, {status()} AS status FROM kpi_rows"
)
PERCENT_OF_TARGET = (
    f"SELECT kpi_id, target_value, progress, {PERCENT_OF_TARGET_COLUMN} FROM kpi_rows"
)
GAP_LABEL = f"SELECT *, {GAP_LABEL_COLUMN} FROM ({GAP_TO_TARGET})"
