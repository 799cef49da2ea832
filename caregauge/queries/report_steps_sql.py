"""DuckDB SQL equivalents of the queries in ``queries.report_steps``."""

from caregauge.queries.fragments_sql import BAND_LEVELS, exact_mean, parse_number_sql
from caregauge.queries.reports_sql import (
    ALIGNED_BANDS,
    BAND_LINES,
    BAND_FROM_LABEL,
    BAND_PROFILE,
    CHART_SERIES,
    CURRENT_BANDS,
    IS_SECTION_HEADING,
    REPORT_SCAN,
    SERIES_ROWS,
)

_ROWS_WITH_BAND = f"SELECT *, {BAND_FROM_LABEL} AS band FROM ({REPORT_SCAN})"

SELECT_RENAME = f"""
SELECT file_id, report_kind, line_no, label AS group_label,
    total_text AS band_total, count_text AS band_count, percent_text AS band_percent
FROM ({REPORT_SCAN})
"""

DROP_SENTINELS = f"""
SELECT * FROM ({REPORT_SCAN})
WHERE report_kind = 'poverty' AND (percent_text IS NULL OR percent_text NOT IN ('-', '(X)'))
"""

HEAD_ROWS = f"""
SELECT file_id, line_no, label FROM ({DROP_SENTINELS} UNION ALL FROM ({REPORT_SCAN}) WHERE report_kind = 'uninsured')
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= if(report_kind = 'poverty', 16, 30)
"""

FIND_MARKER = f"""
SELECT file_id, min(line_no) AS marker_line
FROM report_files LEFT JOIN (SELECT file_id, line_no FROM ({REPORT_SCAN}) WHERE {IS_SECTION_HEADING}) USING (file_id)
WHERE report_kind IN ('private', 'public') GROUP BY file_id
"""

ROWS_AFTER_MARKER = f"""
SELECT file_id, line_no, label FROM ({REPORT_SCAN}) JOIN ({FIND_MARKER}) USING (file_id) WHERE line_no > marker_line
"""

FILTER_REGEX = f"""
SELECT * FROM ({REPORT_SCAN}) WHERE report_kind IN ('private', 'public') AND regexp_matches(label, 'Under|to|years')
"""

BAND_BY_REGEX = f"SELECT file_id, line_no, label, band FROM ({_ROWS_WITH_BAND})"
FILTER_NOT_NULL = f"SELECT * FROM ({_ROWS_WITH_BAND}) WHERE band IS NOT NULL"
MAP_LOOKUP = f"SELECT file_id, line_no, band, list_position({BAND_LEVELS}, band) AS band_rank FROM ({_ROWS_WITH_BAND})"

PARSE_FORMATTED_NUMBER = f"""
SELECT printed, count(*) AS n_cells, {parse_number_sql("printed")} AS number
FROM (SELECT unnest([total_text, count_text, percent_text]) AS printed FROM ({REPORT_SCAN})) GROUP BY printed
"""

DERIVE_COLUMNS = f"""
SELECT file_id, line_no, band, {parse_number_sql("total_text")} AS row_total,
    {parse_number_sql("count_text")} AS row_count, {parse_number_sql("percent_text")} AS row_percent
FROM ({_ROWS_WITH_BAND})
"""

FIRST_PER_KEY = f"""
SELECT * FROM ({FILTER_NOT_NULL}) WHERE report_kind = 'poverty'
QUALIFY row_number() OVER (PARTITION BY file_id, band ORDER BY line_no) = 1
"""

GROUP_SUM = f"SELECT file_id, band, coalesce(sum(row_count), 0) AS count_sum FROM ({BAND_LINES}) GROUP BY ALL"
GROUP_MEAN = f"SELECT file_id, band, {exact_mean('row_percent')} AS percent_mean FROM ({BAND_LINES}) GROUP BY ALL"
GROUP_FIRST_NON_NULL = f"""
SELECT file_id, band, first(row_total ORDER BY line_no) FILTER (row_total IS NOT NULL) AS first_total
FROM ({BAND_LINES}) GROUP BY ALL
"""

BAND_PICK = f"SELECT * FROM ({CURRENT_BANDS}) WHERE report_kind = 'poverty'"
BAND_ROLLUP_SECTION = (
    f"SELECT * FROM ({CURRENT_BANDS}) WHERE report_kind IN ('private', 'public')"
)
BAND_ROLLUP_HEAD = f"SELECT * FROM ({CURRENT_BANDS}) WHERE report_kind = 'uninsured'"

FULL_OUTER_ALIGN = (
    f"SELECT county_id, survey_year, band, COLUMNS('_total$') FROM ({ALIGNED_BANDS})"
)

COALESCE_PRIORITY = f"""
SELECT county_id, survey_year, band, band_total AS total_pop, report_kind
FROM ({CURRENT_BANDS}) WHERE band_total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY county_id, survey_year, band
    ORDER BY list_position(['poverty', 'private', 'public', 'uninsured'], report_kind)) = 1
"""

SELECT_DROP = f"SELECT county_id, survey_year, band, total_pop, COLUMNS('_percent$') FROM ({BAND_PROFILE})"

SORT_BY_RANK = f"""
SELECT county_id, survey_year, band, total_pop,
    row_number() OVER (PARTITION BY county_id, survey_year ORDER BY band_rank)::INT AS row_no
FROM ({BAND_PROFILE})
"""

UNPIVOT_SERIES = SERIES_ROWS
SERIES_LABEL = (
    f"SELECT county_id, survey_year, band, series, hover_text FROM ({CHART_SERIES})"
)
