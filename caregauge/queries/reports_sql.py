"""DuckDB SQL equivalents of the queries in ``queries.reports``."""

from caregauge.queries.fragments_sql import (
    BAND_LEVELS,
    NO_BREAK_SPACE,
    exact_mean,
    parse_file_lines,
    parse_number_sql,
    margin,
    printed,
    round_to_tenth,
)

EXPORT_LINES = f"""
SELECT *, cells[1] AS label, cells[2] AS total_text,
    cells[if(report_kind = 'uninsured', 8, 4)] AS count_text,
    cells[if(report_kind = 'uninsured', 9, 5)] AS count_margin_text,
    cells[if(report_kind = 'uninsured', 10, 6)] AS percent_text
FROM ({parse_file_lines("report_files")})
"""

CURRENT_FILES = """
SELECT file_id, county_id, survey_year, report_kind FROM report_files
QUALIFY row_number() OVER (
    PARTITION BY county_id, survey_year, report_kind ORDER BY downloaded_at DESC, file_id DESC) = 1
"""

IS_SECTION_HEADING = """(report_kind IN ('private', 'public')
    AND contains(label, upper(report_kind) || ' HEALTH INSURANCE ALONE OR IN COMBINATION'))"""

# Map the age labels used by each of the four report kinds to age bands.
BAND_FROM_LABEL = """CASE report_kind
    WHEN 'poverty' THEN CASE
        WHEN contains(label, 'Under 18 years') THEN '18 and under'
        WHEN contains(label, '18 to 34 years') THEN '19-34'
        WHEN contains(label, '35 to 64 years') THEN '35-64'
        WHEN contains(label, '65 years and over') THEN '65+' END
    WHEN 'uninsured' THEN CASE
        WHEN regexp_matches(label, 'Under 6|6 to 18') THEN '18 and under'
        WHEN regexp_matches(label, '19 to 25|26 to 34') THEN '19-34'
        WHEN regexp_matches(label, '35 to 44|45 to 54|55 to 64') THEN '35-64'
        WHEN regexp_matches(label, '65 to 74|75 years and older') THEN '65+' END
    ELSE CASE
        WHEN regexp_matches(label, 'Under 6|6 to 18|Under 19') THEN '18 and under'
        WHEN regexp_matches(label, '19 to 25|26 to 34') THEN '19-34'
        WHEN regexp_matches(label, '35 to 44|45 to 54|55 to 64') THEN '35-64'
        WHEN report_kind = 'private' AND contains(label, '19 to 64') THEN '35-64'
        WHEN regexp_matches(label, '65 to 74|75') THEN '65+' END
    END"""

REPORT_SCAN = f"""
SELECT file_id, line_no, report_kind, label, total_text, count_text, percent_text
FROM ({EXPORT_LINES}) WHERE line_no >= 3
"""

REPORT_VALIDATION = f"""
WITH measured AS (
    SELECT file_id,
        max(cells[2]) FILTER (line_no = 1) AS first_header,
        count(*) FILTER (line_no >= 3) AS n_rows,
        count(*) FILTER (line_no >= 3 AND len(cells) <> if(report_kind = 'uninsured', 11, 7)) AS ragged_rows,
        min(line_no) FILTER (line_no >= 3 AND {IS_SECTION_HEADING}) AS marker_line,
        max(line_no) AS last_line
    FROM ({EXPORT_LINES}) GROUP BY file_id
)
SELECT file_id, file_id IN (SELECT file_id FROM ({CURRENT_FILES})) AS is_current,
    coalesce(m.n_rows, 0)::INT AS n_rows, coalesce(m.ragged_rows, 0)::INT AS ragged_rows, marker_line,
    CASE WHEN coalesce(m.n_rows, 0) = 0 THEN 'empty'
        WHEN county_name IS NULL THEN 'unknown_county'
        WHEN starts_with(first_header, county_name || ', ' || state_name || '!!') IS NOT TRUE THEN 'wrong_geography'
        WHEN report_kind IN ('private', 'public') AND (marker_line < last_line) IS NOT TRUE THEN 'no_section'
        WHEN m.ragged_rows > 0 THEN 'ragged' ELSE 'ok' END AS verdict
FROM report_files LEFT JOIN measured m USING (file_id) LEFT JOIN counties USING (county_id)
"""

REPORT_CELLS = f"""
WITH lines AS ({EXPORT_LINES}),
pairs AS (
    SELECT file_id, pair_no::INT AS pair_no, string_split(cells[2 * pair_no], '!!') AS pieces
    FROM (SELECT *, unnest(range(1, len(cells) // 2 + 1)) AS pair_no FROM lines WHERE line_no = 1)
),
texts AS (
    SELECT file_id, line_no, pair_no, pieces, label,
        cells[2 * pair_no] AS estimate_text, cells[2 * pair_no + 1] AS margin_text
    FROM lines JOIN pairs USING (file_id) WHERE line_no >= 2
)
SELECT file_id, line_no, pair_no, pieces[1] AS geography, pieces[2] AS column_group,
    ltrim(label, {NO_BREAK_SPACE}) AS label, {parse_number_sql("estimate_text")} AS estimate,
    {margin("margin_text")} AS margin, if(estimate IS NULL, estimate_text, NULL) AS sentinel
FROM texts WHERE coalesce(estimate_text, margin_text) IS NOT NULL
"""

REPORT_OUTLINE = f"""
WITH RECURSIVE labelled AS (
    SELECT file_id, line_no, ltrim(label, {NO_BREAK_SPACE}) AS caption,
        ((length(label) - length(caption)) // 4)::INT AS depth
    FROM ({REPORT_SCAN}) WHERE label IS NOT NULL
),
linked AS (
    SELECT child.file_id, child.line_no, child.depth, child.caption, max(above.line_no) AS parent_line
    FROM labelled child LEFT JOIN labelled above
        ON above.file_id = child.file_id AND above.line_no < child.line_no AND above.depth < child.depth
    GROUP BY ALL
),
paths AS (
    SELECT *, caption AS label_path FROM linked WHERE parent_line IS NULL
    UNION ALL
    SELECT child.*, parent.label_path || ' > ' || child.caption
    FROM linked child JOIN paths parent ON parent.file_id = child.file_id AND parent.line_no = child.parent_line
)
SELECT *, NOT EXISTS (
    SELECT 1 FROM linked child WHERE child.file_id = paths.file_id AND child.parent_line = paths.line_no) AS is_leaf
FROM paths
"""

BAND_LINES = f"""
WITH placed AS (
    SELECT *, {BAND_FROM_LABEL} AS band,
        row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS row_no,
        min(if({IS_SECTION_HEADING}, line_no, NULL)) OVER (PARTITION BY file_id) AS marker_line
    FROM ({EXPORT_LINES})
    WHERE line_no >= 3 AND (report_kind = 'poverty' AND percent_text IN ('-', '(X)')) IS NOT TRUE
)
SELECT file_id, report_kind, line_no, band,
    {parse_number_sql("total_text")} AS row_total, {parse_number_sql("count_text")} AS row_count,
    {parse_number_sql("percent_text")} AS row_percent, {margin("count_margin_text")} AS row_margin
FROM placed
WHERE band IS NOT NULL AND CASE report_kind
    WHEN 'poverty' THEN row_no <= 16
    WHEN 'uninsured' THEN row_no <= 30
    ELSE line_no > marker_line AND regexp_matches(label, 'Under|to|years') END
QUALIFY report_kind <> 'poverty' OR row_number() OVER (PARTITION BY file_id, band ORDER BY line_no) = 1
"""

FILE_BANDS = f"""
SELECT file_id, report_kind, band,
    first(row_total ORDER BY line_no) FILTER (row_total IS NOT NULL) AS band_total,
    if(report_kind = 'poverty', max(row_count), coalesce(sum(row_count), 0)) AS band_count,
    {exact_mean("row_percent")} AS band_percent, min(line_no) AS line_no
FROM ({BAND_LINES}) GROUP BY file_id, report_kind, band
"""

POVERTY_BANDS = (
    f"SELECT * EXCLUDE (report_kind) FROM ({FILE_BANDS}) WHERE report_kind = 'poverty'"
)
PRIVATE_BANDS = f"SELECT * EXCLUDE (report_kind, line_no) FROM ({FILE_BANDS}) WHERE report_kind = 'private'"
PUBLIC_BANDS = f"SELECT * EXCLUDE (report_kind, line_no) FROM ({FILE_BANDS}) WHERE report_kind = 'public'"
UNINSURED_BANDS = f"SELECT * EXCLUDE (report_kind, line_no) FROM ({FILE_BANDS}) WHERE report_kind = 'uninsured'"

POOLED_BAND_RATES = f"""
SELECT file_id, band, report_kind, count(*) FILTER (usable)::INT AS n_lines,
    coalesce(sum(row_total) FILTER (usable), 0) AS pooled_total,
    coalesce(sum(row_count) FILTER (usable), 0) AS pooled_count,
    100 * pooled_count / nullif(pooled_total, 0) AS pooled_percent,
    if(count(row_margin) FILTER (usable) = n_lines, sqrt(sum(row_margin ** 2) FILTER (usable)), NULL) AS count_margin,
    {exact_mean("row_percent")} AS unweighted_percent
FROM (SELECT *, row_total + row_count IS NOT NULL AS usable FROM ({BAND_LINES}))
WHERE report_kind <> 'poverty' GROUP BY file_id, band, report_kind
"""

BAND_RELIABILITY = f"""
SELECT *, count_margin / 1.645 / nullif(abs(band_count), 0) AS variation,
    CASE WHEN count_margin IS NULL THEN NULL WHEN variation <= 0.12 THEN 'high' WHEN variation <= 0.4 THEN 'medium'
        ELSE 'low' END AS reliability
FROM (
    SELECT county_id, survey_year, report_kind, band, sum(row_count) AS band_count,
        if(count(row_count + row_margin) = count(row_count),
            sqrt(sum(row_margin ** 2) FILTER (row_count IS NOT NULL)), NULL) AS count_margin
    FROM ({BAND_LINES}) JOIN ({CURRENT_FILES}) USING (file_id, report_kind) GROUP BY ALL
)
"""

BAND_RULE_AUDIT = f"""
SELECT report_kind, ltrim(label, {NO_BREAK_SPACE}) AS caption, max({BAND_FROM_LABEL}) AS band,
    count(*) AS n_lines, count(DISTINCT file_id) AS n_files, count(used) AS n_used
FROM ({REPORT_SCAN}) LEFT JOIN (SELECT file_id, line_no, true AS used FROM ({BAND_LINES})) USING (file_id, line_no)
WHERE label IS NOT NULL GROUP BY 1, 2
"""

BAND_TOTAL_RECONCILIATION = f"""
SELECT file_id, report_kind, count(*)::INT AS n_bands, coalesce(sum(band_count), 0) AS band_sum, printed_count,
    band_sum - printed_count AS difference,
    CASE WHEN printed_count IS NULL THEN 'no_total' WHEN difference > 0.5 THEN 'over'
        WHEN difference < -0.5 THEN 'under' ELSE 'equal' END AS finding
FROM ({FILE_BANDS}) LEFT JOIN (
    SELECT file_id, {parse_number_sql("count_text")} AS printed_count FROM ({EXPORT_LINES}) WHERE line_no = 2
) USING (file_id)
GROUP BY file_id, report_kind, printed_count
"""

CURRENT_BANDS = f"""
SELECT county_id, survey_year, report_kind, band, band_total, band_count, band_percent
FROM ({FILE_BANDS}) JOIN ({CURRENT_FILES}) USING (file_id, report_kind)
"""

ALIGNED_BANDS = f"""
WITH bands AS MATERIALIZED ({CURRENT_BANDS})
SELECT county_id, survey_year, band,
    poverty.band_total AS poverty_total, private.band_total AS private_total,
    public.band_total AS public_total, uninsured.band_total AS uninsured_total,
    poverty.band_count AS poverty_count, poverty.band_percent AS poverty_percent,
    private.band_count AS private_count, private.band_percent AS private_percent,
    public.band_count AS public_count, public.band_percent AS public_percent,
    uninsured.band_count AS uninsured_count, uninsured.band_percent AS uninsured_percent
FROM (FROM bands WHERE report_kind = 'poverty') poverty
FULL JOIN (FROM bands WHERE report_kind = 'private') private USING (county_id, survey_year, band)
FULL JOIN (FROM bands WHERE report_kind = 'public') public USING (county_id, survey_year, band)
FULL JOIN (FROM bands WHERE report_kind = 'uninsured') uninsured USING (county_id, survey_year, band)
"""

BAND_PROFILE = f"""
SELECT county_id, survey_year, band, list_position({BAND_LEVELS}, band) AS band_rank,
    coalesce(poverty_total, private_total, public_total, uninsured_total) AS total_pop, COLUMNS('_(count|percent)$')
FROM ({ALIGNED_BANDS})
"""

BAND_PROFILE_UPDATE = f"""
WITH earlier_files AS (FROM report_files WHERE downloaded_at < TIMESTAMP '2025-01-01'),
old AS (WITH report_files AS (FROM earlier_files) {BAND_PROFILE}),
new AS ({BAND_PROFILE}),
compared AS (
    SELECT county_id, survey_year, band,
        CASE WHEN o.figures IS NULL THEN 'inserted' WHEN n.figures IS NULL THEN 'deleted'
            WHEN list_bool_or(list_transform(list_zip(o.figures, n.figures),
                lambda pair: (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1e-9)) THEN 'updated'
            ELSE 'unchanged' END AS change_type
    FROM (SELECT *, [*COLUMNS('_(pop|count|percent)$')] AS figures FROM old) o
    FULL JOIN (SELECT *, [*COLUMNS('_(pop|count|percent)$')] AS figures FROM new) n USING (county_id, survey_year, band)
)
SELECT * EXCLUDE (band_rank) FROM compared NATURAL JOIN new
UNION ALL
SELECT * EXCLUDE (band_rank) FROM compared NATURAL JOIN old WHERE change_type = 'deleted'
"""

SERIES_ROWS = f"""
SELECT county_id, survey_year, series, band, series_percent, series_count FROM ({BAND_PROFILE})
UNPIVOT INCLUDE NULLS ((series_percent, series_count) FOR series IN (
    (poverty_percent, poverty_count) AS 'Poverty Rate', (private_percent, private_count) AS 'Private Insurance',
    (public_percent, public_count) AS 'Public Insurance', (uninsured_percent, uninsured_count) AS 'Uninsured'))
"""

CHART_SERIES = f"""
SELECT county_id, survey_year, if(series = 'Poverty Rate', 'poverty', 'insurance') AS chart, series, band,
    list_position({BAND_LEVELS}, band) AS band_rank, series_percent, series_count,
    series || ': ' || {printed(round_to_tenth("series_percent"))}
        || if(chart = 'poverty', ' %' || chr(10) || 'Count (individuals): ', ' %<br>Count: ')
        || {printed("series_count")} AS hover_text
FROM ({SERIES_ROWS}) WHERE series <> 'Poverty Rate' OR series_percent IS NOT NULL
"""

_STATE_AGGREGATES = ", ".join(
    f"""coalesce(sum({kind}_count), 0) AS {kind}_count,
    sum({kind}_percent * p.total_pop) FILTER (p.total_pop > 0)
        / sum(p.total_pop) FILTER (p.total_pop > 0 AND {kind}_percent IS NOT NULL) AS {kind}_percent"""
    for kind in ("poverty", "private", "public", "uninsured")
)
STATE_BAND_PROFILE = f"""
SELECT if(grouping(state_name) = 0, 'state', 'national') AS scope, state_name, survey_year, band,
    count(*) AS n_counties, coalesce(sum(total_pop), 0) AS total_pop, {_STATE_AGGREGATES}
FROM ({BAND_PROFILE}) p JOIN counties USING (county_id)
GROUP BY survey_year, band, ROLLUP (state_name)
"""

_NON_NULL_RATES = f"FROM ({CURRENT_BANDS}) WHERE band_percent IS NOT NULL"

AGE_STANDARDIZED_RATES = f"""
WITH weights AS (
    SELECT survey_year, band,
        coalesce(sum(total_pop), 0) / nullif(sum(sum(total_pop)) OVER (PARTITION BY survey_year), 0) AS weight
    FROM ({BAND_PROFILE}) GROUP BY survey_year, band
)
SELECT county_id, survey_year, report_kind, sum(weight * band_percent) AS standardized_percent
FROM ({_NON_NULL_RATES}) JOIN weights USING (survey_year, band) GROUP BY ALL HAVING count(*) = 4
"""

BAND_YEAR_CHANGE = f"""
WITH rates AS MATERIALIZED ({_NON_NULL_RATES})
SELECT now.county_id, now.band, now.report_kind, now.survey_year, past.survey_year AS previous_year,
    now.band_percent, past.band_percent AS previous_percent, now.band_percent - past.band_percent AS point_change,
    now.band_count - past.band_count AS count_change
FROM rates now ASOF JOIN rates past ON now.county_id = past.county_id AND now.band = past.band
    AND now.report_kind = past.report_kind AND now.survey_year > past.survey_year
"""

AGE_TAKEAWAYS = f"""
SELECT county_id, survey_year, report_kind, count(*)::INT AS n_bands,
    first(band ORDER BY band_percent DESC, list_position({BAND_LEVELS}, band)) AS highest_band,
    max(band_percent) AS highest_percent,
    first(band ORDER BY band_percent, list_position({BAND_LEVELS}, band)) AS lowest_band,
    min(band_percent) AS lowest_percent, highest_percent / nullif(lowest_percent, 0) AS rate_ratio
FROM ({_NON_NULL_RATES}) GROUP BY county_id, survey_year, report_kind HAVING count(*) >= 2
"""

COUNTY_HEADLINE_RATES = f"""
WITH totals AS (
    SELECT file_id, {parse_number_sql("total_text")} AS total, {parse_number_sql("percent_text")} AS rate
    FROM ({EXPORT_LINES}) WHERE line_no = 2
)
SELECT county_id, survey_year,
    first(total ORDER BY list_position(['poverty', 'private', 'public', 'uninsured'], report_kind))
        FILTER (total IS NOT NULL) AS population,
    max(rate) FILTER (report_kind = 'poverty') AS poverty_percent,
    max(rate) FILTER (report_kind = 'private') AS private_percent,
    max(rate) FILTER (report_kind = 'public') AS public_percent,
    max(rate) FILTER (report_kind = 'uninsured') AS uninsured_percent
FROM ({CURRENT_FILES}) LEFT JOIN totals USING (file_id) GROUP BY ALL
"""

SUBGROUP_DISPARITIES = f"""
WITH rates AS MATERIALIZED (
    SELECT *, estimate::DECIMAL(18, 6)::DECIMAL(19, 6) AS rate, margin::DECIMAL(18, 6)::DECIMAL(19, 6) AS spread
    FROM ({REPORT_CELLS}) JOIN ({CURRENT_FILES}) USING (file_id)
    WHERE (report_kind, pair_no) IN (('poverty', 3), ('uninsured', 5))
)
SELECT part.file_id, part.line_no, part.county_id, part.survey_year, part.report_kind, label_path,
    part.estimate AS group_percent, whole.estimate AS overall_percent,
    if(part.estimate > whole.estimate, 'higher', 'lower') AS direction
FROM rates part JOIN ({REPORT_OUTLINE}) USING (file_id, line_no)
JOIN rates whole ON whole.file_id = part.file_id AND whole.line_no = 2
WHERE (part.rate - whole.rate) * (part.rate - whole.rate) > part.spread * part.spread + whole.spread * whole.spread
"""

_FILE_NAME_PATTERN = r"survey([0-9]{4})\.(poverty|private|public|uninsured)"

DOWNLOAD_INTAKE = f"""
WITH described AS MATERIALIZED (
    SELECT file_id, file_name, downloaded_at, file_text, header,
        TRY_CAST(regexp_extract(file_name, '{_FILE_NAME_PATTERN}', 1) AS INT) AS survey_year,
        nullif(regexp_extract(file_name, '{_FILE_NAME_PATTERN}', 2), '') AS report_kind,
        (SELECT if(count(*) = 1, min(counties.county_id), NULL) FROM counties
         WHERE county_name || ', ' || state_name = split_part(header, '!!', 1)) AS county_id
    FROM report_files LEFT JOIN (
        SELECT file_id, cells[2] AS header FROM ({EXPORT_LINES}) WHERE line_no = 1 AND contains(cells[2], '!!')
    ) USING (file_id)
),
yields AS (
    WITH report_files AS (SELECT * EXCLUDE (header) FROM described)
    SELECT file_id, count(DISTINCT band) AS n FROM ({BAND_LINES}) GROUP BY file_id
),
judged AS (
    SELECT file_id, county_id, survey_year, report_kind,
        CASE WHEN survey_year IS NULL THEN 'bad_name' WHEN header IS NULL THEN 'no_header'
            WHEN county_id IS NULL THEN 'unknown_county'
            WHEN row_number() OVER (
                PARTITION BY county_id, survey_year, report_kind ORDER BY downloaded_at DESC, file_id DESC
            ) = 1 THEN 'current' ELSE 'superseded' END AS verdict
    FROM described
)
SELECT judged.*, if(verdict = 'current', coalesce(n, 0), 0)::INT AS n_bands FROM judged LEFT JOIN yields USING (file_id)
"""
