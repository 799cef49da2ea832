"""DuckDB SQL equivalents of the queries in ``queries.benchmarks``."""

from caregauge.queries.fragments_sql import (
    NO_BREAK_SPACE,
    blank_to_null,
    exact_mean,
    round_to_tenth,
    status,
    trim_whitespace,
)
from caregauge.queries.observations_sql import (
    CURRENT_OBSERVATIONS,
    OBSERVATION_UPSERT,
    USABLE_RATES,
)
from caregauge.queries.reports_sql import (
    BAND_PROFILE,
    CHART_SERIES,
    COUNTY_HEADLINE_RATES,
)
from caregauge.queries.scorecards_sql import GAP_LABEL_COLUMN, SHARED_SHEETS

ROUNDED_MEAN = round_to_tenth(f"({exact_mean('data_value')})")
IN_HOME_STATE = "state_name = 'Norvessa'"
HOME_PLACES = "['Aldermoth', 'Brixhollow', 'Quillmere', 'Tarnwick']"
IN_HOME_AREA = f"{IN_HOME_STATE} AND place_name IN {HOME_PLACES}"

_COUNTY_PLACE_MEMBERS = """
SELECT DISTINCT county_id, state_name, place_name FROM counties JOIN county_places USING (county_id)
WHERE place_name IS NOT NULL
"""

HOME_AVERAGES = f"""
SELECT category, measure_name, local_avg, state_avg, national_avg, target_value
FROM measure_catalog
NATURAL JOIN (SELECT measure_name, {ROUNDED_MEAN} AS local_avg FROM place_observations WHERE {IN_HOME_AREA} GROUP BY 1)
NATURAL JOIN (SELECT measure_name, {ROUNDED_MEAN} AS state_avg FROM place_observations WHERE {IN_HOME_STATE} GROUP BY 1)
NATURAL JOIN (SELECT measure_name, {ROUNDED_MEAN} AS national_avg FROM place_observations GROUP BY 1)
"""

BENCHMARK_TABLE = f"""
SELECT row_number() OVER (ORDER BY part, category, measure_name)::INT AS row_no, * EXCLUDE (part)
FROM (
    SELECT 0 AS part, * FROM ({HOME_AVERAGES})
    UNION ALL SELECT 1, 'Mood and Mind', 'Crisis Admissions', 2.87, 2.03, 1.9, 1.72
    UNION ALL SELECT 2, 'Mothers’ Care', 'Early Births', 9.4, 7.15, 7.7, 6.35
)
"""

COUNTY_AVERAGES = f"""
SELECT county_id, category, measure_name, local_avg, state_avg, national_avg, target_value
FROM (
    SELECT county_id, state_name, measure_name, {ROUNDED_MEAN} AS local_avg
    FROM place_observations JOIN ({_COUNTY_PLACE_MEMBERS}) USING (state_name, place_name) GROUP BY 1, 2, 3
)
NATURAL JOIN (SELECT state_name, measure_name, {ROUNDED_MEAN} AS state_avg FROM place_observations GROUP BY 1, 2)
NATURAL JOIN (SELECT measure_name, {ROUNDED_MEAN} AS national_avg FROM place_observations GROUP BY 1)
NATURAL JOIN measure_catalog
"""

COUNTY_BENCHMARKS = f"""
SELECT county_id,
    row_number() OVER (PARTITION BY county_id ORDER BY entry_id NULLS FIRST, category, measure_name)::INT AS row_no,
    entry_id, category, measure_name, local_avg, state_avg, national_avg, target_value
FROM (FROM ({COUNTY_AVERAGES}) UNION ALL BY NAME FROM manual_rows SEMI JOIN counties USING (county_id))
"""

# Expects observation names to be repaired already, because DuckDB lacks the Unicode normalization form that step needs.
RELEASE_AFTER_NAME_REPAIR = f"""
WITH usable AS (FROM ({OBSERVATION_UPSERT}) WHERE (data_value BETWEEN 0 AND 100) IS NOT FALSE),
counts AS (
    SELECT county_id, measure_name, count(*) AS n_figures,
        count(*) FILTER (change_type IN ('inserted', 'updated')) AS n_delivered
    FROM usable JOIN ({_COUNTY_PLACE_MEMBERS}) USING (state_name, place_name) GROUP BY ALL
)
SELECT released.*, if(entry_id IS NULL, n_figures, NULL) AS n_figures,
    if(entry_id IS NULL, n_delivered, NULL) AS n_delivered
FROM ({COUNTY_BENCHMARKS.replace("place_observations", "usable")}) released
LEFT JOIN counts USING (county_id, measure_name)
"""

OPENING_SCORECARD = f"""
SELECT county_id, row_no, {blank_to_null(trim_whitespace("category"))} AS category,
    {blank_to_null(trim_whitespace("measure_name"))} AS measure_name, target_value, 0::DOUBLE AS progress,
    target_value AS gap, {status()} AS status, {GAP_LABEL_COLUMN}
FROM ({COUNTY_BENCHMARKS})
"""

PUBLISH_ALL = f"""
SELECT output_name, county_id, count(*) AS n_rows
FROM (
    SELECT 'band_profile' AS output_name, county_id FROM ({BAND_PROFILE})
    UNION ALL SELECT 'chart_series', county_id FROM ({CHART_SERIES})
    UNION ALL SELECT 'county_benchmarks', county_id FROM ({COUNTY_BENCHMARKS})
    UNION ALL SELECT 'opening_scorecard', county_id FROM ({OPENING_SCORECARD})
)
GROUP BY ALL
"""

_SCOPE_AGGREGATES = (
    f"count(*) AS n_rows, count(data_value) AS n_values, {ROUNDED_MEAN} AS avg_value"
)
SCOPE_ROLLUP = f"""
WITH facts AS (FROM place_observations JOIN measure_catalog USING (measure_name))
SELECT category, measure_name, 'place' AS scope, state_name, place_name, {_SCOPE_AGGREGATES}
FROM facts WHERE state_name IS NOT NULL AND place_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT category, measure_name, 'state', state_name, NULL, {_SCOPE_AGGREGATES}
FROM facts WHERE state_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT category, measure_name, 'national', NULL, NULL, {_SCOPE_AGGREGATES} FROM facts GROUP BY ALL
"""

_WEIGHTED_MEAN = "sum(population * data_value) / sum(population)"
WEIGHTED_BENCHMARKS = f"""
WITH rates AS MATERIALIZED (FROM ({USABLE_RATES}) WHERE population > 0)
SELECT county_id, measure_name, data_year, local_rate, state_rate, national_rate, local_population,
    local_population * local_rate / 100 AS estimated_cases
FROM (
    SELECT county_id, state_name, measure_name, data_year, {_WEIGHTED_MEAN} AS local_rate,
        sum(population)::BIGINT AS local_population
    FROM rates JOIN ({_COUNTY_PLACE_MEMBERS}) USING (state_name, place_name) GROUP BY ALL
)
NATURAL JOIN (SELECT state_name, measure_name, data_year, {_WEIGHTED_MEAN} AS state_rate FROM rates GROUP BY ALL)
NATURAL JOIN (SELECT measure_name, data_year, {_WEIGHTED_MEAN} AS national_rate FROM rates GROUP BY ALL)
"""

BENCHMARK_TRENDS = f"""
WITH rates AS MATERIALIZED ({USABLE_RATES})
SELECT county_id, measure_name, data_year, local_mean, state_mean, local_mean - state_mean AS excess,
    target_value - local_mean AS gap, lag(data_year) OVER years AS previous_year,
    excess - lag(local_mean - state_mean) OVER years AS excess_change
FROM (
    SELECT county_id, state_name, measure_name, data_year, target_value, {exact_mean("data_value")} AS local_mean
    FROM rates JOIN ({_COUNTY_PLACE_MEMBERS}) USING (state_name, place_name) GROUP BY ALL
)
NATURAL JOIN (
    SELECT state_name, measure_name, data_year, {exact_mean("data_value")} AS state_mean FROM rates GROUP BY ALL)
WINDOW years AS (PARTITION BY county_id, measure_name ORDER BY data_year)
"""

BENCHMARK_DISTORTION = f"""
SELECT county_id, measure_name, local_avg, clean_avg, local_avg - clean_avg AS distortion
FROM ({COUNTY_AVERAGES}) LEFT JOIN (
    SELECT county_id, measure_name, {ROUNDED_MEAN} AS clean_avg
    FROM ({CURRENT_OBSERVATIONS}) JOIN ({_COUNTY_PLACE_MEMBERS}) USING (state_name, place_name)
    WHERE data_value BETWEEN 0 AND 100 GROUP BY 1, 2
) USING (county_id, measure_name)
WHERE local_avg IS NOT NULL AND local_avg IS DISTINCT FROM clean_avg
"""

COUNTY_MEASURE_RANKS = f"""
SELECT county_id, state_name, measure_name, local_avg,
    rank() OVER (PARTITION BY measure_name, state_name ORDER BY local_avg DESC)::INT AS state_rank,
    rank() OVER (PARTITION BY measure_name ORDER BY local_avg DESC)::INT AS national_rank,
    100 * cume_dist() OVER (PARTITION BY measure_name ORDER BY local_avg) AS national_percentile
FROM ({COUNTY_AVERAGES}) JOIN counties USING (county_id) WHERE local_avg IS NOT NULL
"""

TOP_DISPARITIES = f"""
SELECT county_id,
    row_number() OVER (PARTITION BY county_id ORDER BY abs(local_avg / state_avg - 1) DESC, measure_name)::INT
        AS disparity_rank,
    category, measure_name, local_avg, state_avg, local_avg / state_avg - 1 AS relative_gap
FROM ({COUNTY_AVERAGES}) WHERE local_avg IS NOT NULL AND state_avg > 0 QUALIFY disparity_rank <= 3
"""

DROPPED_MEASURES = f"""
WITH local AS (
    SELECT county_id, measure_name, count(data_value) AS n_values
    FROM place_observations JOIN ({_COUNTY_PLACE_MEMBERS}) USING (state_name, place_name) GROUP BY ALL
),
observed AS (SELECT DISTINCT state_name, measure_name, true AS in_state FROM place_observations),
expected AS (SELECT *, unnest((SELECT list(measure_name) FROM measure_catalog)) AS measure_name FROM counties)
SELECT county_id, category, measure_name,
    CASE WHEN (measure_name IN (SELECT measure_name FROM observed)) IS NOT TRUE THEN 'never_observed'
        WHEN in_state IS NULL THEN 'not_in_state' WHEN n_values IS NULL THEN 'no_local_rows'
        ELSE 'all_values_null' END AS reason
FROM expected JOIN measure_catalog USING (measure_name)
LEFT JOIN local USING (county_id, measure_name) LEFT JOIN observed USING (state_name, measure_name)
WHERE coalesce(n_values, 0) = 0
"""

_NORMALIZED_PLACE_NAME = (
    f"replace(replace(lower(place_name), ' ', ''), {NO_BREAK_SPACE}, '') AS spelling"
)
PLACE_LIST_AUDIT = f"""
WITH observed AS MATERIALIZED (
    SELECT state_name, place_name, {_NORMALIZED_PLACE_NAME}, count(*) AS n FROM place_observations
    WHERE state_name IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT county_id, state_name, place_name, {_NORMALIZED_PLACE_NAME}, count(*) AS times_listed
    FROM county_places LEFT JOIN counties USING (county_id) WHERE place_name IS NOT NULL GROUP BY ALL
)
SELECT county_id, place_name, times_listed, coalesce(n, 0) AS n_observations,
    CASE WHEN state_name IS NULL THEN 'unknown_county' WHEN n > 0 THEN 'matched'
        WHEN EXISTS (FROM observed o WHERE o.state_name = listed.state_name AND o.spelling = listed.spelling)
            THEN 'spelling'
        WHEN EXISTS (FROM observed o WHERE o.place_name = listed.place_name) THEN 'other_state'
        ELSE 'not_found' END AS finding
FROM listed LEFT JOIN observed USING (state_name, place_name)
"""

_MEASURE_NAME_TOKENS = "list_distinct(list_transform(regexp_extract_all(measure_name, '[A-Za-z0-9]+'), lambda word: lower(word)))"
MANUAL_MEASURE_MATCHING = f"""
WITH scored AS (
    SELECT entry_id, known.measure_name AS catalog_measure,
        len(list_intersect(typed.words, known.words)) / len(list_distinct(typed.words || known.words)) AS similarity
    FROM (SELECT *, {_MEASURE_NAME_TOKENS} AS words FROM manual_rows) typed
    JOIN (SELECT *, {_MEASURE_NAME_TOKENS} AS words FROM measure_catalog) known ON list_has_any(typed.words, known.words)
)
SELECT entry_id, measure_name, catalog_measure, similarity
FROM manual_rows LEFT JOIN (FROM scored WHERE similarity >= 0.3) USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY similarity DESC, catalog_measure) = 1
"""

SERVICE_AREAS = f"""
WITH RECURSIVE members AS MATERIALIZED ({_COUNTY_PLACE_MEMBERS}),
reach AS (
    SELECT county_id, county_id AS reached FROM counties
    UNION
    SELECT reach.county_id, there.county_id
    FROM reach JOIN members here ON here.county_id = reach.reached JOIN members there USING (state_name, place_name)
),
areas AS (SELECT county_id, min(reached) AS area_id FROM reach GROUP BY ALL)
SELECT county_id, area_id, area_counties, area_places
FROM areas NATURAL JOIN (
    SELECT area_id, count(DISTINCT county_id) AS area_counties, count(DISTINCT place_name) AS area_places
    FROM areas LEFT JOIN members USING (county_id) GROUP BY ALL
)
"""

_LATEST_NEED_RATES = f"""
FROM ({COUNTY_HEADLINE_RATES}) WHERE poverty_percent BETWEEN 0 AND 100 AND uninsured_percent BETWEEN 0 AND 100
QUALIFY survey_year = max(survey_year) OVER (PARTITION BY county_id)
"""

COUNTY_NEED_RANKING = f"""
WITH scored AS (
    SELECT *, poverty_percent::DECIMAL(18, 9) + uninsured_percent::DECIMAL(18, 9) AS score
    FROM ({_LATEST_NEED_RATES}) JOIN counties USING (county_id)
),
children AS (SELECT county_id, survey_year, poverty_percent FROM ({BAND_PROFILE}) WHERE band = '18 and under'),
above AS (SELECT county_id, count(*) AS n FROM ({COUNTY_AVERAGES}) WHERE local_avg > state_avg GROUP BY ALL),
danger AS (SELECT county_id, count(*) AS n FROM ({SHARED_SHEETS}) WHERE status = 'danger' GROUP BY ALL)
SELECT state_name, row_number() OVER (PARTITION BY state_name ORDER BY score DESC, county_id)::INT AS need_rank,
    county_id, survey_year, score::DOUBLE AS need_score, children.poverty_percent AS child_poverty_percent,
    coalesce(above.n, 0) AS measures_above_state, coalesce(danger.n, 0) AS goals_in_danger
FROM scored LEFT JOIN children USING (county_id, survey_year)
LEFT JOIN above USING (county_id) LEFT JOIN danger USING (county_id)
QUALIFY need_rank <= 10
"""

POVERTY_HEALTH_REGRESSION = f"""
WITH centred AS MATERIALIZED (
    SELECT county_id, measure_name, local_avg, avg(local_avg) OVER measure AS mean_avg,
        poverty_percent - avg(poverty_percent::DECIMAL(18, 9)) OVER measure AS p,
        uninsured_percent - avg(uninsured_percent::DECIMAL(18, 9)) OVER measure AS u
    FROM ({COUNTY_AVERAGES}) JOIN ({_LATEST_NEED_RATES}) USING (county_id) WHERE local_avg IS NOT NULL
    WINDOW measure AS (PARTITION BY measure_name)
),
models AS (
    SELECT measure_name, sum(p * p) * sum(u * u) - sum(p * u) ** 2 AS determinant,
        (sum(p * local_avg) * sum(u * u) - sum(u * local_avg) * sum(p * u)) / determinant AS poverty_slope,
        (sum(u * local_avg) * sum(p * p) - sum(p * local_avg) * sum(p * u)) / determinant AS uninsured_slope,
        count(*) AS n_counties
    FROM centred GROUP BY measure_name HAVING count(*) >= 4 AND determinant > 1e-12 * sum(p * p) * sum(u * u)
)
SELECT county_id, measure_name, local_avg, mean_avg + poverty_slope * p + uninsured_slope * u AS expected_avg,
    poverty_slope, uninsured_slope, n_counties
FROM centred JOIN models USING (measure_name)
"""
