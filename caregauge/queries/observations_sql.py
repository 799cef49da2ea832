"""DuckDB SQL equivalents of the queries in ``queries.observations``."""

from caregauge.queries.fragments_sql import parse_file_lines, number

_OBSERVATION_KEY = "state_name, place_name, measure_name, value_type, data_year"

OBSERVATION_CSV_LOAD = f"""
WITH lines AS ({parse_file_lines("observation_files")}),
bound AS (
    SELECT delivery_id, body.line_no, len(body.cells) = len(head.cells) AS fits,
        list_has_all(head.cells, ['StateDesc', 'LocationName', 'Measure', 'Value_Type', 'Year', 'Data_Value']) AS whole,
        body.cells[list_position(head.cells, 'StateDesc')] AS state_name,
        body.cells[list_position(head.cells, 'LocationName')] AS place_name,
        body.cells[list_position(head.cells, 'Measure')] AS measure_name,
        body.cells[list_position(head.cells, 'Value_Type')] AS value_type,
        body.cells[list_position(head.cells, 'Year')] AS year_text,
        body.cells[list_position(head.cells, 'Data_Value')] AS value_text
    FROM lines body JOIN lines head USING (delivery_id) WHERE head.line_no = 1 AND body.line_no > 1
),
judged AS (
    SELECT *, CASE WHEN whole IS NOT TRUE THEN 'missing_column' WHEN NOT fits THEN 'field_count'
        WHEN state_name || place_name || measure_name || value_type || year_text IS NULL THEN 'missing_key'
        WHEN NOT regexp_full_match(year_text, '[0-9]{{4}}') THEN 'bad_year'
        WHEN value_text IS NOT NULL AND {number("value_text")} IS NULL THEN 'bad_value' ELSE 'ok' END AS verdict
    FROM (SELECT delivery_id, line_no FROM lines WHERE line_no > 1) LEFT JOIN bound USING (delivery_id, line_no)
)
SELECT delivery_id, line_no, verdict, state_name, place_name, measure_name, value_type,
    TRY_CAST(year_text AS INT) AS data_year, {number("value_text")} AS data_value
FROM judged WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT delivery_id, line_no, verdict FROM judged WHERE verdict <> 'ok'
"""

DELIVERED_FIGURES = f"""
SELECT {_OBSERVATION_KEY}, data_value, delivery_id, line_no, count(*) OVER (PARTITION BY {_OBSERVATION_KEY}) AS n_lines, delivered_at
FROM ({OBSERVATION_CSV_LOAD}) JOIN observation_files USING (delivery_id) WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY {_OBSERVATION_KEY} ORDER BY delivered_at DESC, delivery_id DESC, line_no DESC) = 1
"""

CURRENT_OBSERVATIONS = f"""
SELECT {_OBSERVATION_KEY}, obs_id, data_value, low_limit, high_limit, population, loaded_at,
    count(*) OVER (PARTITION BY {_OBSERVATION_KEY}) AS n_versions
FROM (SELECT DISTINCT * EXCLUDE (footnote) FROM place_observations)
WHERE state_name || place_name || measure_name || value_type || data_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_OBSERVATION_KEY} ORDER BY loaded_at DESC, obs_id DESC) = 1
"""

USABLE_RATES = f"""
FROM ({CURRENT_OBSERVATIONS}) JOIN measure_catalog USING (measure_name)
WHERE value_type = 'Crude' AND data_value BETWEEN 0 AND 100
"""

OBSERVATION_UPSERT = f"""
SELECT {_OBSERVATION_KEY},
    if(change_type IN ('inserted', 'updated'), delivered_value, stored_value) AS data_value,
    if(change_type IN ('inserted', 'updated'), delivered_at, loaded_at) AS as_of, change_type
FROM (
    SELECT {_OBSERVATION_KEY}, loaded_at, delivered_at, held.data_value AS stored_value, sent.data_value AS delivered_value,
        CASE WHEN loaded_at IS NULL THEN 'inserted' WHEN delivered_at IS NULL THEN 'kept'
            WHEN delivered_at > loaded_at THEN 'updated' ELSE 'stale' END AS change_type
    FROM ({CURRENT_OBSERVATIONS}) held FULL JOIN ({DELIVERED_FIGURES}) sent USING ({_OBSERVATION_KEY})
)
"""

OBSERVATION_QUALITY = """
SELECT state_name, measure_name, count(category) > 0 AS in_catalog, count(*) AS n_rows,
    count(*) - count(DISTINCT obs_id) AS repeated_rows, count(*) - count(data_value) AS null_values,
    count(*) FILTER (data_value < 0 OR data_value > 100) AS out_of_range,
    count(*) FILTER (low_limit > high_limit) AS swapped_limits,
    count(*) FILTER (place_name IS NULL OR value_type IS NULL OR data_year IS NULL) AS null_keys
FROM place_observations LEFT JOIN measure_catalog USING (measure_name) GROUP BY state_name, measure_name
"""

PLACE_OUTLIERS = f"""
WITH figures AS (FROM ({CURRENT_OBSERVATIONS}) WHERE value_type = 'Crude' AND data_value IS NOT NULL),
centred AS (
    FROM figures NATURAL JOIN (
        SELECT state_name, measure_name, data_year, median(data_value) AS state_median FROM figures GROUP BY ALL)
),
spreads AS (
    SELECT state_name, measure_name, data_year, median(abs(data_value - state_median)) AS median_deviation
    FROM centred GROUP BY ALL HAVING count(*) >= 5 AND median_deviation >= 1e-9
)
SELECT state_name, place_name, measure_name, data_year, data_value, state_median, median_deviation,
    0.6745 * (data_value - state_median) / median_deviation AS score
FROM centred NATURAL JOIN spreads WHERE abs(score) > 3.5
"""

MEASURE_CORRELATIONS = f"""
WITH rates AS MATERIALIZED ({USABLE_RATES})
SELECT data_year, a.measure_name AS measure_a, b.measure_name AS measure_b, count(*) AS n_places,
    CASE WHEN min(a.data_value) < max(a.data_value) AND min(b.data_value) < max(b.data_value)
        THEN corr(a.data_value, b.data_value) END AS correlation
FROM rates a JOIN rates b USING (state_name, place_name, data_year)
WHERE a.measure_name < b.measure_name GROUP BY ALL HAVING count(*) >= 3
"""
