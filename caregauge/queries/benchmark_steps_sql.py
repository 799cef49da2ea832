"""DuckDB reference SQL for ``queries.benchmark_steps``."""

from caregauge.queries.benchmarks_sql import (
    HOME_AVERAGES,
    HOME_PLACES,
    IN_HOME_AREA,
    IN_HOME_STATE,
    ROUNDED_MEAN,
)
from caregauge.queries.fragments_sql import blank_to_null, round_to_tenth

_OBSERVATION_COLUMNS = "obs_id, state_name, place_name, measure_name, data_value"

FILTER_EQUALS = (
    f"SELECT {_OBSERVATION_COLUMNS} FROM place_observations WHERE {IN_HOME_STATE}"
)
FILTER_IN_LIST = (
    f"SELECT {_OBSERVATION_COLUMNS} FROM place_observations WHERE {IN_HOME_AREA}"
)

INLINE_TABLE = f"""
SELECT state_name, place_name, count(obs_id) AS n_rows
FROM (SELECT 'Norvessa' AS state_name, unnest({HOME_PLACES}) AS place_name)
LEFT JOIN place_observations USING (state_name, place_name) GROUP BY ALL
"""

CATALOG_JOIN = f"""
SELECT {_OBSERVATION_COLUMNS}, category, target_value FROM place_observations JOIN measure_catalog USING (measure_name)
"""

DISTINCT_ROWS = "SELECT DISTINCT * FROM place_observations"

ORDERED_CATEGORY = """
SELECT obs_id, if(value_type IN ('Crude', 'Age-adjusted'), value_type, NULL) AS standard_type,
    CASE value_type WHEN 'Crude' THEN 1 WHEN 'Age-adjusted' THEN 2 END AS type_rank
FROM place_observations
"""

GROUP_ROUNDED_MEAN = f"SELECT category, measure_name, {ROUNDED_MEAN} AS national_avg FROM ({CATALOG_JOIN}) GROUP BY ALL"
MULTI_KEY_JOIN = f"SELECT * EXCLUDE (target_value) FROM ({HOME_AVERAGES})"
SCOPE_AVERAGES = HOME_AVERAGES

ROUND_NEAREST = f"""
SELECT entry_id, {round_to_tenth("local_avg")} AS local_avg, {round_to_tenth("state_avg")} AS state_avg,
    {round_to_tenth("national_avg")} AS national_avg
FROM manual_rows
"""

RENAME_COLUMN = "SELECT * RENAME (target_value AS national_target) FROM manual_rows"
APPEND_ROWS = "SELECT * FROM kpi_rows UNION ALL BY NAME SELECT * FROM manual_rows"

_TEXT_COLUMNS = ("state_name", "place_name", "measure_name", "value_type", "footnote")
_ROUND_TRIP_COLUMNS = ", ".join(
    f"{blank_to_null(name)} AS {name}" for name in _TEXT_COLUMNS
)
CSV_SINK = f"SELECT * REPLACE ({_ROUND_TRIP_COLUMNS}) FROM place_observations"
