"""Shared DuckDB SQL expressions used by the SQL versions of the queries."""

NO_BREAK_SPACE = "chr(160)"
BAND_LEVELS = "['18 and under', '19-34', '35-64', '65+']"


def number(expr: str) -> str:
    """Return SQL that casts a decimal string to a double, or null if it is invalid or not finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a number after removing the first percent sign and all commas."""
    return number(f"replace(regexp_replace({expr}, '%', ''), ',', '')")


def margin(expr: str) -> str:
    """Return SQL that parses a margin of error after removing its leading plus-minus sign."""
    return parse_number_sql(f"regexp_replace({expr}, '^±', '')")


def exact_mean(expr: str) -> str:
    """Return SQL for the mean using an exact decimal sum. Casting via VARCHAR rounds the sum to a double correctly."""
    return f"sum(({expr})::DECIMAL(28, 9))::VARCHAR::DOUBLE / count({expr})"


def round_to_tenth(expr: str) -> str:
    """Return SQL that rounds to one decimal place using half-even rounding."""
    lower = f"floor({expr} * 10) / 10"
    upper = f"ceil({expr} * 10) / 10"
    return f"""CASE
        WHEN {expr} - {lower} < {upper} - {expr} THEN {lower}
        WHEN {expr} - {lower} > {upper} - {expr} THEN {upper}
        WHEN floor({expr} * 10) % 2 = 0 THEN {lower} ELSE {upper} END"""


def printed(expr: str) -> str:
    """Return SQL that formats a number without an exponent or trailing zeros, and null as ``NA``."""
    return rf"coalesce(regexp_replace(({expr})::VARCHAR::DECIMAL(38, 12)::VARCHAR, '\.?0*$', ''), 'NA')"


def status(target: str = "target_value", progress: str = "progress") -> str:
    """Return SQL that maps the gap between target and progress to a status color using the default thresholds."""
    return f"""CASE
        WHEN {progress} IS NULL THEN 'gray' WHEN {target} IS NULL THEN NULL
        WHEN {target} - {progress} <= 5 THEN 'success' WHEN {target} - {progress} <= 15 THEN 'warning'
        ELSE 'danger' END"""


def blank_to_null(expr: str) -> str:
    return f"nullif(nullif({expr}, ''), 'NA')"


def trim_whitespace(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def parse_file_lines(table: str) -> str:
    """Return SQL that parses each non-empty CSV line into ``line_no``, trimmed ``fields`` and nullable ``cells``."""
    unquoted = """CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END"""
    return rf"""
    SELECT *, list_transform(fields, lambda field: {blank_to_null("field")}) AS cells
    FROM (
        SELECT * EXCLUDE (line), list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda field: {trim_whitespace(unquoted)}
        ) AS fields
        FROM (
            SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
            FROM (
                SELECT * EXCLUDE (file_text),
                    regexp_split_to_array(regexp_replace(file_text, '^' || chr(65279), ''), '\r?\n') AS lines
                FROM {table}
            )
        )
        WHERE line <> ''
    )"""
