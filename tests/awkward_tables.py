"""Generators for small input tables with a high rate of edge cases.

All data, including the corrupted text, is synthetic. Values are sampled from short lists
with a fixed seed, so that ties, duplicates and nulls occur in every combination.
"""

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from caregauge.plans.recipes import RECIPES, Recipe
from caregauge.plans.uploads import SHEET_HEADERS
from caregauge.sources.csv_tables import OBSERVATION_HEADERS
from tests.builders import INDENT, build_csv_text, build_export_header, write_tables

MAX_INT32 = 2**31 - 1
COUNTY_IDS = (-3, 1, 2, 3, 4, 5, 6, 7, 2**62)
UNKNOWN_COUNTY_ID = 99
STATES = ("Norvessa", "Östmark")
PLACES = (
    "Aldermoth",
    "Brixhollow",
    "Quillmere",
    "Tarnwick",
    "Éden",
    "New Hope",
    "St. Ives, Upper",
    "Yew",
)
CATALOG = {
    "Pressure, all ages": ("Heart", 24.5),
    'Hearing rated "poor"': ("Teeth, Eyes and Ears", 5.0),
    "Midwife’s visit": ("Mothers’ Care", 15.05),
    "Émotions": ("Heart", 0.0),
    "Never observed": ("All", 3.0),
}

_EDGE_CASE_NAMES = (
    None,
    "",
    "NA",
    " NA ",
    " padded\t",
    "line\nfeed",
    "cr\r\nlf",
    "back\\slash",
    '"',
    "#",
    "\u00a0",
    "x" * 300,
)
_EDGE_CASE_NUMBERS = (
    *(
        "",
        "NA",
        " 7 ",
        "\t8",
        "+8.",
        ".5",
        "-0",
        "1e1",
        "1E-2",
        "1e999",
        "1d",
        "0x1A",
        "NaN",
        "Inf",
        "4２",
        "\u00a03",
    ),
    *(
        "-",
        "(X)",
        "**",
        "5%%",
        "%5",
        "250+",
        "3,5",
        "1,234.25",
        "±3",
        "±±3",
        "3±",
        ".",
        "e3",
        'say "5"',
    ),
)
_AGE_LABELS = (
    *(
        "Under 18 years",
        "18 to 34 years",
        "35 to 64 years",
        "65 years and over",
        "Under 6",
        "under 6",
        "6 to 18 years",
    ),
    *(
        "Under 19",
        "19 to 25 years",
        "19–25 years",
        "26 to 34 years",
        "35 to 44 years",
        "45 to 54 years",
    ),
    *(
        "55 to 64 years",
        "19 to 64 years",
        "65 to 74 years",
        "75 years and older",
        "Plan 75",
        "Up to 175 percent",
    ),
)
_TIMESTAMPS = (
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 31, 23, 59, 59, 999_999),
    datetime(2023, 4, 1),
    datetime(2024, 2, 29, 12),
    datetime(2025, 1, 1),
    datetime(2025, 3, 31, 23),
    datetime(2025, 4, 1),
)
_NUMERIC_VALUES = (
    None,
    0.0,
    -0.0,
    -0.04,
    0.15,
    0.25,
    0.35,
    0.65,
    5.0,
    12.5,
    15.0,
    20.0,
    50.85,
    200.0,
    1e7 + 0.25,
)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    sessions = _random_sessions(rng)
    return write_tables(
        folder,
        counties=[
            {
                "county_id": id_,
                "county_name": f"C{id_}",
                "state_name": _get_county_state(id_),
            }
            for id_ in COUNTY_IDS
        ],
        measure_catalog=[
            {"measure_name": name, "category": category, "target_value": target}
            for name, (category, target) in CATALOG.items()
        ],
        measure_directions=[
            {"measure_name": name, "better": direction}
            for name, direction in zip(CATALOG, ("lower", "Lower", None, "lower"))
        ],
        county_places=[
            {
                "county_id": _random_county_id(rng),
                "place_name": _sample_with_edge_cases(
                    rng, PLACES, (None, "éDEN", "New\u00a0hope", "Far")
                ),
            }
            for _ in range(26)
        ],
        place_observations=_random_observations(rng),
        observation_files=[_random_delivery(rng) for _ in range(16)],
        manual_rows=[_random_sheet_row(rng) for _ in range(50)],
        report_files=[_random_export(rng) for _ in range(170)],
        kpi_rows=[
            _random_sheet_row(rng) | {"kpi_id": id_}
            for id_ in rng.sample(range(-50, 2**40, 2**31), 130)
        ],
        sheet_files=[_random_upload(rng) for _ in range(40)],
        dashboard_sessions=sessions,
        cell_edits=_random_edits(rng, sessions),
    )


def _sample_with_edge_cases(
    rng: Random, typical_values, edge_cases, edge_case_rate: float = 0.15
):
    return rng.choice(
        edge_cases if rng.random() < edge_case_rate else tuple(typical_values)
    )


def _get_county_state(county_id: int) -> str:
    return STATES[county_id > 5]


def _random_county_id(rng: Random) -> int:
    return rng.choice((*COUNTY_IDS, UNKNOWN_COUNTY_ID))


def _random_file_text(rng: Random, lines: list[list[str]]) -> str | None:
    """Render lines in a random CSV dialect, with some truncated, extended, duplicated or blank."""
    corrupted_lines = []
    for line in lines:
        corrupted_lines += _sample_with_edge_cases(
            rng,
            [[line]],
            ([line[:-2]], [[*line, "more"]], [line, line], [[], line], [[" "]]),
            0.08,
        )
    csv_text = build_csv_text(
        corrupted_lines,
        quote_all=rng.random() < 0.5,
        line_end=rng.choice(("\n", "\r\n")),
    )
    file_text = rng.choice(("", "\ufeff")) + rng.choice(
        (csv_text, csv_text.rstrip("\r\n"))
    )
    return _sample_with_edge_cases(
        rng,
        [file_text],
        (None, "", "Try again later.", file_text.partition("\n")[0].rstrip("\r")),
        0.08,
    )


def _random_export(rng: Random) -> dict:
    recipe = rng.choice(RECIPES)
    county_id = _random_county_id(rng)
    geography = _sample_with_edge_cases(
        rng,
        [f"C{county_id}, {_get_county_state(county_id)}"],
        ("", "Elsewhere, Östmark"),
    )
    header = build_export_header(
        *(f"Group {i}" for i in range(recipe.n_fields // 2)), geography=geography
    )
    heading = recipe.heading or "AGE"
    edge_case_labels = (heading, heading.title(), "", "NA", 'Note "a", b', "\tMen ")
    labels = [
        _sample_with_edge_cases(rng, _AGE_LABELS, edge_case_labels)
        for _ in range(rng.choice((3, 20, 36)))
    ]
    labels.insert(
        rng.choice((0, 2, len(labels))),
        _sample_with_edge_cases(rng, [heading], ["OTHER"]),
    )
    indented_labels = [
        rng.choice(("", INDENT, 2 * INDENT, 5 * INDENT, INDENT[:3])) + label
        for label in labels
    ]
    return {
        "county_id": county_id,
        "survey_year": (year := rng.choice((2021, 2023))),
        "file_name": f"survey{year}.{recipe.kind if len(labels) > 4 else 'Poverty'} (1).csv",
        "report_kind": recipe.kind,
        "downloaded_at": rng.choice(_TIMESTAMPS[4:]),
        "file_text": _random_file_text(
            rng,
            [
                header,
                *(
                    _random_export_line(rng, recipe, label)
                    for label in ["All", *indented_labels]
                ),
            ],
        ),
    }


def _random_export_line(rng: Random, recipe: Recipe, label: str) -> list[str]:
    line = [label]
    for field_number in range(2, recipe.n_fields, 2):
        percents = ("20.0%", "20.50%", "19.5%", f"{rng.uniform(0, 100):.1f}%")
        estimates = (
            percents
            if field_number in (6, 10)
            else ("0", "40", f"{rng.randrange(9000):,}")
        )
        line += [
            _sample_with_edge_cases(rng, estimates, _EDGE_CASE_NUMBERS, 0.1),
            _sample_with_edge_cases(
                rng, ("±0.3", "±0.4", "±1,207"), _EDGE_CASE_NUMBERS
            ),
        ]
    return line


def _random_observations(rng: Random) -> list[dict]:
    rows = []
    measures = [*list(CATALOG)[:-1], "Not catalogued"]
    for state, place, measure, year in product(
        STATES, (*PLACES[:-1], "Far"), measures, (2021, 2022, 2023)
    ):
        if state == STATES[1] and (measure == "Émotions" or place == "Far"):
            continue
        for _ in range(rng.choice((0, 1, 2, 3))):
            value = _sample_with_edge_cases(
                rng, [rng.randrange(100, 140) / 10], (None, -1.0, 0.0, 100.0, 412.0)
            )
            value = None if place == "Tarnwick" else value
            margin = _sample_with_edge_cases(rng, (0.2, 1.5, 4.0), (0.0, -1.0))
            row = {
                "obs_id": rng.randrange(-(2**62), 2**62),
                "state_name": _sample_with_edge_cases(
                    rng, [state], (None, state.upper()), 0.05
                ),
                "place_name": _sample_with_edge_cases(
                    rng, [place], (None, f"{place} "), 0.05
                ),
                "measure_name": _sample_with_edge_cases(
                    rng, [measure], _EDGE_CASE_NAMES, 0.05
                ),
                "value_type": _sample_with_edge_cases(
                    rng, ["Crude"], (None, "Age-adjusted")
                ),
                "data_year": _sample_with_edge_cases(rng, [year], [None], 0.03),
                "data_value": value,
                "low_limit": None if value is None else value - margin,
                "high_limit": None if value is None else value + margin,
                "population": _sample_with_edge_cases(
                    rng, (120, 3_000, 2**40), (None, 0)
                ),
                "footnote": _sample_with_edge_cases(rng, [None], _EDGE_CASE_NAMES),
                "loaded_at": rng.choice(_TIMESTAMPS[3:6]),
            }
            rows += [row] * _sample_with_edge_cases(rng, [1], (2, 5))
    return rows


def _random_csv_with_header(
    rng: Random, values_by_column: dict[str, tuple], n_lines: int
) -> str | None:
    """Build CSV text from ``{header: (typical values, edge cases)}``, with columns shuffled and some missing or duplicated."""
    header = [
        name
        for name in rng.sample(list(values_by_column), len(values_by_column))
        if rng.random() > 0.05
    ]
    header += _sample_with_edge_cases(rng, [[]], (["Remark"], header[:1]), 0.3)
    lines = [
        [
            _sample_with_edge_cases(
                rng, *values_by_column.get(name, (["a, b"], [""])), 0.1
            )
            for name in header
        ]
        for _ in range(n_lines)
    ]
    return _random_file_text(rng, [header, *lines])


def _random_delivery(rng: Random) -> dict:
    missing_values = ("", "NA", " ")
    column_values = (
        (STATES[:1], missing_values),
        ((*PLACES[:2], " Yew\t"), missing_values),
        (CATALOG, missing_values),
        (["Crude"], missing_values),
        (("2023", "2024"), ("", "23", "20234", "２０２３", "+202", "0007")),
        (("11.5", "12"), _EDGE_CASE_NUMBERS),
    )
    text = _random_csv_with_header(
        rng, dict(zip(OBSERVATION_HEADERS, column_values)), 20
    )
    return {"delivered_at": rng.choice(_TIMESTAMPS[3:6]), "file_text": text}


def _random_upload(rng: Random) -> dict:
    missing_values = ("", "NA")
    column_values = [
        (("Heart", " Heart ", "All"), missing_values),
        (CATALOG, missing_values),
    ] + [(("5", "5.0", "0", "-0"), _EDGE_CASE_NUMBERS)] * 5
    text = _random_csv_with_header(rng, dict(zip(SHEET_HEADERS, column_values)), 9)
    return {
        "county_id": _random_county_id(rng),
        "uploaded_at": rng.choice(_TIMESTAMPS[:3]),
        "file_text": text,
    }


def _random_sheet_row(rng: Random) -> dict:
    measure = rng.choice(list(CATALOG))
    return {
        "county_id": rng.choice((*COUNTY_IDS[1:], UNKNOWN_COUNTY_ID)),
        "category": _sample_with_edge_cases(
            rng, [CATALOG[measure][0]], _EDGE_CASE_NAMES
        ),
        "measure_name": _sample_with_edge_cases(
            rng,
            [measure],
            (*_EDGE_CASE_NAMES, "ALL pressure pressure", "poor visit", "motions"),
            0.3,
        ),
        **{
            name: rng.choice(_NUMERIC_VALUES)
            for name in (
                "local_avg",
                "state_avg",
                "national_avg",
                "target_value",
                "progress",
            )
        },
    }


def _random_view_filter(rng: Random) -> str:
    return _sample_with_edge_cases(
        rng, ("All", "All", "Heart"), ("Mothers’ Care", "heart", "")
    )


def _random_sessions(rng: Random) -> list[dict]:
    return [
        {
            "session_id": session_id,
            "county_id": _sample_with_edge_cases(
                rng, [1], (*COUNTY_IDS, UNKNOWN_COUNTY_ID), 0.6
            ),
            "opened_at": rng.choice(_TIMESTAMPS),
            "view_filter": _random_view_filter(rng),
            "sort_col": rng.choice((None, *range(-1, 8))),
            "sort_desc": rng.random() < 0.5,
            "page_no": _sample_with_edge_cases(rng, (1, 1, 2), (0, -1, 3, MAX_INT32)),
        }
        for session_id in rng.sample(range(2**40), 70)
    ]


def _random_edits(rng: Random, sessions: list[dict]) -> list[dict]:
    rows = []
    for edit_id in range(-20, 2700, 3):
        session = rng.choice(sessions)
        edited_at = session["opened_at"] + timedelta(
            seconds=_sample_with_edge_cases(
                rng, (0, 1, 600), (-60, 86_400, 40 * 86_400), 0.05
            )
        )
        row = {
            "edit_id": edit_id,
            "session_id": _sample_with_edge_cases(
                rng, [session["session_id"]], [-1], 0.03
            ),
            "view_filter": _random_view_filter(rng),
            "view_row": _sample_with_edge_cases(
                rng, range(1, 6), (0, -1, 9, MAX_INT32)
            ),
            "col_index": _sample_with_edge_cases(
                rng, (5, 6, 6, 6), (-1, 0, 1, 2, 3, 4, 7, MAX_INT32), 0.3
            ),
            "raw_value": _sample_with_edge_cases(
                rng,
                ("0", "5", "10", "0.1", "45.85", "100"),
                (None, "7\n", *_EDGE_CASE_NUMBERS),
            ),
            "edited_at": edited_at,
            "received_at": edited_at
            + timedelta(seconds=rng.choice((0, 3600, 3600.000001, 300_000))),
        }
        rows += [row] * _sample_with_edge_cases(rng, [1], (2, 4))
    rng.shuffle(rows)
    return rows
