"""Parsing recipes that locate the age rows in each kind of report export and map them to age bands.

The exports use different age boundaries, so bands are only approximately comparable. Poverty reports separate
children from adults at 18 and insurance reports at 19, but the published tables use the same label for both.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BANDS = ("18 and under", "19-34", "35-64", "65+")


@dataclass(frozen=True)
class Recipe:
    """Configuration for parsing one kind of export into age bands. Field indexes are 1-based; field 1 is the label.

    Attributes:
        rules: ``{band: pattern}``, matched in order against each row's label.
        sentinels: Rows whose percent is one of these values are dropped first.
        heading: Read only the rows after the first label that contains this text.
        head_rows: Maximum number of remaining rows to read, including headings.
        label_filter: A pattern that a label must match before the rules are applied.
        pick_first: Take each band's first row as published, instead of aggregating all of its rows.
        layout: Apply the recipe only to files with this layout, overriding the default recipe for their kind.
    """

    kind: str
    rules: Mapping[str, str]
    n_fields: int = 7
    total_field: int = 2
    count_field: int = 4
    percent_field: int = 6
    sentinels: tuple[str, ...] = ()
    heading: str | None = None
    head_rows: int | None = None
    label_filter: str | None = None
    pick_first: bool = False
    layout: int | None = None


# Labels and layouts of the four census subject tables. The patterns are intentionally loose to reproduce
# the published figures: a bare "75" matches any label containing those digits, and a subtotal such as
# "Under 19" is added to the detail rows that it overlaps.
POVERTY = Recipe(
    kind="poverty",
    rules={
        "18 and under": "Under 18 years",
        "19-34": "18 to 34 years",
        "35-64": "35 to 64 years",
        "65+": "65 years and over",
    },
    sentinels=("-", "(X)"),
    head_rows=16,
    pick_first=True,
)
PRIVATE = Recipe(
    kind="private",
    rules={
        "18 and under": "Under 6|6 to 18|Under 19",
        "19-34": "19 to 25|26 to 34",
        "35-64": "35 to 44|45 to 54|55 to 64|19 to 64",
        "65+": "65 to 74|75",
    },
    heading="PRIVATE HEALTH INSURANCE ALONE OR IN COMBINATION",
    label_filter="Under|to|years",
)
PUBLIC = Recipe(
    kind="public",
    rules={
        "18 and under": "Under 6|6 to 18|Under 19",
        "19-34": "19 to 25|26 to 34",
        "35-64": "35 to 44|45 to 54|55 to 64",
        "65+": "65 to 74|75",
    },
    heading="PUBLIC HEALTH INSURANCE ALONE OR IN COMBINATION",
    label_filter="Under|to|years",
)
UNINSURED = Recipe(
    kind="uninsured",
    rules={
        "18 and under": "Under 6|6 to 18",
        "19-34": "19 to 25|26 to 34",
        "35-64": "35 to 44|45 to 54|55 to 64",
        "65+": "65 to 74|75 years and older",
    },
    n_fields=11,
    count_field=8,
    percent_field=10,
    head_rows=30,
)

# Order matters: a band's population comes from the first report kind with a non-null total.
RECIPES = (POVERTY, PRIVATE, PUBLIC, UNINSURED)


def recipe_kinds(recipes: Sequence[Recipe]) -> tuple[str, ...]:
    """Return the distinct report kinds in ``recipes``, in the order of their default recipes."""
    return tuple(
        dict.fromkeys(
            recipe.kind
            for recipe in sorted(recipes, key=lambda r: r.layout is not None)
        )
    )


KINDS = recipe_kinds(RECIPES)


def recipe_lookup(
    recipes: Sequence[Recipe], selector: Callable[[Recipe], Column | int | str | None]
) -> Column:
    """Return ``selector(recipe)`` for the recipe matching a row's ``report_kind`` and ``layout``, or null if none does."""
    case_expr = F
    for recipe in sorted(recipes, key=lambda r: r.layout is None):
        condition = F.col("report_kind") == recipe.kind
        if recipe.layout is not None:
            condition &= F.col("layout") == recipe.layout
        case_expr = case_expr.when(condition, selector(recipe))
    return case_expr
