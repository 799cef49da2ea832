"""Score a goal's progress against its target."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from caregauge.functions.numbers import print_number, round_nearest

STATUSES_WORST_FIRST = ("danger", "warning", "success")


@dataclass(frozen=True)
class Thresholds:
    """Maximum gaps, in points, for the ``success`` and ``warning`` statuses (inclusive)."""

    success: float = 5.0
    warning: float = 15.0

    def __post_init__(self) -> None:
        if self.success > self.warning:
            raise ValueError(
                f"the success threshold {self.success} exceeds the warning threshold {self.warning}"
            )


DEFAULT_THRESHOLDS = Thresholds()


def gap_to_target(target: Column, progress: Column) -> Column:
    """Return target minus progress, which is negative when the target is exceeded."""
    return target - progress


def gap_status(
    target: Column, progress: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Classify the unrounded gap. Return ``gray`` if progress is null, or null if only the target is null.

    The gap is in points and higher progress is always better, so a target within the success
    threshold is met even at zero progress.
    """
    gap = gap_to_target(target, progress)
    return (
        F.when(progress.isNull(), "gray")
        .when(gap <= thresholds.success, "success")
        .when(gap <= thresholds.warning, "warning")
        .when(gap > thresholds.warning, "danger")
    )


def percent_of_target(target: Column, progress: Column) -> Column:
    """Return the uncapped whole-number percentage for a progress bar, or null if the target is zero."""
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(F.try_divide(progress, target) * 100) + 0.0


def gap_label(gap: Column) -> Column:
    """Format the gap as a progress bar label, such as ``12%``, ``-3.4%`` or ``NA%``."""
    return F.concat(print_number(round_nearest(gap)), F.lit("%"))
