"""Distance and ordering functions for low-dimensional points."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance tolerance for floating-point error when the same point is computed in different ways.
EPSILON = 1e-9


def euclidean_norm(components: Iterable[Column]) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(
        reduce(operator.add, (component * component for component in components))
    )


def z_order(coordinates: Sequence[Column]) -> Column:
    """Return the Z-order (Morton) index of a point in the unit cube, in up to five dimensions."""
    dimensions = len(coordinates)
    scale = 2 ** min(60 // dimensions, 30) - 1
    # Parsing the binary digits in base 2**dimensions spreads the bits so the coordinates can be interleaved.
    spread_bits = [
        F.conv(F.bin(F.floor(coordinate * scale)), 2**dimensions, 10).cast("bigint")
        for coordinate in coordinates
    ]
    return reduce(
        operator.add,
        (F.shiftleft(bits, offset) for offset, bits in enumerate(spread_bits)),
    )
