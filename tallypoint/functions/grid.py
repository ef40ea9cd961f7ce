"""2D square grids for rewriting distance predicates as group-bys and equi-joins.

*Cells* are exact: side lengths are powers of two and indexes are integer-valued doubles, so even
extreme finite coordinates map to the correct cell. *Buckets* are join keys, packed into one bigint.
Keys of distant buckets may collide, which only adds candidate pairs that the distance filter removes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, rint, sequence, shiftleft

# A computed distance may underestimate the true distance by a few ULPs.
TOLERANCE_FACTOR = 1 + 1e-9


def min_cell_side(length: float) -> float:
    """Return the smallest cell side that is at least ``length``."""
    return 2.0 ** math.ceil(math.log2(length)) if length > 0 else 1.0


def max_cell_side(diagonal: float) -> float:
    """Return the largest cell side for which any two points in a cell are within ``diagonal`` of each other."""
    return 2.0 ** math.floor(math.log2(diagonal / math.sqrt(2) / TOLERANCE_FACTOR))


def cell_index(coordinate: Column, side: float) -> Column:
    """Return the cell index along one axis. Adding zero normalizes -0.0 to 0.0."""
    return rint(coordinate / side) + 0.0


def bucket_index(coordinate: Column, side: float) -> Column:
    """Return the bucket index along one axis, which is non-decreasing in the coordinate."""
    return floor(coordinate / side)


def bucket_indexes_within(coordinate: Column, reach: float, side: float) -> Column:
    """Return the indexes of all buckets within distance ``reach`` along one axis."""
    return sequence(
        *[
            bucket_index(coordinate + offset * TOLERANCE_FACTOR, side)
            for offset in (-reach, reach)
        ]
    )


def bucket_key(x_index: Column, y_index: Column) -> Column:
    """Pack the low 31 bits of both bucket indexes into one join key."""
    mask = 2**31 - 1
    return shiftleft(x_index.bitwiseAND(mask), 31) + y_index.bitwiseAND(mask)


def planar_distance(
    x: str = "x", y: str = "y", other_x: str = "other_x", other_y: str = "other_y"
) -> Column:
    """Return the Euclidean distance between two 2D points given as column names or SQL expressions."""
    return expr(
        f"sqrt(({x} - {other_x}) * ({x} - {other_x}) + ({y} - {other_y}) * ({y} - {other_y}))"
    )
