"""Nearest-neighbor and radius searches between two point matrices, for use within a single task.

Searches recursively bisect the bounding box of the query points and prune candidates using box
distance bounds. The bounds use the same arithmetic as point distances, so pruning is exact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np

# Stop splitting and use brute force once a block has at most this many rows or pairs.
BLOCK_ROWS = 32
BLOCK_PAIRS = 32_768

# BLOCK_ROWS multiplier for radius searches, whose matrix-product prefilter makes larger blocks worthwhile.
SCREENED_BLOCKS = 8

# Use sparse accumulation when at most this fraction of a block's pairs is within the radius.
SPARSE_SHARE = 1 / 32

# Above this distance, or below its reciprocal, squares risk overflow or underflow and are unreliable.
TRUSTED_SCALE = 1e100

# Relative tolerance for bounds computed with different arithmetic than point distances.
ROUNDING = 1e-9

# Number of leading axes, and bits per axis, encoded in a Z-order key.
CURVE_AXES = 16
CURVE_BITS = 48

# The min and max corners of one or more axis-aligned bounding boxes.
Box = tuple[np.ndarray, np.ndarray]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, summing axis by axis to match the Spark expressions."""
    total = np.zeros((len(points), len(others)))
    for axis in range(points.shape[1]):
        diff = points[:, axis, None] - others[:, axis]
        diff *= diff
        total += diff
    return total


def distances_to(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Return the distance from each point to ``center``."""
    return np.sqrt(squared_distances(center[None], points)[0])


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray, count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and squared distances of each point's ``count`` nearest centers.

    Row ``i`` of both arrays holds the ``i``-th nearest center, with infinite distance if there is none.
    Ties are broken by lowest index.
    """
    indexes = np.zeros((count, len(points)), dtype=np.int64)
    sq_distances = np.empty((count, len(points)))

    def prune(rows: np.ndarray, candidates: np.ndarray, box: Box) -> np.ndarray:
        min_sq, max_sq = _squared_distance_bounds(
            box, _as_boxes(centers.take(candidates, axis=0))
        )
        return candidates[min_sq <= _kth_smallest(max_sq, count)]

    for rows, candidates in _iter_candidate_blocks(points, len(centers), prune):
        block = squared_distances(points[rows], centers.take(candidates, axis=0))
        for rank in range(count):
            nearest = (np.arange(len(rows)), block.argmin(axis=1))
            indexes[rank, rows], sq_distances[rank, rows] = (
                candidates[nearest[1]],
                block[nearest],
            )
            block[nearest] = np.inf
    return indexes, sq_distances


def ball_sums(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Sum the ``weights`` rows of all points within ``radius`` of each query point."""
    totals = np.zeros((len(queries), *weights.shape[1:]), dtype=weights.dtype)
    points_t = np.ascontiguousarray(points.T)

    def prune(rows: np.ndarray, candidates: np.ndarray, box: Box) -> np.ndarray:
        inner, boundary = find_inner_and_boundary_points(
            points_t.take(candidates, axis=1).T, box, radius
        )
        totals[rows] += weights[candidates[inner]].sum(axis=0)
        return candidates[boundary]

    for rows, candidates in _iter_candidate_blocks(
        queries, len(points), prune, SCREENED_BLOCKS
    ):
        for columns, in_radius in _iter_radius_masks(
            queries[rows], points_t, candidates, radius
        ):
            if np.count_nonzero(in_radius) > SPARSE_SHARE * in_radius.size:
                totals[rows] += in_radius @ weights[columns]
            else:
                row, column = np.divmod(np.flatnonzero(in_radius), len(columns))
                np.add.at(totals, rows[row], weights[columns[column]])
    return totals


def ball_sum_upper_bounds(
    queries: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Return upper bounds on ``ball_sums`` for non-negative weights, tight when the sets are well separated.

    Both sets are projected onto the line through their means, which never increases a distance.
    """
    query_offsets = queries - queries[0]
    point_offsets = points - queries[0]
    scale = max(np.abs(query_offsets).max(), np.abs(point_offsets).max())
    direction = (
        point_offsets.mean(axis=0) - query_offsets.mean(axis=0)
        if scale < TRUSTED_SCALE
        else query_offsets[0]
    )
    norm = np.sqrt(direction @ direction)
    if norm < 1 / TRUSTED_SCALE:
        direction, norm = query_offsets[0], 1.0
        query_offsets = np.zeros_like(query_offsets)
        point_offsets = np.zeros_like(point_offsets)
    query_proj = query_offsets @ (direction / norm)
    point_proj = point_offsets @ (direction / norm)
    order = np.argsort(point_proj)
    padded_radius = radius + ROUNDING * (radius + scale * len(direction))
    point_proj = point_proj[order]
    prefix_sums = np.append(0, np.cumsum(weights[order]))
    bounds = (
        prefix_sums[np.searchsorted(point_proj, query_proj + padded_radius, "right")]
        - prefix_sums[np.searchsorted(point_proj, query_proj - padded_radius)]
    )
    return bounds + ROUNDING * prefix_sums[-1] if weights.dtype.kind == "f" else bounds


def ball_pairs(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return the query indexes, point indexes and distances of all pairs within ``radius``."""
    empty_batch = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return tuple(
        map(
            np.concatenate,
            zip(empty_batch, *ball_pair_batches(queries, points, radius)),
        )
    )


def ball_pair_batches(
    queries: np.ndarray, points: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``ball_pairs`` results in batches of bounded size, regardless of the total pair count."""
    points_t = np.ascontiguousarray(points.T)

    def prune(rows: np.ndarray, candidates: np.ndarray, box: Box) -> np.ndarray:
        return candidates.compress(
            gaps_to(points_t.take(candidates, axis=1).T, box) <= radius
        )

    for rows, candidates in _iter_candidate_blocks(
        queries, len(points), prune, SCREENED_BLOCKS
    ):
        for columns, in_radius in _iter_radius_masks(
            queries[rows], points_t, candidates, radius
        ):
            row, column = np.divmod(np.flatnonzero(in_radius), len(columns))
            if len(row):
                query_idx, point_idx = rows[row], columns[column]
                yield query_idx, point_idx, _paired_distances(
                    queries.take(query_idx, axis=0), points.take(point_idx, axis=0)
                )


def gaps_to(points: np.ndarray, box: Box) -> np.ndarray:
    """Return the minimum distance from each point to ``box``."""
    total = np.zeros(len(points))
    for values, low, high in zip(points.T, *box):
        diff = values - np.minimum(np.maximum(values, low), high)
        diff *= diff
        total += diff
    return np.sqrt(total)


def find_inner_and_boundary_points(
    points: np.ndarray, box: Box, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of points within ``radius`` of the entire box (inner) and of only part of it (boundary)."""
    if np.sqrt(np.square(box[1] - box[0]).sum()) > 2 * radius:
        return np.zeros(0, np.int64), np.flatnonzero(gaps_to(points, box) <= radius)
    min_dist, max_dist = np.sqrt(_squared_distance_bounds(box, _as_boxes(points)))
    return np.flatnonzero(max_dist <= radius), np.flatnonzero(
        (min_dist <= radius) & (max_dist > radius)
    )


def find_nearest_box(points: np.ndarray, boxes: Box) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest box index and its distance to the second-nearest box (infinite if none)."""
    low, high = boxes
    indexes = np.zeros(len(points), dtype=np.int64)
    second_nearest_sq = np.empty(len(points))

    def prune(rows: np.ndarray, candidates: np.ndarray, box: Box) -> np.ndarray:
        min_sq, max_sq = _squared_distance_bounds(
            box, (low[candidates], high[candidates])
        )
        return candidates[min_sq <= _kth_smallest(max_sq, 2)]

    for rows, candidates in _iter_candidate_blocks(points, len(low), prune):
        min_sq, _ = _squared_distance_bounds(
            _as_boxes(points[rows, None, :]), (low[candidates], high[candidates])
        )
        nearest = min_sq.argmin(axis=1)
        min_sq[np.arange(len(rows)), nearest] = np.inf
        indexes[rows], second_nearest_sq[rows] = candidates[nearest], min_sq.min(axis=1)
    return indexes, np.sqrt(second_nearest_sq)


def find_candidate_boxes(
    points: np.ndarray,
    boxes: Box,
    members: np.ndarray,
    count: int,
    reach: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Return point and box indexes for pairs where the box may contain one of the ``count`` nearest neighbors.

    ``members`` holds one known point per box. A box is pruned if it is farther away than ``count`` of
    those, or beyond the point's ``reach``, a radius already known to contain ``count`` neighbors.
    """
    (low, high), reach = boxes, np.broadcast_to(reach, len(points))

    def candidate_mask(
        box: Box, candidates: np.ndarray, search_radius: np.ndarray
    ) -> np.ndarray:
        min_sq, _ = _squared_distance_bounds(box, (low[candidates], high[candidates]))
        _, max_sq = _squared_distance_bounds(box, _as_boxes(members[candidates]))
        return (min_sq <= _kth_smallest(max_sq, count)[..., None]) & (
            np.sqrt(min_sq) <= search_radius
        )

    pairs = [np.empty((2, 0), dtype=np.int64)]
    for rows, candidates in _iter_candidate_blocks(
        points,
        len(members),
        lambda rows, candidates, box: candidates[
            candidate_mask(box, candidates, reach[rows].max())
        ],
    ):
        row, column = np.nonzero(
            candidate_mask(
                _as_boxes(points[rows, None, :]), candidates, reach[rows, None]
            )
        )
        pairs.append(np.stack([rows[row], candidates[column]]))
    return np.hstack(pairs)


def z_order_keys(points: np.ndarray) -> np.ndarray:
    """Return a Z-order (Morton) sort key for each point, as a row of bytes.

    A key holds the sign bits, the binary exponent of the largest coordinate, then the interleaved bits
    below that exponent. The ordering therefore needs no prior scaling and is robust to outliers.
    """
    points = points[:, :CURVE_AXES]
    _, exponent = np.frexp(np.abs(points).max(axis=1, keepdims=True))
    scaled = np.ascontiguousarray(
        np.ldexp(np.abs(points), CURVE_BITS - exponent)
    ).astype(">u8")
    bits = np.unpackbits(scaled.view(np.uint8), axis=1).reshape(*points.shape, 64)[
        :, :, -CURVE_BITS:
    ]
    interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
    magnitude = (exponent + 2048).astype(">u2").view(np.uint8)
    return np.hstack([np.packbits(points < 0, axis=1), magnitude, interleaved])


def find_z_order_split(run: np.ndarray) -> int:
    """Return the index where Z-ordered points cross the coarsest cell boundary, or 0 if they cross none."""

    def key(index: int) -> int:
        return int.from_bytes(z_order_keys(run[[index]]).tobytes(), "big")

    suffix_bits = max((key(0) ^ key(-1)).bit_length() - 1, 0)
    return bisect_left(
        range(len(run)),
        key(-1) >> suffix_bits,
        key=lambda index: key(index) >> suffix_bits,
    )


def spans_multiple_magnitudes(run: np.ndarray) -> bool:
    """Check whether Z-ordered points share the same signs and their bounding box spans multiple key exponents."""
    run = run[:, :CURVE_AXES]
    abs_coords = np.abs(run)
    _, (min_exponent, max_exponent) = np.frexp(
        [abs_coords.min(axis=0).max(), abs_coords.max()]
    )
    return bool(
        min_exponent != max_exponent and np.array_equal(run[0] < 0, run[-1] < 0)
    )


def _iter_radius_masks(
    block: np.ndarray, points_t: np.ndarray, candidates: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of ``candidates`` (column indexes into ``points_t``) with a mask of pairs within ``radius``.

    A matrix product approximates squared distances. Pairs that rounding could misclassify are recomputed directly.
    """
    query_offsets = block - block[0]
    point_offsets = points_t.take(candidates, axis=1) - block[0, :, None]
    query_sq_norms = np.square(query_offsets).sum(axis=1)
    point_sq_norms = np.square(point_offsets).sum(axis=0)
    scale = query_sq_norms.max() + point_sq_norms.max() + radius * radius
    tolerance = scale * (len(points_t) + 8) * 2.0**-49
    left = np.column_stack(
        [-2 * query_offsets, query_sq_norms, np.ones(len(query_offsets))]
    )
    right = np.vstack([point_offsets, np.ones(len(candidates)), point_sq_norms])
    batch_size = max(1, SCREENED_BLOCKS * BLOCK_PAIRS // 2 // len(block))
    for start in range(0, len(candidates), batch_size):
        columns = candidates[start : start + batch_size]
        if TRUSTED_SCALE**-2 < scale < TRUSTED_SCALE**2:
            approx_sq = left @ right[:, start : start + batch_size]
            in_radius = approx_sq <= radius * radius + tolerance
            confirmed = approx_sq < radius * radius - tolerance
            row, column = np.divmod(np.flatnonzero(in_radius ^ confirmed), len(columns))
            if len(row):
                in_radius[row, column] = (
                    _paired_distances(block[row], points_t[:, columns[column]].T)
                    <= radius
                )
        else:
            in_radius = (
                np.sqrt(squared_distances(block, points_t[:, columns].T)) <= radius
            )
        yield columns, in_radius


def _paired_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(points - others).T))


def _iter_candidate_blocks(
    points: np.ndarray, num_candidates: int, prune: Callable, size: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of point indexes, each with the candidate indexes remaining after ``prune``."""
    stack = [(np.arange(len(points)), np.arange(num_candidates))]
    while stack:
        rows, candidates = stack.pop()
        if len(rows) * len(candidates) > BLOCK_PAIRS:
            block = np.asfortranarray(points.take(rows, axis=0))
            low, high = block.min(axis=0), block.max(axis=0)
            candidates = prune(rows, candidates, (low, high))
            if (
                len(rows) > size * BLOCK_ROWS
                and len(rows) * len(candidates) > BLOCK_PAIRS
            ):
                axis = np.argmax(high - low)
                left_mask = block[:, axis] < low[axis] / 2 + high[axis] / 2
                if left_mask.all() or not left_mask.any():
                    left_mask = np.arange(len(rows)) % 2 == 0
                stack += [(rows[left_mask], candidates), (rows[~left_mask], candidates)]
                continue
        if len(candidates):
            yield rows, candidates


def _as_boxes(points: np.ndarray) -> Box:
    return points, points


def _squared_distance_bounds(box: Box, other: Box) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max squared distances between boxes. The last array axis holds the coordinates."""
    (low, high), (other_low, other_high) = box, other
    min_sq = max_sq = 0.0
    for axis in range(low.shape[-1]):
        gap_below = low[..., axis] - other_high[..., axis]
        gap_above = other_low[..., axis] - high[..., axis]
        min_sq = min_sq + np.square(np.maximum(np.maximum(gap_below, gap_above), 0.0))
        max_sq = max_sq + np.square(np.minimum(gap_below, gap_above))
    return min_sq, max_sq


def _kth_smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count``-th smallest value along the last axis, or the largest if there are fewer values."""
    if count == 1:
        return values.min(axis=-1)
    kth = min(count, values.shape[-1]) - 1
    return np.partition(values, kth, axis=-1)[..., kth]
