"""Precomputed shortest routes between nearby tiles.

A route of bounded length stays near its origin. Maps are therefore partitioned into blocks, each padded with a margin
of neighbouring tiles, and each task runs a vectorized search from all origins in a block. This shuffles the tiles once
instead of shuffling all partial routes at every step.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from realmlake.functions.columns import derive
from realmlake.operators.terrain import MAP_SIZE

ROUTE_SCHEMA = "map_key string, x int, y int, to_x int, to_y int, steps int, next_x int, next_y int"

_BLOCK_SIZE = 64
# Offsets of the eight neighbouring tiles, in tie-break order for routes of equal length.
_NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in product((-1, 0, 1), repeat=2) if offset != (0, 0)]
)
_UNREACHED = 2**15


def build_route_table(
    tiles: DataFrame, radius: int = 3, max_steps: int = 8
) -> DataFrame:
    """Compute the length and first step of a shortest route from every open tile to each nearby open tile.

    Open tiles have no flags, so safe zones are excluded. Destinations are at offsets ``-radius..radius-1`` on both axes
    and at most ``max_steps`` steps away; a diagonal step costs the same as a straight one.
    """
    if radius < 1 or not 1 <= max_steps < _UNREACHED // len(_NEIGHBOUR_OFFSETS) - 1:
        raise ValueError("radius must be positive, and max_steps between 1 and 4094")
    # A route that goes beyond this margin cannot reach a destination within max_steps.
    margin = max(radius, (max_steps + radius) // 2)
    blocks = tiles.where("flags = 0").select("map_key", "x", "y")
    for axis in "xy":
        lower = f"greatest({axis} - {margin}, 0)"
        upper = f"least({axis} + {margin}, {MAP_SIZE - 1})"
        blocks = derive(
            blocks,
            **{
                f"block_{axis}": f"explode(sequence({lower} div {_BLOCK_SIZE}, {upper} div {_BLOCK_SIZE}))"
            },
        )

    def compute_block_routes(key: tuple, open_tiles: pa.Table) -> pa.Table:
        left, top = (block.as_py() * _BLOCK_SIZE for block in key[1:])
        grid = np.zeros((_BLOCK_SIZE + 2 * margin,) * 2, bool)
        grid[
            open_tiles["x"].to_numpy() - left + margin,
            open_tiles["y"].to_numpy() - top + margin,
        ] = True
        window = slice(margin - radius, margin + radius)
        labels = _compute_route_labels(grid, margin, max_steps)[
            window, window
        ].transpose(2, 3, 0, 1)
        x, y, dx, dy = np.nonzero(labels < _UNREACHED)
        steps, first_hop = np.divmod(labels[x, y, dx, dy], len(_NEIGHBOUR_OFFSETS))
        x, y = x + left, y + top
        columns = {
            "x": x,
            "y": y,
            "to_x": x + dx - radius,
            "to_y": y + dy - radius,
            "steps": steps,
        }
        columns |= {
            "next_x": x + _NEIGHBOUR_OFFSETS[first_hop, 0],
            "next_y": y + _NEIGHBOUR_OFFSETS[first_hop, 1],
        }
        return pa.table(
            {"map_key": pa.repeat(key[0], len(x))}
            | {k: v.astype(np.int32) for k, v in columns.items()}
        )

    # The output is far larger than the input, so set the partition count explicitly to prevent AQE coalescing.
    keys = ["map_key", "block_x", "block_y"]
    num_partitions = tiles.sparkSession.sparkContext.defaultParallelism
    return (
        blocks.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(compute_block_routes, ROUTE_SCHEMA)
    )


def _compute_route_labels(grid: np.ndarray, margin: int, max_steps: int) -> np.ndarray:
    """Return ``8 * steps + first_hop`` for the best route per offset and origin, indexed as ``[dx, dy, x, y]``.

    The smallest label encodes the shortest route with the preferred first hop, so a minimum filter propagates both.
    """
    is_open = sliding_window_view(grid, (_BLOCK_SIZE, _BLOCK_SIZE))
    blocked_mask = np.where(
        is_open & is_open[margin, margin], np.uint16(0), np.uint16(_UNREACHED)
    )
    blocked_mask[margin, margin] = _UNREACHED
    labels = np.full(blocked_mask.shape, _UNREACHED, np.uint16)
    for first_hop, (dx, dy) in enumerate(_NEIGHBOUR_OFFSETS):
        labels[margin + dx, margin + dy] = len(_NEIGHBOUR_OFFSETS) + first_hop
    labels = np.maximum(labels, blocked_mask)
    for _ in range(max_steps - 1):
        neighbour_min = np.pad(
            labels, ((1, 1), (1, 1), (0, 0), (0, 0)), constant_values=_UNREACHED
        )
        neighbour_min = np.minimum(
            np.minimum(neighbour_min[:-2], neighbour_min[1:-1]), neighbour_min[2:]
        )
        neighbour_min = np.minimum(
            np.minimum(neighbour_min[:, :-2], neighbour_min[:, 1:-1]),
            neighbour_min[:, 2:],
        )
        labels = np.maximum(
            np.minimum(labels, neighbour_min + len(_NEIGHBOUR_OFFSETS)), blocked_mask
        )
    return labels
