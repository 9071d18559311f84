"""Per-minute proximity between characters: distance, line of sight and area of interest."""

from pyspark.sql import DataFrame, SparkSession

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.times import MINUTE, truncate_timestamp
from realmlake.operators.terrain import (
    CELL_SIZE,
    MAP_SIZE,
    has_wall_sql,
    build_wall_bitmaps,
)
from realmlake.plans.groups import last_per_key, top_n_per_key
from realmlake.plans.joins import bounding_box_join, skew_join
from realmlake.plans.lookups import broadcast_if_small
from realmlake.plans.scratch import materialize_as_parquet
from realmlake.sources.activity import EVENT_ORDER, select_timestamped_events

VIEW_RANGE = 12
# Join key for spatial joins: characters are only paired within the same minute, server and map.
SCENE_KEY = ("minute_start", "server_id", "map_key")


def get_last_positions_per_minute(activity: DataFrame) -> DataFrame:
    """Return each character's last map position per minute, materialized because spatial joins read it repeatedly."""
    positions = select_timestamped_events(
        activity,
        f"map_key IS NOT NULL AND x >= 0 AND x < {MAP_SIZE} AND y >= 0 AND y < {MAP_SIZE}",
        f"{truncate_timestamp('ts', MINUTE)} AS minute_start",
        "character_id",
        "server_id",
        "map_key",
        "x",
        "y",
    )
    return materialize_as_parquet(
        last_per_key(positions, ["character_id", "minute_start"], EVENT_ORDER).drop(
            *EVENT_ORDER
        )
    )


def proximity_join(centres: DataFrame, positions: DataFrame, radius: int) -> DataFrame:
    """Join each centre (``centre_x``, ``centre_y``) to the same scene's positions within a square bounding box.

    ``dx`` and ``dy`` hold each position's offset from the centre.
    """
    radius = int(radius)
    boxes = derive(
        centres,
        x_low=f"centre_x - {radius}L",
        x_high=f"centre_x + {radius}L",
        y_low=f"centre_y - {radius}L",
        y_high=f"centre_y + {radius}L",
    )
    joined = bounding_box_join(boxes, positions, SCENE_KEY, _join_cell_size(radius))
    return derive(joined, dx="x - centre_x", dy="y - centre_y")


def _join_cell_size(radius: int) -> int:
    """Return a grid cell size slightly wider than a bounding box, to limit both row replication and false positives."""
    return 3 * radius + 1


def find_nearby_pairs(positions: DataFrame, radius: int = VIEW_RANGE) -> DataFrame:
    """Return character pairs within the radius, smaller id first. ``dx`` and ``dy`` are the offset from a to b."""
    centres = positions.selectExpr(
        *SCENE_KEY, "character_id AS character_a", "x AS centre_x", "y AS centre_y"
    )
    candidates = positions.selectExpr(
        *SCENE_KEY, "character_id AS character_b", "x", "y"
    )
    pairs = proximity_join(centres, candidates, radius).where(
        "character_a < character_b"
    )
    return derive(pairs, distance="greatest(abs(dx), abs(dy))")


def with_visibility(
    pairs: DataFrame, config: DataFrame, radius: int = VIEW_RANGE
) -> DataFrame:
    """Add a ``visible`` line-of-sight flag to the output of ``find_nearby_pairs``.

    Uses Bresenham's line, starting at the endpoint with the smaller coordinates so that the result is symmetric; exact
    halves round away from that endpoint. The line is blocked by a wall strictly between the endpoints or by a diagonal
    step between two walls. Each pair looks up its tiles in one small bitmap, which avoids row fan-out.
    """
    wall_bitmaps = build_wall_bitmaps(config, int(radius) + 1).withColumnRenamed(
        "y", "top"
    )
    lines = derive(
        pairs,
        top="least(y, centre_y)",
        from_x="least(x, centre_x)",
        across="abs(dx)",
        down="if(dx < 0, -dy, dy)",
    )
    lines = lines.join(broadcast_if_small(wall_bitmaps), ["map_key", "top"], "left")
    lines = lines.join(
        broadcast_if_small(_build_blocking_tile_pairs(pairs.sparkSession, radius)),
        ["across", "down"],
        "left",
    )
    wall_checks = (
        has_wall_sql("walls", f"from_x + {tile_offset}")
        for tile_offset in ("shiftrightunsigned(gate, 16)", "(gate & 65535)")
    )
    return lines.selectExpr(
        *pairs.columns,
        f"exists(gates, gate -> {' AND '.join(wall_checks)}) IS NOT TRUE AS visible",
    )


def _build_blocking_tile_pairs(spark: SparkSession, radius: int) -> DataFrame:
    """Build a lookup of the tile pairs that block a line if both are walls, keyed by offset from its left endpoint.

    Each pair in ``gates`` is packed into one integer with 16 bits per tile. A tile on the line is paired with itself.
    """
    max_offset = min(int(radius), MAP_SIZE - 1)
    offsets = spark.range(max_offset + 1).selectExpr(
        "int(id) AS across", f"explode(sequence({-max_offset}, {max_offset})) AS down"
    )

    def axis_offset_sql(delta: str, step: str) -> str:
        return f"int((2 * ({step}) * abs({delta}) + steps) div (2 * steps))"

    def tile_offset_sql(x_step: str, row_step: str) -> str:
        row_sql = f"if(down < 0, -down - {axis_offset_sql('down', row_step)}, {axis_offset_sql('down', row_step)})"
        return f"({row_sql} * {MAP_SIZE} + {axis_offset_sql('across', x_step)})"

    interior_tiles_sql = f"transform(sequence(1, steps - 1), i -> shiftleft({tile_offset_sql('i', 'i')}, 16) | {tile_offset_sql('i', 'i')})"
    is_diagonal_sql = " AND ".join(
        f"{axis_offset_sql(delta, 'i')} != {axis_offset_sql(delta, 'i - 1')}"
        for delta in ("across", "down")
    )
    adjacent_pair_sql = f"shiftleft({tile_offset_sql('i', 'i - 1')}, 16) | {tile_offset_sql('i - 1', 'i')}"
    corner_pairs_sql = f"transform(filter(sequence(1, steps), i -> {is_diagonal_sql}), i -> {adjacent_pair_sql})"
    lines = derive(offsets, steps="greatest(across, abs(down))").where("steps > 1")
    return lines.selectExpr(
        "across", "down", f"concat({interior_tiles_sql}, {corner_pairs_sql}) AS gates"
    )


def find_nearest_targets(
    positions: DataFrame, config: DataFrame, radius: int = VIEW_RANGE
) -> DataFrame:
    """Find each character's nearest neighbour per minute, preferring visible ones. Ties go to the smaller id.

    Only the two smallest ids on a tile can be targets, and all other characters on that tile target the smallest.
    Pairing only those two keeps the cost linear however many characters share a tile.
    """
    tile_key = [*SCENE_KEY, "x", "y"]
    top_two_per_tile = materialize_as_parquet(
        top_n_per_key(positions, tile_key, ["character_id"], 2, "turn")
    )
    pairs = with_visibility(find_nearby_pairs(top_two_per_tile, radius), config, radius)
    candidates = pairs.selectExpr(
        "minute_start",
        "character_a",
        "character_b",
        "NOT visible AS hidden",
        "dx * dx + dy * dy AS squared_distance",
    ).selectExpr(
        "*",
        "stack(2, character_a, character_b, character_b, character_a) AS (character_id, target_id)",
    )
    nearest = aggregate_by(
        candidates,
        ["minute_start", "character_id"],
        best="min(struct(hidden, squared_distance, target_id))",
    ).selectExpr(
        "minute_start",
        "character_id",
        "best.target_id",
        "NOT best.hidden AS visible",
        "best.squared_distance",
    )
    smallest_ids = aggregate_by(
        top_two_per_tile,
        tile_key,
        smallest="min(character_id)",
        second="max(character_id)",
    )
    remaining_positions = skew_join(
        positions, smallest_ids.where("smallest < second"), tile_key
    ).where("character_id > second")
    return nearest.union(
        remaining_positions.selectExpr(
            "minute_start", "character_id", "smallest", "true", "0"
        )
    )


def cell_range_sql(coordinate: str, radius: int) -> tuple[str, str]:
    """Return SQL for the first and last cell of an observer's area of interest along one axis."""
    first_cell = f"greatest({coordinate} - {int(radius)}L, 0) div {CELL_SIZE}"
    return (
        first_cell,
        f"least({coordinate} + {int(radius)}L, {MAP_SIZE - 1}) div {CELL_SIZE}",
    )


def scope_changes(positions: DataFrame, radius: int = VIEW_RANGE) -> DataFrame:
    """Detect when characters enter and leave each observer's cell-aligned area of interest.

    Each observation contributes +1 to its minute and -1 to the observer's next one; a non-zero sum marks a change.
    """
    # An observer has one row per minute, so its window partition is bounded by the time span of the log.
    observers = positions.selectExpr(
        *SCENE_KEY,
        "character_id AS observer_id",
        "lead(minute_start) OVER (PARTITION BY character_id ORDER BY minute_start) AS next_minute",
        *(
            f"({cell_range_sql(axis, radius)[0]}) * {CELL_SIZE} AS {axis}_low"
            for axis in "xy"
        ),
        *(
            f"({cell_range_sql(axis, radius)[1]} + 1) * {CELL_SIZE} - 1 AS {axis}_high"
            for axis in "xy"
        ),
    )
    candidates = positions.selectExpr(*SCENE_KEY, "character_id AS other_id", "x", "y")
    observations = bounding_box_join(
        observers, candidates, SCENE_KEY, _join_cell_size(radius + CELL_SIZE // 2)
    ).where("observer_id != other_id")
    deltas = observations.selectExpr(
        "observer_id",
        "stack(2, minute_start, 1, next_minute, -1) AS (minute_start, presence)",
        "other_id",
    )
    keys = ["observer_id", "minute_start", "other_id"]
    changes = aggregate_by(
        deltas.where("minute_start IS NOT NULL"), keys, presence="sum(presence)"
    ).where("presence != 0")
    return changes.selectExpr(*keys, "if(presence > 0, 'enter', 'leave') AS change")
