"""Decode and analyze map terrain, stored as a header followed by 256 x 256 tile flag bytes in row-major order."""

from pyspark.sql import DataFrame

from realmlake.functions.binary import read_byte
from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    known,
    aggregate_by,
)
from realmlake.functions.numbers import span
from realmlake.plans.components import connected_components
from realmlake.plans.scratch import checkpoint
from realmlake.sources.catalog import definitions

MAP_SIZE = 256
CELL_SIZE = 8
HEADER_BYTES = 3
# Tile flag bits. A tile is walkable if no flag other than SAFE is set.
SAFE, WALL = 1, 4
WORDS_PER_ROW = MAP_SIZE // 64


def is_walkable_sql(flags: str) -> str:
    return f"{flags} IN (0, {SAFE})"


def explode_terrain_rows(config: DataFrame, *fields: str) -> DataFrame:
    """Return the ``row_bytes`` of each map row ``y``. Truncated terrain data is not padded."""
    last_row = f"least(int(floor((length(terrain) - {HEADER_BYTES + 1}) / {MAP_SIZE})), {MAP_SIZE - 1})"
    rows_sql = f"transform({span(0, last_row)}, y -> substring(terrain, {HEADER_BYTES + 1} + {MAP_SIZE} * y, {MAP_SIZE}))"
    maps = definitions(config, "map").where("terrain IS NOT NULL")
    return maps.selectExpr(
        "map_key", *fields, f"posexplode({rows_sql}) AS (y, row_bytes)"
    )


def _explode_row_tiles(terrain_rows: DataFrame) -> DataFrame:
    """Explode map rows into tiles, repartitioning first because a few maps fan out into many tiles."""
    repartitioned = terrain_rows.repartition(
        terrain_rows.sparkSession.sparkContext.defaultParallelism, "map_key", "y"
    )
    tiles = derive(repartitioned, x="explode(sequence(0, length(row_bytes) - 1))")
    return with_columns_evaluated_once(tiles, flags=read_byte("row_bytes", "x")).drop(
        "row_bytes"
    )


def explode_terrain_tiles(config: DataFrame) -> DataFrame:
    """Return one row per tile, with ``map_key``, ``x``, ``y`` and ``flags``."""
    return _explode_row_tiles(explode_terrain_rows(config)).select(
        "map_key", "x", "y", "flags"
    )


def find_incomplete_terrains(config: DataFrame) -> DataFrame:
    """Return the maps whose terrain data is missing or truncated."""
    tile_counts = definitions(config, "map").selectExpr(
        "map_key",
        "if(terrain IS NULL, 'missing', 'short') AS problem",
        f"greatest(length(terrain) - {HEADER_BYTES}, 0) AS tiles",
    )
    return tile_counts.where(f"tiles < {MAP_SIZE * MAP_SIZE}")


def summarize_cells(tiles: DataFrame) -> DataFrame:
    """Count tiles by type per map cell. Monsters spawn on tiles that are walkable but not safe."""
    return aggregate_by(
        derive(
            tiles, cell_x=f"int(x div {CELL_SIZE})", cell_y=f"int(y div {CELL_SIZE})"
        ),
        ["map_key", "cell_x", "cell_y"],
        tiles="int(count(*))",
        walkable=f"int(count_if({is_walkable_sql('flags')}))",
        safe=f"int(count_if(flags = {SAFE}))",
        spawnable="int(count_if(flags = 0))",
        walls=f"int(count_if((flags & {WALL}) != 0))",
    )


def find_edited_tiles(config: DataFrame) -> DataFrame:
    """Apply each map's rectangle edits in order and return the tiles whose final flags differ from the original.

    ``open`` clears every flag except SAFE, unless the edit's flag is SAFE, in which case it clears only SAFE.
    """
    is_valid_edit = known("edit.flag", "edit.x1", "edit.x2")
    terrain_rows = derive(
        explode_terrain_rows(config, "edits"),
        edits=f"filter(edits, edit -> {is_valid_edit} AND edit.y1 <= y AND y <= edit.y2)",
    )
    new_flags = f"""aggregate(filter(edits, edit -> edit.x1 <= x AND x <= edit.x2), flags, (now, edit) -> CASE edit.op
        WHEN 'set' THEN now | edit.flag
        WHEN 'clear' THEN now & ~edit.flag
        WHEN 'open' THEN now & if(edit.flag = {SAFE}, ~{SAFE}, {SAFE})
        ELSE now END)"""
    changed_tiles = with_columns_evaluated_once(
        _explode_row_tiles(terrain_rows.where("size(edits) > 0")), new_flags=new_flags
    ).where("new_flags != flags")
    return changed_tiles.selectExpr(
        "map_key",
        "x",
        "y",
        "flags AS old_flags",
        "new_flags",
        f"{is_walkable_sql('new_flags')} AS walkable",
    )


def build_wall_bitmaps(config: DataFrame, height: int) -> DataFrame:
    """Build a ``walls`` bitmap of 64-bit words for each map row ``y``, covering it and the next ``height - 1`` rows."""
    # The wall flag is in the low nibble of each tile byte, so string functions can convert a whole hex row to bits.
    wall_digits = "".join("1" if digit & WALL else "0" for digit in range(16))
    bits = f"translate(regexp_replace(hex(row_bytes), '.(.)', '$1'), '0123456789ABCDEF', '{wall_digits}')"
    words = (
        f"bigint(conv(substring(bits, {64 * word_index + 1}, 64), 2, -10))"
        for word_index in range(WORDS_PER_ROW)
    )
    window_spec = f"PARTITION BY map_key ORDER BY y ROWS BETWEEN CURRENT ROW AND {height - 1} FOLLOWING"
    terrain_rows = derive(
        explode_terrain_rows(config), bits=f"rpad({bits}, {MAP_SIZE}, '0')"
    )
    terrain_rows = derive(terrain_rows, words=f"array({', '.join(words)})")
    return terrain_rows.selectExpr(
        "map_key", "y", f"flatten(collect_list(words) OVER ({window_spec})) AS walls"
    )


def has_wall_sql(bitmap: str, tile_index: str) -> str:
    """Return SQL that tests a ``build_wall_bitmaps`` bitmap at a row-major tile index. Null outside the terrain."""
    return f"(shiftleft(get({bitmap}, shiftright({tile_index}, 6)), ({tile_index}) & 63) < 0)"


def find_walkable_regions(tiles: DataFrame) -> DataFrame:
    """Find each map's 8-connected walkable regions and flag those without a safe zone.

    Graph nodes are contiguous runs of walkable tiles within a row, which keeps the graph far smaller than the grid.
    """
    run_no = "x - row_number() OVER (PARTITION BY map_key, y ORDER BY x)"
    runs = aggregate_by(
        derive(tiles.where(is_walkable_sql("flags")), run_no=run_no),
        ["map_key", "y", "run_no"],
        first_x="min(x)",
        last_x="max(x)",
        safe_tiles=f"count_if(flags = {SAFE})",
    )
    runs = checkpoint(
        derive(runs, node=f"concat({MAP_SIZE} * y + first_x, ':', map_key)")
    )
    upper_runs = runs.selectExpr(
        "map_key",
        "y + 1 AS y",
        "node AS b",
        "first_x AS upper_first",
        "last_x AS upper_last",
    )
    edges = runs.join(upper_runs, ["map_key", "y"]).where(
        "first_x <= upper_last + 1 AND upper_first <= last_x + 1"
    )
    labelled_runs = runs.join(
        connected_components(checkpoint(edges.selectExpr("node AS a", "b"))),
        "node",
        "left",
    )
    regions = aggregate_by(
        derive(labelled_runs, component="coalesce(component, node)"),
        ["map_key", "component"],
        region_no=f"min({MAP_SIZE} * y + first_x)",
        tiles="int(sum(last_x - first_x + 1))",
        safe_tiles="int(sum(safe_tiles))",
    )
    return derive(regions.drop("component"), cut_off="safe_tiles = 0")
