"""Spatial jobs for map terrain, routing and character proximity."""

from pyspark.sql import DataFrame, SparkSession

from realmlake.operators import cones, parties, proximity, routes, terrain
from realmlake.operators.proximity import VIEW_RANGE
from realmlake.sources.catalog import definitions
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import read_table

_PAIR = ("minute_start", "character_a", "character_b")


def _load_minute_positions(spark: SparkSession, tables: str) -> DataFrame:
    return proximity.get_last_positions_per_minute(
        read_table(spark, tables, "activity_log")
    )


def terrain_tiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Decode every map's terrain and summarize it by cell. Writes ``tiles`` and ``incomplete_maps``."""
    config_df = read_table(spark, tables, "game_config")
    tiles_df, _ = JobOutput(spark, output).publish_all(
        tiles=terrain.explode_terrain_tiles(config_df),
        incomplete_maps=terrain.find_incomplete_terrains(config_df),
    )
    return terrain.summarize_cells(tiles_df)


def terrain_overlay(spark: SparkSession, tables: str) -> DataFrame:
    """List the tiles changed by each map's rectangle edits."""
    return terrain.find_edited_tiles(read_table(spark, tables, "game_config"))


def walkable_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find each map's connected components of walkable tiles and identify those with no path to a safe zone."""
    return terrain.find_walkable_regions(
        terrain.explode_terrain_tiles(read_table(spark, tables, "game_config"))
    )


def route_table(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    radius: int = 3,
    max_steps: int = 8,
) -> DataFrame:
    """Precompute next hops between nearby tiles. Writes ``routes`` partitioned by map; reruns overwrite whole maps."""
    config_df = read_table(spark, tables, "game_config")
    table = JobOutput(spark, output).table(
        "routes", key=["map_key"], partition_by=["map_key"]
    )
    routes_df = routes.build_route_table(
        terrain.explode_terrain_tiles(config_df), radius, max_steps
    )
    return table.upsert(routes_df, deleting=definitions(config_df, "map"))


def proximity_pairs(
    spark: SparkSession, tables: str, radius: int = VIEW_RANGE
) -> DataFrame:
    """Find the pairs of characters within view range of each other in each minute."""
    return proximity.find_nearby_pairs(
        _load_minute_positions(spark, tables), radius
    ).select(*_PAIR, "server_id", "map_key", "distance")


def line_of_sight(
    spark: SparkSession, tables: str, radius: int = VIEW_RANGE
) -> DataFrame:
    """Check whether walls block the line of sight between each pair of nearby characters."""
    pairs_df = proximity.find_nearby_pairs(
        _load_minute_positions(spark, tables), radius
    )
    return proximity.with_visibility(
        pairs_df, read_table(spark, tables, "game_config"), radius
    ).select(*_PAIR, "visible")


def nearest_target(
    spark: SparkSession, tables: str, radius: int = VIEW_RANGE
) -> DataFrame:
    """Find each character's nearest neighbour per minute, preferring visible ones."""
    return proximity.find_nearest_targets(
        _load_minute_positions(spark, tables),
        read_table(spark, tables, "game_config"),
        radius,
    )


def scope_changes(
    spark: SparkSession, tables: str, radius: int = VIEW_RANGE
) -> DataFrame:
    """Detect when characters enter and leave each observer's area of interest."""
    return proximity.scope_changes(_load_minute_positions(spark, tables), radius)


def cone_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Find the characters inside the cone of every area attack."""
    return cones.find_cone_hits(
        read_table(spark, tables, "activity_log"), _load_minute_positions(spark, tables)
    ).drop("rotation")


def cone_projectile_lanes(
    spark: SparkSession, tables: str, lanes: int = 3
) -> DataFrame:
    """Determine which projectiles of an area attack reach each character in its cone."""
    hits_df = cones.find_cone_hits(
        read_table(spark, tables, "activity_log"), _load_minute_positions(spark, tables)
    )
    return cones.assign_projectile_lanes(hits_df, lanes)


def nearby_party_members(
    spark: SparkSession, tables: str, radius: int = VIEW_RANGE
) -> DataFrame:
    """For each party member, count the members who can see it and therefore share its rewards."""
    return parties.count_nearby_members(
        read_table(spark, tables, "player_characters"), radius
    )
