import random

import pytest

from realmlake.jobs import world, world_sql
from realmlake.operators import cones
from realmlake.sources.results import read_result
from tests.models import world as models
from tests.models.data import load
from tests.support import assert_rows, definition, make_event, run_sql

WALL = 4


def terrain(map_key: str, height: int, get_flags) -> dict:
    return definition(
        "map",
        map_key,
        terrain=bytes(
            [9, 9, 9, *(get_flags(x, y) for y in range(height) for x in range(256))]
        ),
    )


def make_maze(map_key: str, wall_probability: float) -> dict:
    """Build a partial map with random walls in a strip that spans several route search blocks."""
    rng = random.Random(6)
    return terrain(
        map_key,
        70,
        lambda x, y: (
            WALL if rng.random() < wall_probability or 6 < x < 56 or 72 < x < 250 else 0
        ),
    )


@pytest.fixture
def crowd(folder):
    """Create attack events for two separate minutes on one map, with a third of the characters on the same tile."""
    rng = random.Random(7)

    def make_attack_event(character_id, minute):
        x, y = (
            (64, 64)
            if character_id % 3 == 0
            else (rng.randint(56, 72), rng.randint(50, 75))
        )
        return make_event(
            "attack",
            60 * minute,
            character_id=character_id,
            map_key="m",
            x=x,
            y=y,
            attack={"rotation": rng.randrange(256)},
        )

    return folder(
        game_config=[make_maze("m", 0.15)],
        activity_log=[
            make_attack_event(character_id, minute)
            for character_id in range(90)
            for minute in (0, 5)
        ],
    )


@pytest.mark.parametrize("name", ["line_of_sight", "nearest_target"])
def test_visibility_jobs_match_reference_model_on_skewed_data(
    spark, crowd, tight_limits, name
):
    assert_rows(getattr(world, name)(spark, crowd), getattr(models, name)(load(crowd)))


@pytest.mark.parametrize("name", ["scope_changes", "cone_projectile_lanes"])
def test_scope_and_cone_jobs_match_sql_on_skewed_data(spark, crowd, tight_limits, name):
    assert_rows(
        getattr(world, name)(spark, crowd),
        run_sql(crowd, getattr(world_sql, name.upper())),
    )


def test_walls_and_diagonal_gaps_block_line_of_sight(spark, folder):
    walls = {(22, y) for y in range(9, 14)} | {(11, 12), (12, 11), (30, 30)}
    endpoint_pairs = [
        [(20, 11), (24, 11)],
        [(12, 12), (10, 10)],
        [(11, 11), (12, 12)],
        [(30, 30), (35, 33)],
    ]
    events = [
        make_event(
            "walk", 60 * minute, character_id=character_id, map_key="m", x=x, y=y
        )
        for minute, pair in enumerate(endpoint_pairs)
        for character_id, (x, y) in enumerate(pair)
    ]
    tables = folder(
        game_config=[terrain("m", 40, lambda x, y: WALL * ((x, y) in walls))],
        activity_log=events,
    )
    assert [
        row.visible
        for row in world.line_of_sight(spark, tables).orderBy("minute_start").collect()
    ] == [False, False, True, True]


def test_lanes_overlap_near_the_caster(spark):
    hits_df = spark.createDataFrame(
        [(1, 1, 0, 1, 128), (1, 2, -2, 5, 128), (1, 3, 2, 5, 128)],
        "event_id int, target_id int, dx int, dy int, rotation int",
    )
    assert_rows(
        cones.assign_projectile_lanes(hits_df),
        [(1, 0), (1, 1), (1, 2), (2, 0), (3, 2)],
        "target_id",
        "lane",
    )


@pytest.mark.parametrize(("radius", "max_steps"), [(3, 8), (2, 13), (5, 2)])
def test_route_table_matches_reference_model(spark, folder, radius, max_steps):
    tables = folder(game_config=[make_maze("m", 0.5)])
    assert_rows(
        world.route_table(spark, tables, None, radius, max_steps),
        models.route_table(load(tables), radius, max_steps),
    )


def test_walkable_regions_match_reference_model(spark, folder, tight_limits):
    tables = folder(game_config=[make_maze("m", 0.6), make_maze("n", 0.5)])
    assert_rows(
        world.walkable_regions(spark, tables), models.walkable_regions(load(tables))
    )


def test_rerun_overwrites_routes_only_for_input_maps(spark, folder, tmp_path):
    def make_corridor(map_key, length):
        return terrain(map_key, 1, lambda x, y: WALL * (x >= length))

    world.route_table(
        spark,
        folder(game_config=[make_corridor(map_key, 3) for map_key in "abc"]),
        str(tmp_path),
    )
    world.route_table(
        spark,
        folder(game_config=[make_corridor("a", 2), make_corridor("b", 0)]),
        str(tmp_path),
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/routes").groupBy("map_key").count(),
        [("a", 2), ("c", 6)],
    )


def test_short_and_missing_terrains_are_reported(spark, folder, tmp_path):
    terrain_sizes = {
        "missing": None,
        "header": 2,
        "short": 3 + 257,
        "long": 3 + 65536 + 300,
    }
    maps = [
        definition("map", map_key, terrain=size and bytes(size))
        for map_key, size in terrain_sizes.items()
    ]
    world.terrain_tiles(spark, folder(game_config=maps), str(tmp_path))
    assert_rows(
        read_result(spark, f"{tmp_path}/tiles").groupBy("map_key").count(),
        [("short", 257), ("long", 65536)],
    )
    expected_incomplete_maps = [
        ("missing", "missing", 0),
        ("header", "short", 0),
        ("short", "short", 257),
    ]
    assert_rows(
        read_result(spark, f"{tmp_path}/incomplete_maps"), expected_incomplete_maps
    )
