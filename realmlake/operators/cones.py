"""Hit detection and projectile lane assignment for cone-shaped area attacks."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, known
from realmlake.functions.numbers import clamp, whole_part
from realmlake.functions.times import MINUTE, truncate_timestamp
from realmlake.operators.proximity import SCENE_KEY, proximity_join
from realmlake.sources.activity import select_distinct_events

# The cone begins just short of the tile in front of the caster.
_NEAR_EDGE_DISTANCE = 0.99
_LANE_TOLERANCE = 0.001


class Cone(NamedTuple):
    """A trapezoid in front of the caster, defined by its near and far half-widths and its length, in tiles."""

    near_width: float = 1.0
    far_width: float = 4.5
    length: float = 7.0


def find_cone_hits(
    activity: DataFrame, positions: DataFrame, cone: Cone = Cone()
) -> DataFrame:
    """Find the other characters inside each area attack's cone, with their ``dx``, ``dy`` offsets from the caster.

    The corners are rotated by the attack's rotation (255 steps per full circle) and truncated to whole tiles. The
    caster's own tile is always hit.
    """
    near, far, length = map(float, cone)
    attacks = select_distinct_events(
        activity,
        f"kind = 'attack' AND {known('attack.rotation', 'map_key', 'x', 'y')}",
        f"{truncate_timestamp('ts', MINUTE)} AS minute_start",
        "server_id",
        "map_key",
        "character_id",
        "x AS centre_x",
        "y AS centre_y",
        "attack.rotation",
    )
    angle = "radians(rotation * 360D / 255 + 180)"
    corners = {}
    for i, (lateral, forward) in enumerate(
        [
            (-far, length),
            (far, length),
            (near, _NEAR_EDGE_DISTANCE),
            (-near, _NEAR_EDGE_DISTANCE),
        ]
    ):
        corners[f"x{i}"] = whole_part(f"{lateral}D * cosine - {forward}D * sine")
        corners[f"y{i}"] = whole_part(f"{lateral}D * sine + {forward}D * cosine")
    attacks = derive(
        derive(attacks, sine=f"sin({angle})", cosine=f"cos({angle})"), **corners
    )
    edges = [(i, (i - 1) % 4) for i in range(4)]
    is_inside = " AND ".join(
        f"(x{p} - dx) * (y{q} - dy) >= (x{q} - dx) * (y{p} - dy)" for p, q in edges
    )
    targets = positions.selectExpr(*SCENE_KEY, "character_id AS target_id", "x", "y")
    search_radius = math.ceil(
        max(math.hypot(far, length), math.hypot(near, _NEAR_EDGE_DISTANCE))
    )
    return (
        proximity_join(attacks, targets, search_radius)
        .where(f"target_id != character_id AND (dx = 0 AND dy = 0 OR {is_inside})")
        .select("event_id", "target_id", "dx", "dy", "rotation")
    )


def assign_projectile_lanes(
    hits: DataFrame, num_lanes: int = 3, cone: Cone = Cone()
) -> DataFrame:
    """Return the zero-based lanes whose projectiles reach each target from ``find_cone_hits``.

    Lanes divide the cone's width evenly and overlap more at closer range. Lane direction uses 256 rotation steps
    per full circle, whereas the cone's corners use 255.
    """
    near, far, length = map(float, cone)
    num_lanes = int(num_lanes)
    rotated = derive(
        derive(
            hits,
            angle="radians(rotation * 360D / 256 + 180)",
            tiles="floor(sqrt(dx * dx + dy * dy))",
        ),
        side="round(dx * cos(angle) + dy * sin(angle), 6)",
        ahead="round(dy * cos(angle) - dx * sin(angle), 6)",
    )
    half_width = f"({near}D + {far - near}D * least(ahead / {length}D, 1))"
    normalized = derive(
        rotated,
        across=f"if(ahead <= 0, 0, {clamp(f'side / {half_width}', -1, 1)})",
        slack=f"if(tiles = 0, 1, {_LANE_TOLERANCE}D + 1D / ({num_lanes} * tiles))",
    )
    return (
        derive(normalized, lane=f"explode(sequence(0, {num_lanes - 1}))")
        .where(
            f"across >= -1 + 2D * lane / {num_lanes} - slack AND across <= -1 + 2D * (lane + 1) / {num_lanes} + slack"
        )
        .select("event_id", "target_id", "lane")
    )
