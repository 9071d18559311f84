from collections import defaultdict
from itertools import combinations, product

from tests.models.community import find_components
from tests.models.data import drop_nulls

STEPS = [step for step in product((-1, 0, 1), repeat=2) if step != (0, 0)]


def decode_tiles(data) -> dict[str, dict]:
    maps = data.definitions("map").items()
    return {
        key: {
            (i % 256, i // 256): flags
            for i, flags in enumerate((m.terrain or b"")[3:65539])
        }
        for key, m in maps
    }


def neighbours(tiles) -> dict:
    return {
        (x, y): [(x + dx, y + dy) for dx, dy in STEPS if (x + dx, y + dy) in tiles]
        for x, y in tiles
    }


def terrain_overlay(data):
    for key, old in decode_tiles(data).items():
        new = dict(old)
        for edit in (
            edit
            for edit in drop_nulls(data.definitions("map")[key].edits)
            if None not in edit.values()
        ):
            for tile in old.keys() & product(
                range(edit.x1, edit.x2 + 1), range(edit.y1, edit.y2 + 1)
            ):
                flags = new[tile]
                flags_by_op = {
                    "set": flags | edit.flag,
                    "clear": flags & ~edit.flag,
                    "open": flags & (~1 if edit.flag == 1 else 1),
                }
                new[tile] = flags_by_op.get(edit.op, flags)
        yield from (
            (key, *tile, old[tile], new[tile], new[tile] in (0, 1))
            for tile in old
            if old[tile] != new[tile]
        )


def walkable_regions(data):
    for key, tiles in decode_tiles(data).items():
        for region in find_components(
            neighbours({tile for tile, flags in tiles.items() if flags <= 1})
        ):
            safe_tile_count = sum(tiles[tile] for tile in region)
            yield key, min(256 * y + x for x, y in region), len(
                region
            ), safe_tile_count, not safe_tile_count


def route_table(data, radius=3, max_steps=8):
    for key, tiles in decode_tiles(data).items():
        adjacency = neighbours({tile for tile, flags in tiles.items() if flags == 0})
        for x, y in adjacency:
            visited = {(x, y)}
            frontier = {tile: tile for tile in adjacency[x, y]}
            for steps in range(1, max_steps + 1):
                visited.update(frontier)
                next_frontier = {}
                for tile, first_hop in sorted(
                    frontier.items(), key=lambda entry: entry[1]
                ):
                    if (
                        -radius <= tile[0] - x < radius
                        and -radius <= tile[1] - y < radius
                    ):
                        yield key, x, y, *tile, steps, *first_hop
                    for neighbour in adjacency[tile]:
                        if neighbour not in visited:
                            next_frontier.setdefault(neighbour, first_hop)
                frontier = next_frontier


def has_line_of_sight(tiles: dict, source: tuple, target: tuple) -> bool:
    (x, y), end = sorted([source, target])
    dx, dy = end[0] - x, -abs(end[1] - y)
    error = dx + dy
    while max(dx, -dy) > 1 and (x, y) != end:
        prev_x, prev_y, doubled_error = x, y, 2 * error
        if doubled_error >= dy:
            error, x = error + dy, x + 1
        if doubled_error <= dx:
            error = error + dx
            y = y + (1 if end[1] > y else -1)
        diagonal_blocked = (
            x != prev_x
            and y != prev_y
            and tiles.get((x, prev_y), 0) & tiles.get((prev_x, y), 0) & 4
        )
        if diagonal_blocked or ((x, y) != end and tiles.get((x, y), 0) & 4):
            return False
    return True


def _find_nearby_pairs(data):
    maps = decode_tiles(data)
    grouped_positions = defaultdict(list)
    located_events = (
        e
        for e in data.events()
        if e.map_key is not None and e.x in range(256) and e.y in range(256)
    )
    for (character_id, minute), e in sorted(
        {
            (e.character_id, e.ts.replace(second=0, microsecond=0)): e
            for e in located_events
        }.items()
    ):
        grouped_positions[minute, e.server_id, e.map_key].append(
            (character_id, e.x, e.y)
        )
    for (minute, _, key), positions in grouped_positions.items():
        for (a, ax, ay), (b, bx, by) in combinations(positions, 2):
            if max(abs(ax - bx), abs(ay - by)) <= 12:
                yield minute, a, b, has_line_of_sight(
                    maps.get(key, {}), (ax, ay), (bx, by)
                ), (ax - bx) ** 2 + (ay - by) ** 2


def line_of_sight(data):
    return [pair[:4] for pair in _find_nearby_pairs(data)]


def nearest_target(data):
    candidates_by_key = defaultdict(list)
    for minute, a, b, visible, squared_distance in _find_nearby_pairs(data):
        candidates_by_key[minute, a].append((not visible, squared_distance, b))
        candidates_by_key[minute, b].append((not visible, squared_distance, a))
    for key, candidates in candidates_by_key.items():
        hidden, squared_distance, target_id = min(candidates)
        yield *key, target_id, not hidden, squared_distance
