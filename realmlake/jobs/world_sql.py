"""DuckDB SQL reference queries for the jobs in ``world``."""

TERRAIN_TILES = """
WITH bytes AS (
    SELECT config_key AS map_key, regexp_extract_all(hex(map_def.terrain), '..')[4:65539] AS tiles FROM game_config
)
SELECT map_key, (i % 256 // 8)::INT AS cell_x, (i // 256 // 8)::INT AS cell_y, count(*)::INT AS tiles,
    count(*) FILTER (flags <= 1)::INT AS walkable, count(*) FILTER (flags = 1)::INT AS safe,
    count(*) FILTER (flags = 0)::INT AS spawnable, count(*) FILTER (flags & 4 = 4)::INT AS walls
FROM (SELECT map_key, ('0x' || unnest(tiles))::INT AS flags, generate_subscripts(tiles, 1) - 1 AS i FROM bytes)
GROUP BY ALL
"""

_POSITIONS = """
positions AS (
    SELECT date_trunc('minute', ts) AS minute_start, character_id, server_id, map_key, x, y FROM activity_log
    WHERE map_key IS NOT NULL AND x BETWEEN 0 AND 255 AND y BETWEEN 0 AND 255
    QUALIFY row_number() OVER (PARTITION BY character_id, date_trunc('minute', ts) ORDER BY ts DESC, event_id DESC) = 1
)"""

_A_OBSERVES_B = """a.character_id != b.character_id AND a.map_key = b.map_key
    AND b.x // 8 BETWEEN greatest(a.x - 12, 0) // 8 AND least(a.x + 12, 255) // 8
    AND b.y // 8 BETWEEN greatest(a.y - 12, 0) // 8 AND least(a.y + 12, 255) // 8"""

PROXIMITY_PAIRS = f"""
WITH {_POSITIONS}
SELECT minute_start, a.character_id AS character_a, b.character_id AS character_b, server_id, map_key,
    greatest(abs(a.x - b.x), abs(a.y - b.y)) AS distance
FROM positions a JOIN positions b USING (minute_start, server_id, map_key)
WHERE character_a < character_b AND distance <= 12
"""

SCOPE_CHANGES = f"""
WITH {_POSITIONS},
observers AS (
    SELECT *, lead(minute_start) OVER (PARTITION BY character_id ORDER BY minute_start) AS later FROM positions
),
scopes AS (
    SELECT a.character_id AS observer_id, minute_start, later, b.character_id AS other_id
    FROM observers a JOIN positions b USING (minute_start, server_id) WHERE {_A_OBSERVES_B}
),
seen_now AS (SELECT observer_id, minute_start, other_id FROM scopes),
seen_before AS (SELECT observer_id, later, other_id FROM scopes WHERE later IS NOT NULL)
SELECT *, 'enter' AS change FROM (FROM seen_now EXCEPT FROM seen_before)
UNION ALL SELECT *, 'leave' FROM (FROM seen_before EXCEPT FROM seen_now)
"""

_CONE_HITS = f"""
WITH {_POSITIONS},
casts AS (
    SELECT *, [
        [trunc(round(c[1] * cos(a) - c[2] * sin(a), 6)), trunc(round(c[1] * sin(a) + c[2] * cos(a), 6))]
        FOR c IN [[-4.5, 7], [4.5, 7], [1, 0.99], [-1, 0.99], [-4.5, 7]]] AS corner
    FROM (
        SELECT DISTINCT event_id, date_trunc('minute', ts) AS minute_start, character_id, server_id, map_key, x, y,
            attack.rotation, radians(attack.rotation * 360 / 255 + 180) AS a
        FROM activity_log WHERE kind = 'attack' AND attack.rotation IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    )
)
FROM (
    SELECT event_id, p.character_id AS target_id, p.x - c.x AS dx, p.y - c.y AS dy, rotation, corner
    FROM casts c JOIN positions p USING (minute_start, server_id, map_key) WHERE p.character_id != c.character_id
) WHERE dx = 0 AND dy = 0 OR list_bool_and([
    (corner[i][1] - dx) * (corner[i - 1][2] - dy) - (corner[i - 1][1] - dx) * (corner[i][2] - dy) >= 0
    FOR i IN [2, 3, 4, 5]])
"""

CONE_TARGETS = f"SELECT event_id, target_id, dx, dy FROM ({_CONE_HITS})"

CONE_PROJECTILE_LANES = f"""
SELECT event_id, target_id, lane FROM (
    SELECT *, unnest([0, 1, 2]) AS lane, radians(rotation * 360 / 256 + 180) AS a,
        round(dx * cos(a) + dy * sin(a), 6) AS side, round(dy * cos(a) - dx * sin(a), 6) AS ahead,
        if(ahead <= 0, 0, greatest(-1, least(1, side / (1 + 3.5 * least(greatest(ahead, 0) / 7, 1))))) AS p,
        if(dx = 0 AND dy = 0, 1, 0.001 + 1 / (3 * greatest(floor(sqrt(dx * dx + dy * dy)), 1))) AS slack
    FROM ({_CONE_HITS})
) WHERE p BETWEEN -1 + 2 * lane / 3 - slack AND -1 + 2 * (lane + 1) / 3 + slack
"""

NEARBY_PARTY_MEMBERS = f"""
SELECT b.character_id, party_leader, count(*) AS party_size, 1 + count(*) FILTER ({_A_OBSERVES_B}) AS nearby
FROM player_characters b JOIN player_characters a USING (server_key, party_leader) GROUP BY ALL
"""
