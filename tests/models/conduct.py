from datetime import timedelta

from tests.models.data import EMPTY_RECORD, group_by, micros_between
from tests.models.progress import skill_lineage


def attack_rate_violations(data):
    attacks = (
        e
        for e in data.events("attack")
        if not e.server_run and (e.attack or EMPTY_RECORD).speed is not None
    )
    for events in group_by(attacks, "character_id").values():
        tokens = 4
        for previous, e in zip(events, events[1:]):
            gap_ms = micros_between(previous.ts, e.ts) / 1000
            tokens = min(5, tokens + gap_ms / max(60, 450 - 1.2 * e.attack.speed))
            if tokens + 1e-9 >= 1:
                tokens -= 1
            else:
                yield e.event_id, e.character_id, e.ts, gap_ms


def movement_violations(data):
    for events in group_by(
        (e for e in data.events("walk", "teleport") if not e.server_run), "character_id"
    ).values():
        credit_ms = last_walk = last_position = None
        for e in events:
            step_ms = (e.walk or EMPTY_RECORD).step_ms or 0
            if e.kind == "teleport":
                last_position = None
            elif e.x is None or e.y is None or step_ms <= 0:
                continue
            elif e.walk.safe:
                credit_ms = last_walk = last_position = None
            else:
                scale = step_ms / 300
                credit_ms = (
                    2000 * scale
                    if last_walk is None
                    else min(
                        2000 * scale,
                        credit_ms + micros_between(last_walk.ts, e.ts) / 1000,
                    )
                )
                if last_position and last_position.connection_id == e.connection_id:
                    tiles = max(abs(e.x - last_position.x), abs(e.y - last_position.y))
                    credit_ms -= tiles * max(min(50, step_ms), step_ms - 50 * scale)
                    if credit_ms < -1e-6:
                        credit_ms = 0
                        yield e.event_id, e.character_id, e.ts, tiles
                last_walk = last_position = e


def speed_hack_enforcement_stream(data):
    violations_by_cause = {
        "attack": attack_rate_violations(data),
        "walk": movement_violations(data),
    }
    alerts_by_character = {}
    for ts, event_id, character_id, cause in sorted(
        (v[2], v[0], v[1], cause)
        for cause, violations in violations_by_cause.items()
        for v in violations
    ):
        alert_times = alerts_by_character.setdefault(character_id, [])
        if not alert_times or ts - alert_times[-1] >= timedelta(seconds=5):
            alert_times.append(ts)
            recent_alerts = sum(
                ts - alert_ts <= timedelta(hours=1) for alert_ts in alert_times
            )
            yield event_id, character_id, ts, cause, recent_alerts, (
                "warn" if recent_alerts <= 3 else "disconnect"
            )


def skill_counter_audit(data):
    for connection_id, events in group_by(
        data.events("attack", "hit"), "connection_id"
    ).items():
        expected, seen_counters = None, set()
        for e in events:
            counter = (e[e.kind] or EMPTY_RECORD).counter
            if counter is None:
                continue
            if e.kind == "hit":
                if counter not in seen_counters:
                    yield e.event_id, connection_id, "no_animation", counter, None
            elif counter > 0 and expected not in (None, counter):
                yield e.event_id, connection_id, "counter_mismatch", counter, expected
            else:
                seen_counters.add(counter)
                if counter > 0:
                    expected = 1 if counter == 50 else counter + 1


def state_transition_audit(data):
    states = data.definitions("state")
    state_by_connection = {}
    for e in data.events("state"):
        if e.config_key is not None:
            state = state_by_connection.get(e.connection_id, "state-initial")
            accepted = e.config_key in (states.get(state, EMPTY_RECORD).allows or ())
            state_by_connection[e.connection_id] = e.config_key if accepted else state
            yield e.event_id, e.connection_id, state, e.config_key, accepted


def address_connection_limit(data):
    seen_connections, active_connections = set(), {}
    for e in data.events("login", "logoff"):
        if e.kind == "logoff":
            active_connections.pop(e.connection_id, None)
        elif e.connection_id not in seen_connections:
            seen_connections.add(e.connection_id)
            concurrent_count = list(active_connections.values()).count(
                (e.server_id, e.detail)
            )
            if e.detail and concurrent_count < 3:
                active_connections[e.connection_id] = e.server_id, e.detail
            yield e.connection_id, e.server_id, e.detail, concurrent_count, concurrent_count < 3


def login_admission_stream(data):
    rows, active_sessions = [], {}
    for e in data.events("login", "logoff"):
        session = active_sessions.get(e.account_id)
        if e.kind == "login":
            rows.append(
                [
                    e.event_id,
                    e.account_id,
                    e.server_id,
                    e.ts,
                    not session,
                    session and session[2],
                    None,
                ]
            )
            active_sessions.setdefault(e.account_id, rows[-1])
        elif session and session[2] == e.server_id:
            active_sessions.pop(e.account_id)[-1] = e.ts
    return rows


def combo_detection(data):
    roots = {skill: root for skill, root, *_ in skill_lineage(data)}
    characters = data.by_id("player_characters")
    classes = data.definitions("class")
    for character_id, events in group_by(
        (e for e in data.events("attack") if e.config_key is not None), "character_id"
    ).items():
        class_def = classes.get(
            characters.get(character_id, EMPTY_RECORD).class_key, EMPTY_RECORD
        )
        attempt = []
        for e in (
            events if class_def.combo_steps and class_def.combo_ms is not None else ()
        ):
            root = roots.get(e.config_key)
            if (
                attempt
                and micros_between(attempt[0].ts, e.ts) > 1000 * class_def.combo_ms
            ):
                attempt = []
            is_repeat = attempt and roots[attempt[-1].config_key] == root
            attempt = (
                [*attempt, e]
                if root
                and root in (class_def.combo_steps[len(attempt)] or ())
                and not is_repeat
                else []
            )
            if len(attempt) == len(class_def.combo_steps):
                yield e.event_id, character_id, attempt[0].event_id, attempt[0].ts, e.ts
                attempt = []


def effect_intervals(data):
    effects, rows = data.definitions("effect"), []
    for character_id, events in group_by(
        data.events("effect", "death"), "character_id"
    ).items():
        active = {}
        for e in events:
            active = {key: row for key, row in active.items() if e.ts < row[5]}
            if e.kind == "death":
                for key in [
                    key
                    for key in active
                    if effects.get(key, EMPTY_RECORD).ends_on_death
                ]:
                    active.pop(key)[5:] = e.ts, "death"
            elif (
                e.config_key is not None
                and e.amount is not None
                and (e.duration_s or 0) > 0
            ):
                if existing := active.get(e.config_key):
                    if e.amount < existing[3]:
                        continue
                    existing[5:] = e.ts, "replacement"
                rows.append(
                    [
                        e.event_id,
                        character_id,
                        e.config_key,
                        e.amount,
                        e.ts,
                        e.ts + timedelta(0, e.duration_s),
                        "expiry",
                    ]
                )
                active[e.config_key] = rows[-1]
    return rows
