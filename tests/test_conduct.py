import random

import pytest

from realmlake import settings
from realmlake.jobs import conduct
from realmlake.operators import anticheat, combat, connections
from tests.models.data import load
from tests.support import (
    assert_rows,
    at,
    collect_column,
    configured,
    definition,
    make_event,
)
from tests.test_jobs_against_models import JOBS, MODELS


def walk(seconds, x, safe=False, **values):
    return make_event(
        "walk", seconds, x=x, y=0, walk={"step_ms": 300, "safe": safe}, **values
    )


def test_sixth_simultaneous_attack_exceeds_rate_limit(frame):
    attacks = [make_event("attack", attack={"speed": 20})] * 6 + [
        make_event("attack", 0.426, attack={"speed": 20})
    ]
    attacks += [
        make_event("attack", attack={"speed": 20}, character_id=2, server_run=True)
    ] * 9
    assert_rows(
        anticheat.detect_attack_rate_violations(frame("activity_log", attacks)),
        [(6, 1, at(0), 0)],
    )


def test_movement_check_tolerates_eight_tiles_and_resets_on_teleport_or_safe_zone(
    frame,
):
    moves = [
        walk(0, 0),
        walk(0, 8),
        walk(0, 9),
        make_event("teleport"),
        walk(0, 200),
        walk(0.25, 201),
    ]
    moves += [walk(0.25, 0, safe=True), walk(0.25, 100), walk(0.25, 0, connection_id=2)]
    assert_rows(
        anticheat.movement_violations(frame("activity_log", moves)),
        [(3, 1)],
        "event_id",
        "tiles",
    )


def test_counters_wrap_around_and_hits_require_accepted_attack(frame):
    steps = [
        ("hit", 50),
        ("attack", 50),
        ("attack", 2),
        ("hit", 2),
        ("attack", 0),
        ("hit", 0),
        ("attack", 1),
        ("hit", 50),
    ]
    rejected_df = anticheat.find_counter_rejections(
        frame(
            "activity_log",
            [make_event(kind, **{kind: {"counter": n}}) for kind, n in steps],
        )
    )
    assert_rows(
        rejected_df,
        [
            (1, 1, "no_animation", 50, None),
            (3, 1, "counter_mismatch", 2, 1),
            (4, 1, "no_animation", 2, None),
        ],
    )


def test_logoff_of_rejected_connection_does_not_release_slot(frame):
    # The IP address is synthetic test data.
    steps = [("login", n) for n in (1, 2, 3, 4)] + [
        ("logoff", 4),
        ("login", 5),
        ("logoff", 1),
        ("login", 1),
        ("login", 6),
    ]
    rows = [make_event(kind, connection_id=n, detail="192.0.2.1") for kind, n in steps]
    rows += [make_event("login", connection_id=n, detail="") for n in range(7, 11)]
    admissions_df = connections.apply_ip_connection_limit(frame("activity_log", rows))
    assert collect_column(admissions_df, "open_before", "connection_id") == [
        0,
        1,
        2,
        3,
        3,
        2,
        0,
        0,
        0,
        0,
    ]


def test_wrong_skill_resets_combo_without_starting_new_one(spark, folder):
    config = [
        definition("skill", key, replaces="a" if key == "a+" else None)
        for key in ("a", "a+", "b")
    ]
    config.append(
        definition("class", "class", combo_ms=3000, combo_steps=[["a"], ["a", "b"]])
    )
    casts = [
        (0, "a"),
        (1, "a+"),
        (2, "b"),
        (3, "a"),
        (6.001, "a+"),
        (9.001, "b"),
        (9.5, "b"),
    ]
    input_dir = folder(
        game_config=config,
        player_characters=[{}],
        activity_log=[make_event("attack", t, config_key=k) for t, k in casts],
    )
    assert_rows(
        conduct.combo_detection(spark, input_dir), [(6, 1, 5, at(6.001), at(9.001))]
    )


def test_effects_end_by_replacement_death_or_expiry(frame):
    def make_effect(seconds, strength, key="mortal"):
        return make_event(
            "effect", seconds, config_key=key, amount=strength, duration_s=10
        )

    rows = [
        make_effect(0, 5),
        make_effect(1, 4),
        make_effect(2, 5),
        make_effect(2, 1, "lasting"),
        make_event("death", 3),
        make_effect(3, 2),
        make_effect(13, 1),
    ]
    config_df = frame(
        "game_config", [definition("effect", "mortal", ends_on_death=True)]
    )
    expected = [
        (1, at(2), "replacement"),
        (3, at(3), "death"),
        (4, at(12), "expiry"),
        (6, at(13), "expiry"),
        (7, at(23), "expiry"),
    ]
    assert_rows(
        combat.effect_intervals(frame("activity_log", rows), config_df),
        expected,
        "event_id",
        "ended_at",
        "ended_by",
    )


@pytest.mark.parametrize(
    "name",
    [
        "speed_hack_enforcement_stream",
        "effect_intervals",
        "address_connection_limit",
        "login_admission_stream",
    ],
)
def test_bucketed_hot_key_matches_reference_model(spark, folder, name):
    rng = random.Random(10)

    def make_random_event(tick):
        kind = rng.choice(
            ["attack"] * 5
            + ["walk", "walk", "effect", "effect", "login", "logoff", "death"]
        )
        details = {
            "config_key": rng.choice("ab"),
            "amount": rng.randrange(3),
            "duration_s": 2,
            "detail": "home",
        }
        session = {
            "connection_id": tick // 25 + rng.randrange(3),
            "server_id": rng.randrange(2),
        }
        return {
            **walk(tick // 2 / 10, rng.randrange(4)),
            "kind": kind,
            "attack": {"speed": 99},
            **details,
            **session,
        }

    input_dir = folder(
        game_config=[definition("effect", "a", ends_on_death=True)],
        activity_log=list(map(make_random_event, range(1000))),
    )
    with configured(
        spark, {settings.BUCKET_ROWS.key: 8, "spark.sql.shuffle.partitions": 2}
    ):
        assert_rows(JOBS[name](spark, input_dir), MODELS[name](load(input_dir)))
