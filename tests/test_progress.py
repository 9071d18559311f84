import pytest

from realmlake.functions.curves import Curve
from realmlake.jobs import progress
from realmlake.operators import progression, quests
from realmlake.operators.hooks import Hook
from realmlake.sources.results import read_result
from tests.models import progress as models
from tests.models.data import INT32_MAX, load
from tests.support import assert_rows, collect_column, definition, make_event


def experience_for_level(level: int) -> int:
    return (
        10 * (level + 8) * (level - 1) ** 2
        + 1000 * (level - 247) * max(level - 256, 0) ** 2
    )


def experience_for_master_level(level: int) -> int:
    return 505 * level**3 + 228_045 * level**2 + 35_278_500 * level


def test_level_up_requires_exceeding_threshold_and_stops_at_max_level(frame):
    characters_df = frame(
        "player_characters",
        [
            {"char_level": 1},
            {"char_level": 398, "experience": experience_for_level(400)},
        ],
    )
    gains = [
        make_event("kill", amount=amount)
        for amount in (
            experience_for_level(2),
            1,
            experience_for_level(4) - experience_for_level(2),
        )
    ]
    gains += [make_event("kill", amount=2**63 - 1, character_id=2)] * 2
    level_ups_df = progression.find_level_ups(
        frame("activity_log", gains), characters_df
    )
    assert_rows(
        level_ups_df,
        [(2, 2), (3, 3), (4, 3), (399, 4), (400, 4)],
        "new_level",
        "event_id",
    )


def test_master_level_up_discards_excess_experience(frame):
    config_df = frame(
        "game_config",
        [
            definition("class", "class", master=True),
            definition("monster", "m", monster_level=95),
        ],
    )
    characters_df = frame(
        "player_characters",
        [{"char_level": 400}, {"char_level": 400, "master_level": 200}],
    )
    gains = [
        make_event(
            "kill",
            config_key="m",
            amount=experience_for_master_level(3),
            character_id=character_id,
        )
        for character_id in (1, 2)
    ]
    level_1_exp = experience_for_master_level(1)
    level_3_exp = experience_for_master_level(3)
    progress_df = progression.compute_master_progress(
        frame("activity_log", gains), characters_df, config_df
    )
    assert_rows(
        progress_df,
        [
            (1, 1, 1, level_1_exp, level_3_exp - level_1_exp),
            (2, 1, 200, 0, level_3_exp),
        ],
    )


def test_reset_points_accumulate_across_tiers(frame):
    points_by_resets = {
        0: 800,
        9: 8000,
        10: 8600,
        20: 14400,
        -4: 800,
        INT32_MAX: INT32_MAX,
    }
    progress_df = progression.compute_reset_progress(
        frame("player_characters", [{"resets": resets} for resets in points_by_resets])
    )
    assert collect_column(progress_df, "total_points", "character_id") == list(
        points_by_resets.values()
    )


def test_death_penalty_never_reduces_level(frame):
    def make_death_event(level, exp_above_threshold):
        return make_event(
            "death",
            char_level=level,
            death={
                "by_monster": True,
                "experience": experience_for_level(level) + exp_above_threshold,
            },
        )

    penalties_df = progression.compute_death_penalties(
        frame(
            "activity_log",
            [
                make_death_event(10, 3),
                make_death_event(10, 500),
                make_death_event(9, 500),
                make_death_event(400, 9),
            ],
        )
    )
    assert collect_column(penalties_df, "experience_lost") == [
        3,
        (experience_for_level(11) - experience_for_level(10)) // 100,
        0,
        0,
    ]


def test_kills_count_only_while_quest_is_active(frame):
    steps = ["kill", True, "kill", True, "kill", False, "kill", True]
    rows = [
        (
            make_event("kill", config_key="wolf")
            if step == "kill"
            else make_event("quest", config_key="q", active=step)
        )
        for step in steps
    ]
    config_df = frame(
        "game_config", [definition("quest", "q", kills=[("wolf", 2), ("bear", 1)])]
    )
    progress_df = quests.compute_kill_progress(frame("activity_log", rows), config_df)
    assert_rows(
        progress_df,
        [(2, 1, 2), (2, 2, 0), (8, 1, 0), (8, 2, 0)],
        "start_event_id",
        "need_no",
        "kills",
    )


def test_skill_lineage_resolves_long_chains_and_reports_cycles(spark, folder, tmp_path):
    parent_by_skill = {f"s{i}": f"s{i + 1}" for i in range(150)} | {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "into": "a",
    }
    tables = folder(
        game_config=[
            definition("skill", key, replaces=parent)
            for key, parent in parent_by_skill.items()
        ]
    )
    assert_rows(
        progress.skill_lineage(spark, tables, str(tmp_path)),
        models.skill_lineage(load(tables)),
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/errors"),
        [(key,) for key in ("self", "a", "b", "c", "into")],
        "skill_key",
    )


def test_invalid_formulas_are_reported_and_not_evaluated(spark, folder, tmp_path):
    # The last formula is a synthetic SQL injection attempt.
    formulas = {
        "fine": "level ^ 2",
        "infinite": "9 ^ 999",
        "hostile": "raise_error('ran')",
    }
    tables = folder(
        game_config=[
            definition("skill", key, formula=formula, max_level=5)
            for key, formula in formulas.items()
        ],
        player_characters=[
            {"skills": [(key, 3) for key in formulas]},
            {"skills": [("fine", 2), ("fine", 6)]},
        ],
    )
    expected = [
        (1, "fine", 3, True, 9),
        (1, "infinite", 3, True, None),
        (1, "hostile", 3, False, None),
        (2, "fine", 6, True, 0),
    ]
    assert_rows(progress.skill_formula_values(spark, tables, str(tmp_path)), expected)
    assert_rows(
        read_result(spark, f"{tmp_path}/unreadable_formulas"),
        [("hostile", formulas["hostile"])],
    )


def test_custom_hooks_run_after_configured_hooks(spark, folder):
    tables = folder(
        game_config=[
            definition("hook", "last", op="add", operand=-5),
            definition("hook", "first", 1, op="percent", operand=150),
        ],
        activity_log=[make_event("kill", amount=11), make_event("kill", amount=1000)],
    )
    custom_hooks = [
        Hook("too_much", "value > 500"),
        Hook("double", "true", "2 * value"),
    ]
    assert_rows(
        progress.experience_rule_hooks(spark, tables, custom_hooks),
        [(1, 22, None, 3), (2, 0, "too_much", 3)],
    )


def test_jobs_accept_custom_curves_and_tiers(spark, folder):
    death_event = make_event(
        "death",
        char_level=2,
        death={"by_monster": True, "experience": 299, "money": 100},
    )
    tables = folder(
        player_characters=[{"char_level": 1}],
        activity_log=[make_event("kill", amount=999), death_event],
    )
    curve = Curve("100 * level", 3)
    assert collect_column(
        progress.level_progress(spark, tables, curve), "new_level", "new_level"
    ) == [2, 3]
    assert_rows(
        progress.capped_level_progress(spark, tables, curve), [(1, 1, 2, 200, 799)]
    )
    loss_tiers = {"experience_loss": {"1": [500]}, "money_loss": {"10": 9, "2": 7}}
    assert_rows(
        progress.death_penalties(spark, tables, curve, **loss_tiers), [(2, 1, 50, 7, 0)]
    )
    assert_rows(
        progress.reset_progress(spark, tables, {1: 5}, {1: 6}),
        [(5, 6)],
        "points",
        "item_cost",
    )


def test_curve_migration_recomputes_levels_and_rejects_invalid_curves(
    spark, folder, tmp_path
):
    characters = [
        {"char_level": 7, "experience": experience} for experience in (0, 200, 299, 350)
    ]
    tables = folder(
        player_characters=[*characters, {"master_experience": 11}, {"master_level": 0}]
    )
    curves = Curve("100 * level", 3), Curve("if(level == 1, 50, 5.5 * level)", 3)
    normal_track_rows = [(1, 1, 200, 0), (2, 2, 100, 0), (3, 2, 1, 0), (4, 3, None, 50)]
    expected = [
        (character_id, "normal", 7, *values)
        for character_id, *values in normal_track_rows
    ] + [(5, "master", 0, 2, 5, 0)]
    assert_rows(
        progress.experience_curve_migration(spark, tables, str(tmp_path), *curves),
        expected,
    )
    assert read_result(spark, f"{tmp_path}/thresholds").count() == 7
    for formula in ("raise_error('ran')", "1 / (level - 2)"):
        with pytest.raises(ValueError, match="unreadable|no value at level 2"):
            progress.experience_curve_migration(spark, tables, curve=Curve(formula, 3))


def test_experience_settlement_applies_per_track_rates(spark, folder, tmp_path):
    def make_kill_event(character_id, amount, monster="giant", **fields):
        return make_event(
            "kill",
            character_id=character_id,
            amount=amount,
            config_key=monster,
            **fields,
        )

    shares = [
        make_event(
            "share", group_id=1, character_id=character_id, char_level=level, party={}
        )
        for character_id, level in ((1, 1), (3, 4))
    ]
    tables = folder(
        game_config=[
            definition("class", "class", master=True),
            definition("monster", "giant", monster_level=95),
            definition("map", "rich", exp_rate=1.5),
            definition("hook", "bonus", map_key="rich", op="add", operand=1),
        ],
        player_characters=[{"char_level": 1}, {"char_level": 3}, {"char_level": 4}, {}],
        activity_log=[
            make_kill_event(1, 33, "rat", map_key="rich"),
            make_kill_event(2, 999),
            make_kill_event(3, 999, "rat"),
            make_kill_event(3, 30),
            make_kill_event(4, 5),
        ]
        + [
            make_kill_event(9, 200, group_id=1),
            *shares,
            make_kill_event(3, 8),
            make_kill_event(1, -5),
        ],
    )
    curves = {"curve": Curve("100 * level", 4), "master_curve": Curve("100 * level", 9)}
    expected = [(1, "normal", 100, 168, 1, 2, 268), (2, "normal", 1998, 0, 3, 4, 400)]
    expected.append((3, "master", 19, 168, 0, 1, 104))
    for _ in range(2):
        assert_rows(
            progress.experience_settlement(spark, tables, str(tmp_path), **curves),
            expected,
        )
    expected_characters = [
        (2, 268, None, 0),
        (4, 400, None, 0),
        (4, 0, 1, 104),
        (None, 0, None, 0),
    ]
    columns = ("char_level", "experience", "master_level", "master_experience")
    assert_rows(
        read_result(spark, f"{tmp_path}/characters"), expected_characters, *columns
    )


def test_query_plan_scales_to_1000_hooks(spark, folder):
    config = [
        definition("hook", f"h{number}", number, op="add", operand=1)
        for number in range(1000)
    ]
    result_df = progress.experience_rule_hooks(
        spark, folder(game_config=config, activity_log=[make_event("kill", amount=5)])
    )
    assert_rows(result_df, [(1, 1005, None, 1000)])
