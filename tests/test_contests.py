from datetime import UTC, datetime

import pytest

from realmlake.jobs import contests
from realmlake.operators import matches, schedules
from realmlake.operators.schedules import Phase
from realmlake.sources.results import read_result
from tests.support import assert_rows, at, definition, make_event


def finish(match_id, character_id, score, **outcome):
    return make_event(
        "finish",
        group_id=match_id,
        character_id=character_id,
        config_key="keep",
        amount=score,
        finish=outcome,
    )


def test_score_bonus_does_not_affect_placement(frame):
    rewards = [
        {"reward": "score", "amount": 50, "needs": ["winning_party"]},
        {"reward": "money", "amount": 9, "needs": ["odd"]},
    ]
    config_df = frame("game_config", [definition("match", "keep", rewards=rewards)])
    events_df = frame(
        "activity_log",
        [finish(1, 1, 30), finish(1, 2, 99), finish(1, 2, 20, winner=True, party_no=4)],
    )
    columns = ("character_id", "place", "money", "final_score")
    assert_rows(
        matches.settle_matches(events_df, config_df),
        [(1, 1, 0, 30), (2, 2, 0, 70)],
        *columns,
    )
    assert_rows(
        matches.settle_matches(events_df, config_df, highest_first=False),
        [(1, 2, 0, 30), (2, 1, 0, 70)],
        *columns,
    )


def test_settlement_rerun_overwrites_only_affected_match(spark, folder, tmp_path):
    contests.match_settlement(
        spark,
        folder(activity_log=[finish(1, 1, 5), finish(1, 2, 6), finish(2, 1, 7)]),
        str(tmp_path),
    )
    contests.match_settlement(
        spark,
        folder(activity_log=[finish(1, 3, 8), finish(None, 1, 1), finish(1, 1, None)]),
        str(tmp_path),
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/ranking_entries"),
        [(1, 3), (2, 1)],
        "group_id",
        "character_id",
    )
    assert_rows(
        read_result(spark, f"{tmp_path}/quarantine"),
        [("no_match",), ("no_score",)],
        "reason",
    )


def test_kills_after_match_is_decided_are_not_scored(frame):
    def make_kill(seconds, team, victim_is_leader=False):
        return make_event(
            "pvp_kill",
            seconds,
            group_id=1,
            pvp={
                "arena": "war",
                "team": team,
                "victim_team": 3 - team,
                "victim_leads": victim_is_leader,
            },
        )

    kills_df = frame(
        "activity_log",
        [
            make_kill(0, 1),
            make_kill(1, 2, victim_is_leader=True),
            make_kill(2, 2, victim_is_leader=True),
            make_kill(3, 1, victim_is_leader=True),
        ],
    )
    assert_rows(
        matches.resolve_wars_and_duels(kills_df, {"war": 3}),
        [(1, "war", 1, 4, 2, at(2), 1)],
    )


def test_allied_guilds_share_side_and_empty_selection_clears_output(
    spark, folder, tmp_path
):
    registration = {"castle_id": 1, "marks": 10}
    guilds = [
        registration,
        {**registration, "alliance_id": 1},
        {"castle_id": 1, "owns_castle": True},
        {**registration, "alliance_id": 3},
    ]
    master = {
        "guild_id": 1,
        "guild_role": "master",
        "char_level": 400,
        "master_level": 100,
    }
    input_dir = folder(
        guilds=guilds,
        player_characters=[master, {"guild_id": 1}, {"guild_id": 2}, {"guild_id": 4}],
    )
    expected = [
        (1, 1, 1, 177, True),
        (1, 2, 1, 0, False),
        (1, 3, 0, 0, True),
        (1, 4, 0, 0, False),
    ]
    assert_rows(
        contests.siege_contender_selection(spark, input_dir, str(tmp_path)), expected
    )
    contests.siege_contender_selection(
        spark, folder(guilds=[registration]), str(tmp_path)
    )
    assert read_result(spark, f"{tmp_path}/final_guilds").count() == 0


def test_participation_rewards_are_idempotent(spark, folder, tmp_path):
    updates = [
        make_event("siege", seconds, group_id=1, active=active)
        for seconds, active in [(0, True), (40, None), (500, True), (520, True)]
    ]
    input_dir = folder(activity_log=updates)
    for _ in range(2):
        assert_rows(
            contests.siege_participation_rewards(spark, input_dir, str(tmp_path)),
            [(1, 1, 4, 60, True)],
        )
    assert_rows(read_result(spark, f"{tmp_path}/pending_rewards"), [(1, 1)])


def test_phase_spans_week_boundary(frame):
    schedule = [Phase("work", "monday", "12:00"), Phase("rest", "Friday", "12:00")]
    summary_df = schedules.summarize_phase_activity(
        frame("activity_log", [make_event("walk", -1), make_event("pvp_kill", 0)]),
        schedule,
    )
    assert_rows(
        summary_df,
        [
            (at(-3 * 86_400), at(0), "rest", 1, 1, 0),
            (at(0), at(4 * 86_400), "work", 1, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    "others", [[], [Phase("a", "friday", "00:00")], [Phase("b", "monday", "00:00")]]
)
def test_rejects_schedule_with_too_few_or_duplicate_phases(frame, others):
    with pytest.raises(ValueError, match="schedule"):
        schedules.summarize_phase_activity(
            frame("activity_log", []), [Phase("a", "monday", "00:00"), *others]
        )


def test_dst_transition_skips_or_repeats_scheduled_run(frame):
    def utc(*parts):
        return datetime(2026, *parts, tzinfo=UTC)

    events_df = frame(
        "activity_log",
        [{"ts": ts} for ts in (utc(3, 29, 12), utc(10, 25, 0, 30), utc(10, 25, 1, 35))],
    )
    expected_runs = [
        (utc(3, 28, 1, 30), "2026-03-28 02:30", 0),
        (utc(10, 25, 0, 30), "2026-10-25 02:30", 1),
        (utc(10, 25, 1, 30), "2026-10-25 02:30", 0),
    ]
    assert_rows(
        schedules.summarize_scheduled_activity(
            events_df, ["02:30"], "Europe/Berlin", 5
        ),
        expected_runs,
        "run_start",
        "local_start",
        "during_task",
    )
