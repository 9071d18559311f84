"""Detectors for clients that act faster than the game allows, or forge their skill counters."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from realmlake.functions.times import HOUR, MILLISECOND, SECOND, micros_between
from realmlake.plans.folds import TransitionSummary, StateMachine, fold
from realmlake.plans.ordered import last_non_null, lag
from realmlake.sources.activity import select_timestamped_events, build_timeline

# Skill counters cycle from 1 to this value.
MAX_COUNTER = 50
# Baseline time per tile, at which the walk limits apply unscaled.
NORMAL_STEP_MS = 300

_ATTACK_FILTER = "kind = 'attack' AND NOT server_run AND attack.speed IS NOT NULL"
_MOVE_FILTER = """kind IN ('walk', 'teleport') AND NOT server_run
    AND (kind = 'teleport' OR x IS NOT NULL AND y IS NOT NULL AND walk.step_ms > 0)"""
_MOVE_COLUMNS = (
    "if(kind = 'walk' AND walk.safe, 'safe_walk', kind) AS action",
    "connection_id",
    "x",
    "y",
    "walk.step_ms",
)
_MOVE_INPUTS = (
    "unix_micros(ts)",
    "action",
    "connection_id",
    "coalesce(x, 0)",
    "coalesce(y, 0)",
    "coalesce(step_ms, 0)",
)


@dataclass(frozen=True)
class SpeedLimits:
    """Thresholds and state transition functions for the speed detectors. Timestamps are in microseconds."""

    # Attacks are rate-limited by a token bucket that gains one token every max(min, base - per_speed * speed) ms.
    burst_attacks: int = 5
    attack_base_ms: float = 450
    attack_ms_per_speed: float = 1.2
    attack_min_ms: float = 60
    # Walks consume time credit. Each tile may be faster than its step time by up to the tolerance.
    walk_credit_ms: int = 2000
    step_tolerance_ms: int = 50
    step_min_ms: int = 50
    # Alerts are throttled to one per ``quiet_seconds``. More than ``warnings`` alerts in the window trigger a
    # disconnect, or a ban if ``ban`` is set.
    quiet_seconds: float = 5
    window_hours: float = 1
    warnings: int = 3
    ban: bool = False

    def check_attack(self, bucket, ts, speed):
        if bucket is None:
            return (self.burst_attacks - 1.0, ts), (False, None)
        gap_ms = (ts - bucket[1]) / MILLISECOND
        refill_ms = max(
            self.attack_min_ms, self.attack_base_ms - self.attack_ms_per_speed * speed
        )
        tokens = min(float(self.burst_attacks), bucket[0] + gap_ms / refill_ms)
        too_fast = tokens < 1 - 1e-9
        return (tokens if too_fast else tokens - 1, ts), (too_fast, gap_ms)

    def check_move(self, move_state, ts, action, connection_id, x, y, step_ms):
        """Check a move's speed. Credit is in microseconds times ``NORMAL_STEP_MS``, so all amounts are integers."""
        if action == "safe_walk":
            return None, (False, 0)
        if action == "teleport":
            return move_state and (move_state[0], move_state[1], None, 0, 0), (False, 0)
        cap = self.walk_credit_ms * step_ms * MILLISECOND
        credit, last_ts, last_connection_id, last_x, last_y = move_state or (
            cap,
            ts,
            None,
            0,
            0,
        )
        tiles = (
            max(abs(x - last_x), abs(y - last_y))
            if connection_id == last_connection_id
            else 0
        )
        cost = max(
            min(self.step_min_ms, step_ms) * NORMAL_STEP_MS,
            step_ms * (NORMAL_STEP_MS - self.step_tolerance_ms),
        )
        credit = (
            min(cap, credit + (ts - last_ts) * NORMAL_STEP_MS)
            - tiles * cost * MILLISECOND
        )
        return (max(credit, 0), ts, connection_id, x, y), (credit < 0, tiles)

    def enforce(self, state, speed, ts, action, *move_args):
        """Run the attack or movement detector and track alerts. Throttling bounds the number of alerts in the window."""
        bucket, move_state, alerts = state or (None, None, [])
        if action == "attack":
            bucket, (too_fast, _) = self.check_attack(bucket, ts, speed)
        else:
            move_state, (too_fast, _) = self.check_move(
                move_state, ts, action, *move_args
            )
        if not too_fast or (alerts and ts - alerts[-1] < self.quiet_seconds * SECOND):
            return (bucket, move_state, alerts), (too_fast, None)
        alerts = [
            *(
                alert_ts
                for alert_ts in alerts
                if ts - alert_ts <= self.window_hours * HOUR
            ),
            ts,
        ]
        return (bucket, move_state, alerts), (True, len(alerts))


def detect_attack_rate_violations(
    activity: DataFrame, limits: SpeedLimits = SpeedLimits()
) -> DataFrame:
    """Return attacks made while the character's token bucket was empty, with the time since the previous attack."""
    evaluated = fold(
        build_timeline(attack_events(activity), ["character_id"]),
        build_attack_rule(limits),
    )
    return evaluated.rows.where("violation").select(
        "event_id", "character_id", "ts", "gap_ms"
    )


def attack_events(activity: DataFrame) -> DataFrame:
    """Select attack events from real clients, excluding server-controlled characters."""
    return select_timestamped_events(
        activity, _ATTACK_FILTER, "character_id", "attack.speed"
    )


def build_attack_rule(limits: SpeedLimits) -> StateMachine:
    """Build the per-character state machine that checks the rate of ``attack_events``."""
    return StateMachine(
        limits.check_attack,
        ["unix_micros(ts)", "speed"],
        "violation boolean, gap_ms double",
    )


def movement_violations(
    activity: DataFrame, limits: SpeedLimits = SpeedLimits()
) -> DataFrame:
    """Return walks that start further from the previous walk than the elapsed time allows.

    A safe zone resets all state, while a teleport or a new connection resets only the position.
    """
    moves = build_timeline(
        select_timestamped_events(
            activity, _MOVE_FILTER, "character_id", *_MOVE_COLUMNS
        ),
        ["character_id"],
    ).scan(
        last_move=lag("struct(action, connection_id, x, y)"),
        last_walk=last_non_null(
            "if(action = 'teleport', NULL, struct(action, ts))", here=False
        ),
    )
    is_consecutive_walk = (
        "last_move.action = 'walk' AND last_move.connection_id = connection_id"
    )
    walks = moves.where("action = 'walk'").derive(
        tiles=f"if({is_consecutive_walk}, greatest(abs(bigint(x) - last_move.x), abs(bigint(y) - last_move.y)), 0)",
        waited=f"if(last_walk.action = 'walk', {micros_between('last_walk.ts', 'ts')}, NULL)",
    )
    # As in ``check_move``, credit is in microseconds times NORMAL_STEP_MS. The first walk starts with full credit.
    cap = f"({int(limits.walk_credit_ms) * MILLISECOND}L * step_ms)"
    cost_per_tile = f"""({MILLISECOND} * greatest(least({int(limits.step_min_ms)}, step_ms) * {NORMAL_STEP_MS}L,
        step_ms * {NORMAL_STEP_MS - int(limits.step_tolerance_ms)}L))"""
    gain = f"least({cap}, try_multiply(waited, {NORMAL_STEP_MS}))"
    inputs = [cap, gain, f"least({cap} + 1, try_multiply(tiles, {cost_per_tile}))"]
    rule = StateMachine(
        _spend_credit,
        inputs,
        "violation boolean",
        TransitionSummary(_summarize_spending, _apply_spending_summary),
    )
    violations = fold(
        walks.keep("event_id", "ts", "tiles", "waited", "step_ms"), rule
    ).rows.where("violation")
    return violations.selectExpr(
        "event_id", "character_id", "ts", "try_cast(tiles AS int) AS tiles"
    )


def _spend_credit(credit, cap, gain, cost):
    remaining = min(cap, (credit or 0) + gain) - cost
    return max(remaining, 0), (remaining < 0,)


def _summarize_spending(summary, cap, gain, cost):
    """Summarize consecutive walks as a net credit change, bounded by the results for zero and unlimited initial credit."""
    net_change, low, high = summary or (0, 0, cap)
    return (
        net_change + gain - cost,
        _spend_credit(low, cap, gain, cost)[0],
        _spend_credit(high, cap, gain, cost)[0],
    ), ()


def _apply_spending_summary(summary, credit):
    net_change, low, high = summary
    return min(max((credit or 0) + net_change, low), high)


def select_speed_events(activity: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the attack, walk and teleport events used as input for ``build_enforcement_rule``."""
    return select_timestamped_events(
        activity,
        f"({_ATTACK_FILTER}) OR ({_MOVE_FILTER})",
        "character_id",
        "attack.speed",
        *_MOVE_COLUMNS,
        *extra_columns,
    )


def build_enforcement_rule(limits: SpeedLimits) -> StateMachine:
    """Build the per-character state machine that flags each ``violation`` and sets ``alerts_in_hour`` on alerts."""
    return StateMachine(
        limits.enforce,
        ["coalesce(speed, 0)", *_MOVE_INPUTS],
        "violation boolean, alerts_in_hour int",
    )


def speed_violations(enforced: DataFrame) -> DataFrame:
    """Return the violations flagged by ``build_enforcement_rule``, whether or not they raised an alert."""
    return enforced.where("violation").selectExpr(
        "event_id", "character_id", "ts", "action AS cause"
    )


def speed_alerts(enforced: DataFrame, limits: SpeedLimits = SpeedLimits()) -> DataFrame:
    """Return the violations that raised an alert under ``build_enforcement_rule``, with the enforcement action taken."""
    max_penalty = "ban" if limits.ban else "disconnect"
    measure_sql = f"if(alerts_in_hour <= {int(limits.warnings)}, 'warn', '{max_penalty}') AS measure"
    alerts = enforced.where("alerts_in_hour IS NOT NULL")
    return alerts.selectExpr(
        "event_id",
        "character_id",
        "ts",
        "action AS cause",
        "alerts_in_hour",
        measure_sql,
    )


def _check_counter(expected, is_attack, counter):
    if not is_attack or counter <= 0:
        return expected, (None,)
    if expected is None or counter == expected:
        return 1 if counter == MAX_COUNTER else counter + 1, (None,)
    return expected, (expected,)


# Per-connection rule that sets ``expected`` on each attack with an out-of-sequence counter. Counters below 1 are ignored.
COUNTER_RULE = StateMachine(_check_counter, ["is_attack", "counter"], "expected bigint")


def find_counter_rejections(activity: DataFrame) -> DataFrame:
    """Return attacks with an out-of-sequence counter, and hits whose counter matches no earlier accepted attack."""
    events = select_timestamped_events(
        activity,
        "kind = 'attack' AND attack.counter IS NOT NULL OR kind = 'hit' AND hit.counter IS NOT NULL",
        "connection_id",
        "kind = 'attack' AS is_attack",
        "if(kind = 'attack', attack.counter, hit.counter) AS counter",
    )
    evaluated = fold(build_timeline(events, ["connection_id"]), COUNTER_RULE).refine(
        keys=["counter"]
    )
    evaluated = evaluated.scan(
        animated=last_non_null("if(is_attack AND expected IS NULL, true, NULL)")
    )
    return evaluated.rows.where("expected IS NOT NULL OR animated IS NULL").selectExpr(
        "event_id",
        "connection_id",
        "if(is_attack, 'counter_mismatch', 'no_animation') AS reason",
        "counter",
        "try_cast(expected AS int) AS expected",
    )
