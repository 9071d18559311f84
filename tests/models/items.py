import math
from collections import Counter

from realmlake.jobs import items_sql
from tests.models.data import EMPTY_RECORD, Record, group_by, drop_nulls
from tests.support import run_sql

STACKING_MODES = ("raw", "multiplier", "final", "maximum")
OPERATIONS = {
    "multiply": lambda a, b: a * b,
    "add": lambda a, b: a + b,
    "max": max,
    "min": min,
    "power": math.pow,
    "reverse_power": lambda a, b: math.pow(b, a),
}


def compute_final_stats(elements, rules, stats) -> dict:
    elements_by_stat = group_by(
        (
            e
            for e in drop_nulls(elements)
            if e.stat_key and e.amount is not None and e.stacking in STACKING_MODES
        ),
        "stat_key",
    )
    complete_rules = (
        r
        for r in drop_nulls(rules)
        if r.stat_key and r.input_key and (r.operand_key or r.operand is not None)
    )
    rules_by_stat = group_by(
        (
            r
            for r in complete_rules
            if r.op in OPERATIONS and r.stacking in STACKING_MODES
        ),
        "stat_key",
    )

    def evaluate_stat(stat, path=()):
        if stat in path:
            raise ValueError("cycle")
        modifiers = [(e.stacking, e.amount) for e in elements_by_stat.get(stat, ())]
        for r in rules_by_stat.get(stat, ()):
            operand = (
                evaluate_stat(r.operand_key, (*path, stat))
                if r.operand_key
                else r.operand
            )
            modifiers.append(
                (
                    r.stacking,
                    OPERATIONS[r.op](
                        evaluate_stat(r.input_key, (*path, stat)), operand
                    ),
                )
            )
        if not all(math.isfinite(amount) for _, amount in modifiers):
            raise ValueError("not finite")
        if not modifiers:
            return 0.0
        raw, multipliers, finals, maxima = (
            [amount for mode, amount in modifiers if mode == stacking]
            for stacking in STACKING_MODES
        )
        total = (
            1
            if len(multipliers) == len(modifiers)
            else sum(raw) + max(maxima, default=0)
        ) * math.prod(multipliers) + sum(finals)
        return float(min(drop_nulls([total, stats.get(stat, EMPTY_RECORD).cap])))

    def try_evaluate_stat(stat):
        try:
            return evaluate_stat(stat)
        except (ValueError, OverflowError):
            return None

    return {
        stat: try_evaluate_stat(stat) for stat in {*elements_by_stat, *rules_by_stat}
    }


def derived_attributes(data):
    classes = data.definitions("class")
    stats = data.definitions("stat")
    for c in data.table("player_characters"):
        for stat, value in compute_final_stats(
            c.elements, classes.get(c.class_key, EMPTY_RECORD).rules, stats
        ).items():
            yield c.character_id, stat, value


def character_stat_sheet(data):
    classes = data.definitions("class")
    stats = data.definitions("stat")
    queries = (
        items_sql.EQUIPMENT_MODIFIERS,
        items_sql.SET_BONUSES,
        items_sql.OPTION_COMBINATION_BONUSES,
    )
    rows = (
        Record(row)
        for sql in queries
        for row in run_sql(data.folder, sql)
        for _ in range(row.get("times", 1))
    )
    item_modifiers = group_by(rows, "character_id")
    for c in data.table("player_characters"):
        rules = classes.get(c.class_key, EMPTY_RECORD).rules
        base_stats = compute_final_stats(c.elements, rules, stats)
        for stat, value in compute_final_stats(
            [*drop_nulls(c.elements), *item_modifiers[c.character_id]], rules, stats
        ).items():
            yield c.character_id, stat, value, base_stats.get(stat, 0.0)


def storage_audit(data):
    item_dimensions = {
        key: (d.width, d.height)
        for key, d in data.definitions("item").items()
        if None not in (d.width, d.height)
    }
    inventory_items = group_by(
        (i for i in data.table("stored_items") if not 0 <= i.slot < 12), "character_id"
    )
    vault_items = group_by(
        (i for i in data.table("stored_items") if i.character_id is None), "account_id"
    )

    def audit_slots(items, grids):
        occupancy, misplaced_count = Counter(), 0
        for item in items:
            width, height = item_dimensions.get(item.item_key, (1, 1))
            slots = [
                item.slot + 8 * row + offset
                for row in range(height)
                for offset in range(width)
            ]
            if any(
                set(slots) <= set(grid) and (item.slot - grid[0]) % 8 + width <= 8
                for grid in grids
            ):
                occupancy.update(slots)
            else:
                misplaced_count += 1
        return (
            len(items),
            misplaced_count,
            sum(n > 1 for n in occupancy.values()),
            sum(map(len, grids)) - len(occupancy),
        )

    for c in data.table("player_characters"):
        bags = [range(76 + 32 * bag, 108 + 32 * bag) for bag in range(c.bag_count)]
        yield "inventory", c.character_id, *audit_slots(
            inventory_items[c.character_id], [range(12, 76), *bags]
        )
    for a in data.table("player_accounts"):
        yield "vault", a.account_id, *audit_slots(
            vault_items[a.account_id],
            [range(120), range(120, 240)][: 1 + a.vault_extended],
        )
