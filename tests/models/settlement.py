from collections import defaultdict
from types import SimpleNamespace

from tests.models import progress
from tests.models.data import EMPTY_RECORD, Record, group_by


def experience_curve_migration(data):
    normal_curve = {
        n: 12 * (n + 8) * (n - 1) ** 2 + 500 * (n - 190) * max(n - 200, 0) ** 2
        for n in range(1, 381)
    }
    master_curve = {
        n: 600 * n**3 + 200_000 * n**2 + 60_000_001 * n // 2 for n in range(151)
    }
    for c in data.table("player_characters"):
        tracks = [("normal", normal_curve, c.char_level, c.experience)] * (
            c.char_level is not None
        )
        if (c.master_level or 0) > 0 or c.master_experience > 0:
            tracks.append(
                ("master", master_curve, c.master_level or 0, c.master_experience)
            )
        for track, thresholds, old_level, experience in tracks:
            new_level = max(
                (n for n in thresholds if thresholds[n] <= experience),
                default=min(thresholds),
            )
            remaining_and_surplus = (
                (thresholds[new_level + 1] - experience, 0)
                if new_level + 1 in thresholds
                else (None, experience - thresholds[new_level])
            )
            yield c.character_id, track, old_level, new_level, *remaining_and_surplus


def _truncate_to_int(value):
    return int(round(value, 6))


def _default_to_one(rate):
    return 1 if rate is None else rate


def _compute_gains(data, rates):
    """Yield (character_id, kill event, amount) for each experience gain, in kill order."""
    maps = data.definitions("map")
    kills = [e for e in data.events("kill") if e.amount is not None]
    map_rates = {
        e.event_id: _default_to_one(maps.get(e.map_key, EMPTY_RECORD).exp_rate)
        for e in kills
    }
    scaled_kills = [
        Record(
            e,
            amount=_truncate_to_int(
                e.amount * rates.get(e.character_id, 0) * map_rates[e.event_id]
            ),
        )
        for e in kills
    ]
    scaled_data = SimpleNamespace(
        events=lambda _: scaled_kills,
        table=data.table,
        definitions=data.definitions,
        by_id=data.by_id,
    )
    adjusted_amounts = {
        event_id: value
        for event_id, value, *_ in progress.experience_rule_hooks(scaled_data)
    }
    shares = group_by(
        (e for e in data.events("share") if e.party and (e.char_level or 0) >= 1),
        "group_id",
    )
    for kill in kills:
        if kill.group_id is None:
            yield kill.character_id, kill, adjusted_amounts[kill.event_id]
            continue
        members = [
            events[0]
            for events in group_by(
                shares.pop(kill.group_id, ()), "character_id"
            ).values()
        ]
        total_levels = [
            m.char_level + max(m.party.master_level or 0, 0) for m in members
        ]
        pool = _truncate_to_int(
            kill.amount
            * len(members)
            * 1.05 ** (len(members) - 1)
            * map_rates[kill.event_id]
        )
        for m, total_level in zip(members, total_levels):
            level = total_level if m.char_level == 400 else m.char_level
            rate = rates.get(m.character_id, 0)
            yield m.character_id, kill, _truncate_to_int(
                pool
                / sum(total_levels)
                * level
                * rate
                * _default_to_one(m.party.exp_rate)
            )


def experience_settlement(data):
    characters, classes, monsters = data.by_id("player_characters"), *map(
        data.definitions, ("class", "monster")
    )
    master_ids = {
        character_id
        for character_id, c in characters.items()
        if c.char_level == 400 and classes.get(c.class_key, EMPTY_RECORD).master
    }
    rates = {
        character_id: 2
        for character_id, c in characters.items()
        if 1 <= (c.char_level or 0) < 400
    } | dict.fromkeys(master_ids, 0.5)
    gains_by_character = defaultdict(list)
    for character_id, kill, amount in _compute_gains(data, rates):
        is_eligible = (
            character_id not in master_ids
            or (monsters.get(kill.config_key, EMPTY_RECORD).monster_level or 0) >= 95
        )
        if character_id in rates and amount > 0 and is_eligible:
            gains_by_character[character_id].append((kill.group_id is None, amount))
    for character_id, gains in gains_by_character.items():
        c = characters[character_id]
        old_level, experience = (
            (c.master_level or 0, c.master_experience)
            if character_id in master_ids
            else (c.char_level, c.experience)
        )
        level = old_level
        for _, amount in gains:
            if character_id not in master_ids:
                experience += amount
                while level < 400 and experience > progress.start(level + 1):
                    level += 1
                experience = progress.start(400) if level == 400 else experience
            elif level < 200:
                threshold = (
                    505 * (level + 1) ** 3
                    + 228_045 * (level + 1) ** 2
                    + 35_278_500 * (level + 1)
                )
                level = level + (experience + amount > threshold)
                experience = min(experience + amount, threshold)
        gain_totals = (
            sum(amount for is_solo, amount in gains if is_solo == solo_flag)
            for solo_flag in (True, False)
        )
        yield character_id, (
            "master" if character_id in master_ids else "normal"
        ), *gain_totals, old_level, level, experience
