import math
import re

from tests.models.data import EMPTY_RECORD, group_by, drop_nulls


def _group_solo_gains(data):
    return group_by(
        (e for e in data.events("kill") if e.group_id is None and (e.amount or 0) > 0),
        "character_id",
    )


def start(level):
    return (
        10 * (level + 8) * (level - 1) ** 2
        + (level >= 256) * 1000 * (level - 247) * (level - 256) ** 2
    )


def capped_level_progress(data):
    gains = _group_solo_gains(data)
    for c in data.table("player_characters"):
        level = c.char_level or 0
        experience = c.experience
        discarded = 0
        if level >= 1 and gains[c.character_id]:
            for e in gains[c.character_id]:
                credited = (
                    0 if level >= 400 else min(e.amount, start(level + 1) - experience)
                )
                level += level < 400 and credited < e.amount
                experience = experience + credited
                discarded = discarded + e.amount - credited
            yield c.character_id, len(
                gains[c.character_id]
            ), level, experience, discarded


def level_progress(data):
    gains = _group_solo_gains(data)
    for c in data.table("player_characters"):
        level = c.char_level or 0
        experience = c.experience
        for e in gains[c.character_id] if level >= 1 else ():
            experience += e.amount
            while level < 400 and experience > start(level + 1):
                level += 1
                yield c.character_id, level, e.event_id, e.ts


def master_level_progress(data):
    gains = _group_solo_gains(data)
    classes = data.definitions("class")
    monsters = data.definitions("monster")
    for c in data.table("player_characters"):
        eligible_gains = [
            e.amount
            for e in gains[c.character_id]
            if (monsters.get(e.config_key, EMPTY_RECORD).monster_level or 0) >= 95
        ]
        if (
            eligible_gains
            and c.char_level == 400
            and classes.get(c.class_key, EMPTY_RECORD).master
        ):
            level = c.master_level or 0
            experience = c.master_experience
            discarded = 0
            for gain in eligible_gains:
                threshold = (
                    505 * (level + 1) ** 3
                    + 228045 * (level + 1) ** 2
                    + 35278500 * (level + 1)
                )
                if level >= 200:
                    discarded += gain
                elif experience + gain > threshold:
                    level, experience, discarded = (
                        level + 1,
                        threshold,
                        discarded + experience + gain - threshold,
                    )
                else:
                    experience += gain
            yield c.character_id, len(eligible_gains), level, experience, discarded


def experience_rule_hooks(data):
    hooks = [row for row in data.table("game_config") if row.hook_def]
    hooks.sort(
        key=lambda row: (
            math.inf if row.config_no is None else row.config_no,
            row.config_key,
        )
    )
    for e in (e for e in data.events("kill") if e.amount is not None):
        value, veto_key, applied_count = e.amount, None, 0
        level = math.nan if e.char_level is None else e.char_level
        for key, hook in ((row.config_key, row.hook_def) for row in hooks):
            in_range = (hook.min_level is None or level >= hook.min_level) and (
                hook.max_level is None or level <= hook.max_level
            )
            if veto_key or not in_range or hook.map_key not in (None, e.map_key):
                continue
            if hook.op == "veto":
                value = 0
                veto_key = key
                applied_count = applied_count + 1
            elif (
                hook.op in ("add", "percent", "cap")
                and (operand := hook.operand) is not None
            ):
                value = {
                    "add": value + operand,
                    "percent": int(value * operand / 100),
                    "cap": min(value, operand),
                }[hook.op]
                applied_count = applied_count + 1
        yield e.event_id, value, veto_key, applied_count


def quest_kill_progress(data):
    quests = data.definitions("quest")
    for character_id, events in group_by(
        data.events("quest", "kill"), "character_id"
    ).items():
        active_runs, runs = {}, []
        for e in events:
            if e.kind == "kill":
                for killed_monsters in active_runs.values():
                    killed_monsters.append(e.config_key)
            elif not e.active:
                active_runs.pop(e.config_key, None)
            elif e.config_key not in active_runs:
                runs.append((e, active_runs.setdefault(e.config_key, [])))
        for start_event, killed_monsters in runs:
            for requirement_no, requirement in enumerate(
                quests.get(start_event.config_key, EMPTY_RECORD).kills or (), 1
            ):
                if requirement and None not in requirement.values():
                    kills = killed_monsters.count(requirement.monster_key)
                    yield start_event.event_id, requirement_no, character_id, start_event.config_key, *requirement.values(), kills, kills >= requirement.needed


def skill_lineage(data):
    skills = data.definitions("skill")
    for key in skills:
        chain = [key]
        while (parent := skills[chain[-1]].replaces) in skills and parent not in chain:
            chain.append(parent)
        yield (
            (key, None, None, None, True)
            if parent in chain
            else (key, chain[-1], len(chain) - 1, chain[1:], False)
        )


def skill_formula_values(data):
    skills = data.definitions("skill")
    for c in data.table("player_characters"):
        for key, entries in group_by(drop_nulls(c.skills), "skill_key").items():
            skill = skills.get(key, EMPTY_RECORD)
            level = max(entry.skill_level or 0 for entry in entries)
            if skill.formula is not None and skill.max_level is not None:
                value = _evaluate_formula(skill.formula, level)
                yield c.character_id, key, level, value is not None, value and value * (
                    1 <= level <= skill.max_level
                )


def _evaluate_formula(formula: str, level: int) -> float | None:
    if not re.fullmatch(r"([0-9.+*/^(),<>= -]|level|if)+", formula):
        return None
    namespace = {
        "level": level,
        "pick": lambda condition, then, otherwise: then if condition else otherwise,
    }
    try:
        return float(
            eval(
                formula.replace("^", "**").replace("if", "pick"),
                {"__builtins__": {}},
                namespace,
            )
        )
    except SyntaxError:
        return None
