from datetime import timedelta
from itertools import count, takewhile

from tests.models.data import (
    INT32_MAX,
    EMPTY_RECORD,
    PERIOD_END,
    Record,
    group_by,
    parse_json_object,
    member,
    drop_nulls,
)


def coin_grant_apply(data):
    accounts = data.by_id("player_accounts")
    pending = (
        g
        for g in data.table("coin_grants")
        if g.applied_at is None and g.account_id in accounts
    )
    for (account_id, coin_type), grants in group_by(
        pending, "account_id", "coin_type"
    ).items():
        opening_balance = balance = accounts[account_id].get(f"coins_{coin_type}")
        if opening_balance is None:
            yield account_id, coin_type, None, None, 0, 0, len(grants)
            continue
        clamped_count = 0
        for grant in sorted(grants, key=lambda g: (g.created_at, g.grant_id)):
            clamped_count += not 0 <= balance + grant.amount <= INT32_MAX
            balance = sorted([0, balance + grant.amount, INT32_MAX])[1]
        yield account_id, coin_type, opening_balance, balance, len(
            grants
        ), clamped_count, 0


def coin_grant_intake_stream(data):
    account_by_login = {
        account.login_name: account.account_id
        for account in data.table("player_accounts")
    }
    account_by_payment = {
        g.payment_ref: g.account_id
        for g in sorted(data.table("coin_grants"), key=lambda g: -g.grant_id)
    }
    for message in sorted(
        data.by_id("bus_messages").values(), key=lambda m: (m.received_at, m.message_id)
    ):
        if message.topic != "coin_request":
            continue
        request = parse_json_object(message.payload)
        coin_type = member(request, "CoinType", int)
        amount = member(request, "Amount", int)
        account_id = account_by_login.get(member(request, "LoginName", str))
        payment_ref = (member(request, "Reference", str) or "").strip() or None
        if (
            coin_type not in (0, 1, 2)
            or not amount
            or not -(2**31) <= amount <= INT32_MAX
        ):
            yield message.message_id, "invalid", None, None, None, None
        elif account_id is None:
            yield message.message_id, "account_not_found", None, None, None, None
        else:
            owner_id = payment_ref and account_by_payment.get(payment_ref)
            status = (
                "created"
                if owner_id is None
                else "already_granted" if owner_id == account_id else "conflict"
            )
            account_by_payment.setdefault(payment_ref, account_id)
            yield message.message_id, status, account_id, payment_ref, coin_type, amount


def money_ledger_replay(data):
    characters = data.by_id("player_characters")
    transactions = (
        e
        for e in data.events("money")
        if e.amount is not None and e.character_id in characters
    )
    for character_id, events in group_by(transactions, "character_id").items():
        opening_balance = balance = characters[character_id].money or 0
        overdrafts = overflows = 0
        for e in events:
            overdrafts = overdrafts + (balance + e.amount < 0)
            overflows = overflows + (balance + e.amount > INT32_MAX)
            balance += e.amount if 0 <= balance + e.amount <= INT32_MAX else 0
        yield character_id, opening_balance, balance, len(
            events
        ) - overdrafts - overflows, overdrafts, overflows


def helper_usage_charges(data):
    characters = data.by_id("player_characters")
    active_runs = {}
    runs = []
    for e in data.events("helper", "logoff"):
        if e.kind == "helper" and e.active:
            active_runs.setdefault(e.connection_id, e)
        elif e.connection_id in active_runs:
            runs.append((active_runs.pop(e.connection_id), e.ts))
    for start_event, end_ts in [
        *runs,
        *((start_event, PERIOD_END) for start_event in active_runs.values()),
    ]:
        duration_minutes = (end_ts - start_event.ts) / timedelta(minutes=1)
        charge_minutes = [0, *takewhile(duration_minutes.__gt__, count(5, 5))]
        level = (start_event.char_level or 0) + (
            characters.get(start_event.character_id, EMPTY_RECORD).master_level or 0
        )
        cost = sum(
            (20, 50, 80, 100, 120)[min(minute // 200, 4)] * level
            for minute in charge_minutes
        )
        yield start_event.event_id, start_event.character_id, start_event.ts, end_ts, len(
            charge_minutes
        ), cost


def allocate_by_largest_remainder(amount: int, weights: list[int]) -> list[int]:
    weights = weights if any(weights) else [1] * len(weights)
    quotas = [divmod(amount * weight, sum(weights)) for weight in weights]
    round_up_indices = sorted(range(len(quotas)), key=lambda i: -quotas[i][1])[
        : amount - sum(share for share, _ in quotas)
    ]
    return [share + (i in round_up_indices) for i, (share, _) in enumerate(quotas)]


def party_money_split(data):
    share_events = (
        e
        for e in data.events("share")
        if e.group_id is not None and (e.party or EMPTY_RECORD).money is not None
    )
    for group_id, rows in group_by(
        (e for e in share_events if e.party.money >= 0), "group_id"
    ).items():
        members = [events[0] for events in group_by(rows, "character_id").values()]
        initial_shares = allocate_by_largest_remainder(
            members[0].party.money, [max(m.party.weight or 0, 0) for m in members]
        )
        eligible_shares = [
            share for m, share in zip(members, initial_shares) if m.party.eligible
        ]
        redistributed = iter(
            allocate_by_largest_remainder(
                sum(initial_shares) - sum(eligible_shares), eligible_shares
            )
        )
        for m, share in zip(members, initial_shares):
            yield group_id, m.character_id, share, (
                share + next(redistributed) if m.party.eligible else 0
            )


def _fill_nulls_with_zero(record):
    return Record(
        {
            name: 0 if value is None and "key" not in name else value
            for name, value in record.items()
        }
    )


def recipe_matching(data):
    recipes = data.definitions("recipe")
    for e in data.events("craft"):
        if recipe := recipes.get(e.config_key):
            remaining, rate, failures = (
                [_fill_nulls_with_zero(entry) for entry in drop_nulls(e.basket)],
                recipe.base_rate or 0,
                [],
            )
            for requirement in sorted(
                map(_fill_nulls_with_zero, drop_nulls(recipe.needs)),
                key=lambda r: -r.min_pieces,
            ):
                item_keys = drop_nulls(requirement.item_keys)
                matched = [
                    i
                    for i in remaining
                    if requirement.min_level <= i.item_level <= requirement.max_level
                    and (not item_keys or i.item_key in item_keys)
                ]
                remaining, quantity = [i for i in remaining if i not in matched], sum(
                    i.pieces for i in matched
                )
                failures += ["lacking"] * (quantity < requirement.min_pieces) + [
                    "too_many"
                ] * (0 < requirement.max_pieces < quantity)
                rate += requirement.add_rate * (quantity - requirement.min_pieces)
            outcome = (failures or ["leftover" if remaining else "valid"])[0]
            rate = max(
                0,
                min(rate, 100, recipe.max_rate if (recipe.max_rate or 0) > 0 else 100),
            )
            yield e.event_id, e.config_key, outcome, (
                rate if outcome == "valid" else None
            )
