"""Coin and money ledgers, and the processing of payment requests into coin grants."""

import math

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import INT32_MAX
from realmlake.plans.folds import TransitionSummary, StateMachine, fold
from realmlake.plans.groups import top_n_per_key
from realmlake.plans.joins import skew_join
from realmlake.plans.lookups import semi_join
from realmlake.plans.ordered import descending, group_and_order
from realmlake.sources.activity import select_timestamped_events, build_timeline

# The balance of each coin type is stored in the account column coins_<type>.
COIN_TYPES = (0, 1, 2)
BALANCE_COLUMNS = tuple(f"coins_{coin_type}" for coin_type in COIN_TYPES)
POSTABLE_GRANT_FILTER = f"applied_at IS NULL AND coin_type IN {COIN_TYPES}"


def _add_clamped(balance, opening, amount):
    unclamped_balance = (opening if balance is None else balance) + amount
    balance = min(max(unclamped_balance, 0), INT32_MAX)
    return balance, (balance, balance != unclamped_balance)


def _summarize_clamped(summary, opening, amount):
    """Compose a sequence of clamped additions into one equivalent addition with narrower clamp bounds."""
    _, total, low, high = summary or (opening, 0, -math.inf, math.inf)
    return (
        opening,
        total + amount,
        *(min(max(bound + amount, 0), INT32_MAX) for bound in (low, high)),
    ), ()


def _apply_clamped_summary(summary, balance):
    opening, total, low, high = summary
    return min(max((opening if balance is None else balance) + total, low), high)


def _add_or_reject(balance, opening, amount):
    balance = opening if balance is None else balance
    new_balance = balance + amount
    if 0 <= new_balance <= INT32_MAX:
        return new_balance, (new_balance, "accepted")
    return balance, (balance, "overdrawn" if new_balance < 0 else "overflowed")


def _summarize_balance_changes(summary, opening, amount):
    """Track the total of a sequence of balance changes and the minimum and maximum of its running sum."""
    _, total, min_total, max_total = summary or (opening, 0, amount, amount)
    return (
        opening,
        total + amount,
        min(min_total, total + amount),
        max(max_total, total + amount),
    ), ()


def _apply_summary_if_in_range(summary, balance):
    opening, total, min_total, max_total = summary
    balance = opening if balance is None else balance
    return (
        balance + total
        if 0 <= balance + min_total and balance + max_total <= INT32_MAX
        else NotImplemented
    )


# A ledger keeps its balance within 0..2^31-1 by either clamping the result or rejecting the change.
CLAMPING_RULE = StateMachine(
    _add_clamped,
    ["opening", "amount"],
    "balance bigint, clamped boolean",
    TransitionSummary(_summarize_clamped, _apply_clamped_summary),
)
REJECTING_RULE = StateMachine(
    _add_or_reject,
    ["opening", "amount"],
    "balance bigint, outcome string",
    TransitionSummary(_summarize_balance_changes, _apply_summary_if_in_range),
)


def post_grants(grants: DataFrame, accounts: DataFrame) -> DataFrame:
    """Post pending grants to account balances in creation order, clamping after each grant.

    Returns one row per account and coin type. Grants with an unknown coin type stay pending without blocking others.
    """
    keys = ["account_id", "coin_type"]
    pending = (
        grants.where("applied_at IS NULL")
        .join(accounts.select("account_id", *BALANCE_COLUMNS), "account_id")
        .selectExpr(
            *keys,
            "created_at",
            "grant_id",
            "amount",
            f"get(array({', '.join(BALANCE_COLUMNS)}), coin_type) AS opening",
        )
    )
    ordered_grants = group_and_order(
        pending.where(f"coin_type IN {COIN_TYPES}"), keys, ["created_at", "grant_id"]
    )
    posted = fold(ordered_grants, CLAMPING_RULE).rows
    return aggregate_by(
        posted.unionByName(
            pending.where(f"coin_type NOT IN {COIN_TYPES}"), allowMissingColumns=True
        ),
        keys,
        opening="bigint(max(opening))",
        closing="max_by(balance, struct(created_at, grant_id))",
        applied="count(balance)",
        clamped="count_if(clamped)",
        still_pending="count_if(balance IS NULL)",
    )


def with_closing_balances(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the account table updated with the closing balances from ``post_grants``."""
    closing_exprs = {
        f"new_coins_{coin_type}": f"int(max(closing) FILTER (WHERE coin_type = {coin_type}))"
        for coin_type in COIN_TYPES
    }
    joined = accounts.join(
        aggregate_by(postings, ["account_id"], **closing_exprs), "account_id", "left"
    )
    return derive(
        joined, **{name: f"coalesce(new_{name}, {name})" for name in BALANCE_COLUMNS}
    ).select(*accounts.columns)


def with_grants_applied(
    grants: DataFrame, accounts: DataFrame, applied_at: str
) -> DataFrame:
    """Return the grant table with ``applied_at``, a SQL expression, set on every grant that ``post_grants`` posts."""
    joined = grants.join(
        accounts.selectExpr("account_id", "true AS owned"), "account_id", "left"
    )
    return derive(
        joined,
        applied_at=f"if(owned AND {POSTABLE_GRANT_FILTER}, {applied_at}, applied_at)",
    ).select(*grants.columns)


def get_latest_grants(
    accounts: DataFrame, grants: DataFrame, limit: int = 50
) -> DataFrame:
    """Return each account's balances and latest grants. An account without grants gets one row with recency 0."""
    grant_details = grants.selectExpr(
        "account_id",
        "grant_id",
        "coin_type",
        "amount",
        "created_at",
        "applied_at IS NULL AS pending",
    )
    newest_first = [descending("unix_micros(created_at)"), descending("grant_id")]
    latest = top_n_per_key(
        grant_details, ["account_id"], newest_first, limit, "recency"
    )
    return accounts.join(latest, "account_id", "left").selectExpr(
        "account_id",
        "coalesce(recency, 0) AS recency",
        "login_name",
        *BALANCE_COLUMNS,
        *grant_details.columns[1:],
    )


def replay_money(activity: DataFrame, characters: DataFrame) -> DataFrame:
    """Replay money changes, adding each one's ``outcome`` and new ``balance``. Reject overdrafts and overflows."""
    changes = select_timestamped_events(
        activity, "kind = 'money' AND amount IS NOT NULL", "character_id", "amount"
    )
    opening_balances = characters.selectExpr(
        "character_id", "coalesce(money, 0) AS opening"
    )
    return fold(
        build_timeline(changes, ["character_id"]).join(opening_balances), REJECTING_RULE
    ).rows


def summarize_money_balances(replayed: DataFrame) -> DataFrame:
    """Aggregate ``replay_money`` output into opening and closing balances and outcome counts per character."""
    return aggregate_by(
        replayed,
        ["character_id"],
        opening="max(opening)",
        closing="max(opening) + sum(if(outcome = 'accepted', amount, 0))",
        accepted="count_if(outcome = 'accepted')",
        overdrawn="count_if(outcome = 'overdrawn')",
        overflowed="count_if(outcome = 'overflowed')",
    )


def validate_requests(
    requests: DataFrame, accounts: DataFrame, grants: DataFrame
) -> DataFrame:
    """Validate each payment request independently of the others.

    Adds ``refusal``, ``account_id``, ``granted_to`` (the account that already has a grant for the payment reference)
    and ``claim``, a deduplication key shared by requests that compete for the same reference.
    """
    referenced_grants = semi_join(grants, requests, ["payment_ref"])
    holders = aggregate_by(
        referenced_grants, ["payment_ref"], granted_to="min_by(account_id, grant_id)"
    )
    account_lookup = aggregate_by(
        semi_join(accounts, requests, ["login_name"]),
        ["login_name"],
        account_id="min(account_id)",
    )
    rejection_reason_sql = f"""CASE
        WHEN (coin_type IN {COIN_TYPES} AND amount != 0) IS NOT TRUE THEN 'invalid'
        WHEN account_id IS NULL THEN 'account_not_found' END"""
    with_accounts = derive(
        skew_join(requests, account_lookup, ["login_name"], "left"),
        refusal=rejection_reason_sql,
    )
    validated = derive(
        skew_join(with_accounts, holders, ["payment_ref"], "left"),
        holder_id="granted_to",
    )
    has_valid_claim = "refusal IS NULL AND payment_ref IS NOT NULL"
    return derive(
        validated,
        claim=f"if({has_valid_claim}, concat('payment ', payment_ref), concat('message ', message_id))",
    )


def judge_requests(checked: DataFrame) -> DataFrame:
    """Deduplicate ``validate_requests`` output and assign a ``status`` so each payment reference is granted only once.

    An unused reference goes to the earliest received request. ``holder_id`` is set to the account that held the
    reference when the request was evaluated.
    """
    requests = checked.distinct()
    earliest = aggregate_by(
        requests,
        ["claim"],
        earliest="min(struct(received_at, message_id, account_id, holder_id))",
    )
    prior_account_sql = (
        "if(message_id != earliest.message_id, earliest.account_id, NULL)"
    )
    holder_sql = f"coalesce(granted_to, earliest.holder_id, {prior_account_sql})"
    resolved = derive(skew_join(requests, earliest, ["claim"]), holder_id=holder_sql)
    status_sql = """coalesce(refusal, CASE
        WHEN holder_id IS NULL THEN 'created' WHEN holder_id = account_id THEN 'already_granted' ELSE 'conflict' END)"""
    return derive(resolved.select(*checked.columns), status=status_sql)


def request_verdicts(judged: DataFrame) -> DataFrame:
    """Return each request's status and payment details. The details are null if the request failed validation."""
    detail_exprs = (
        f"if(refusal IS NULL, {name}, NULL) AS {name}"
        for name in ("account_id", "payment_ref", "coin_type", "amount")
    )
    return judged.selectExpr("message_id", "status", *detail_exprs)


def build_pending_grants(judged: DataFrame) -> DataFrame:
    """Convert created requests to pending grants. They reuse message IDs, so ``from_bus`` disambiguates them."""
    return judged.where("status = 'created'").selectExpr(
        "message_id AS grant_id",
        "account_id",
        "coin_type",
        "amount",
        "reason",
        "'coin_request' AS granted_by",
        "payment_ref",
        "received_at AS created_at",
        "timestamp(NULL) AS applied_at",
        "true AS from_bus",
    )


def refused_requests(judged: DataFrame) -> DataFrame:
    """Return rejected requests for review. Duplicates from the same account are idempotent retries and are excluded."""
    rejected = judged.where("status NOT IN ('created', 'already_granted')")
    return rejected.select("message_id", "received_at", "status", "payload")
