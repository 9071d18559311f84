"""Mix sources by target weight into shards of fixed-length blocks, using only built-in SQL functions.

1. Each source's documents are ordered pseudorandomly and their tokens are packed into blocks.
2. A source is sampled for each slot of each output shard, so a shard's per-source counts are multinomial. The few slots
   that exceed a source's quota are reassigned to sources below quota, which makes the totals exact.
3. A source's n-th slot is mapped to a block by a pseudorandom permutation of block indices that changes every epoch.
4. Slots are joined to blocks on that index.

Tokens are words delimited by ASCII whitespace. Planning uses only token counts; only ``build_mixed_blocks`` shuffles
text. All randomness comes from seeded hashes, so the mix is deterministic across retries, reruns and partitionings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from realmlake.functions.columns import (
    derive,
    with_columns_evaluated_once,
    literal,
    aggregate_by,
)
from realmlake.functions.numbers import is_finite, span
from realmlake.llm.corpus import (
    KEY_COLUMNS,
    select_with_key,
    checkpoint_stage,
    split_words,
)
from realmlake.plans.lookups import broadcast_if_small
from realmlake.plans.ordered import (
    group_aggregate,
    group_and_order,
    row_number,
    running_sum,
)

# Non-null join key for the source. Sorts by code point, with the null source last.
_SOURCE_KEY_SQL = "if(source IS NULL, '1', concat('0', source)) AS pool"
_SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a multiple of the corpus, maximum epochs per source, and block and shard sizes."""

    corpus_multiple: float = 1.5
    most_epochs: int = 2
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: document ``sizes``, per-source token ``targets``, and the document ``pieces`` in each slot."""

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame


def plan_mix(
    documents: DataFrame,
    weights: DataFrame | Sequence[float],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a weighted mix of the documents (``doc_id``, ``text``, ``source``).

    ``weights`` is either a DataFrame (``source``, ``weight``) or a sequence assigned round-robin to the sources in name
    order. The token budget is split by weight. Tokens that a source cannot supply within ``most_epochs`` are
    reallocated to the other sources, and each source then contributes exactly its rounded target.

    Null is treated as a separate source and sorts last. Sources without a positive weight contribute nothing. Null and
    blank texts have no tokens, and long texts span multiple blocks. Every row is packed, including duplicates and rows
    with a null ID. Empty input produces an empty mix. Other columns are ignored.
    """
    sort_key_sql = f"xxhash64({config.seed}, doc_id, text) AS shuffled"
    sizes = checkpoint_stage(
        select_with_key(
            documents,
            "doc_id",
            _SOURCE_KEY_SQL,
            sort_key_sql,
            f"bigint(size({split_words('text')})) AS size",
        )
    )
    targets = checkpoint_stage(_compute_source_targets(sizes, weights, config))
    quotas = checkpoint_stage(_compute_block_quotas(targets, config.block_tokens))
    slots = _assign_blocks(_sample_slot_sources(quotas, config), quotas, config)
    pieces = slots.join(
        _pack_documents(sizes, config.block_tokens), ["pool", "block"]
    ).where("offset < block_limit")
    return MixPlan(
        sizes,
        targets,
        derive(pieces, tokens="least(tokens, block_limit - offset)").drop(
            "block_limit"
        ),
    )


def compute_document_usage(plan: MixPlan) -> DataFrame:
    """Return ``size``, ``source_size``, ``target`` and the number of tokens ``taken`` per source and ``doc_id``."""
    available_tokens = plan.sizes.selectExpr("pool", "doc_id", "size", "0L AS taken")
    used_tokens = plan.pieces.selectExpr(
        "pool", "doc_id", "0L AS size", "tokens AS taken"
    )
    totals = aggregate_by(
        available_tokens.union(used_tokens),
        ["pool", "doc_id"],
        size="sum(size)",
        taken="sum(taken)",
    )
    usage = totals.join(broadcast_if_small(plan.targets), "pool")
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def build_mixed_blocks(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Join the documents to their mix plan and build the text blocks, one row per ``shard`` and ``slot``.

    Each row has its ``source``, ``epoch`` and ``block`` index, the ``doc_ids`` it contains with their ``doc_tokens``
    counts, and a ``text`` of ``n_tokens`` space-separated tokens. Only the last block of an epoch or of a source can be
    partial.
    """
    slot_columns = ["shard", "slot", "source", "epoch", "block"]
    slices_sql = f"collect_list(struct({', '.join(slot_columns)}, doc_id, offset, first_token, tokens))"
    document_slices = checkpoint_stage(
        aggregate_by(plan.pieces, [*KEY_COLUMNS, "pool", "packed_at"], cuts=slices_sql)
    )
    tokenized = with_columns_evaluated_once(
        select_with_key(documents, "text")
        .dropDuplicates(KEY_COLUMNS)
        .join(document_slices, KEY_COLUMNS),
        words=split_words("text"),
    )
    text_sql = (
        "array_join(slice(words, int(cut.first_token) + 1, int(cut.tokens)), ' ')"
    )
    pieces = tokenized.selectExpr(
        f"inline(transform(cuts, cut -> struct(cut AS cut, {text_sql} AS text)))"
    )
    pieces = pieces.select("cut.*", "text").repartition("shard", "slot")
    sorted_parts_sql = "sort_array(collect_list(struct(offset, doc_id, tokens, text)))"
    return aggregate_by(
        pieces, slot_columns, parts=sorted_parts_sql, n_tokens="sum(tokens)"
    ).selectExpr(
        *slot_columns,
        "parts.doc_id AS doc_ids",
        "parts.tokens AS doc_tokens",
        "n_tokens",
        "array_join(parts.text, ' ') AS text",
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame | Sequence[float], config: MixConfig
) -> DataFrame:
    """Allocate the token budget by weight, capped at each source's capacity (water-filling).

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all earlier sources are
    exhausted gives a lower bound on the tokens per unit weight. The true value is the maximum of these bounds.
    """
    sources = checkpoint_stage(aggregate_by(sizes, ["pool"], source_size="sum(size)"))
    if isinstance(weights, DataFrame):
        source_weights = aggregate_by(
            weights.selectExpr(_SOURCE_KEY_SQL, "weight"),
            ["pool"],
            weight="max(weight)",
        )
        sources = sources.join(source_weights, "pool", "left")
    else:
        ranked_sources = (
            group_and_order(sources, [], ["pool"]).scan(place=row_number()).rows
        )
        sources = derive(
            ranked_sources,
            weight=f"get({literal(weights)}, int((place - 1) % {len(weights)}))",
        )
    valid_weight_sql = f"weight > 0 AND {is_finite('weight')}"
    capacity_sql = f"if({valid_weight_sql}, source_size * {config.most_epochs}, 0)"
    sources = derive(
        sources,
        weight=f"if({valid_weight_sql}, double(weight), 0)",
        supply=capacity_sql,
    )
    ordered_sources = group_and_order(
        sources, [], ["try_divide(supply, weight)", "pool"]
    ).scan(
        supplied=running_sum("supply"),
        weighed=running_sum("weight"),
        corpus=group_aggregate("sum", "source_size"),
        all_weight=group_aggregate("sum", "weight"),
    )
    remaining_budget_sql = (
        f"corpus * {literal(float(config.corpus_multiple))} - (supplied - supply)"
    )
    tokens_per_weight = group_aggregate(
        "max",
        f"coalesce(try_divide({remaining_budget_sql}, all_weight - weighed + weight), 0)",
    )
    return ordered_sources.scan(level=tokens_per_weight).rows.selectExpr(
        "pool",
        "if(pool = '1', NULL, substring(pool, 2)) AS source",
        "source_size",
        "least(double(supply), level * weight) AS target",
    )


def _compute_block_quotas(targets: DataFrame, block_size: int) -> DataFrame:
    """Split each source's target into full ``epochs`` and a token remainder (``rest``), and compute its block quota."""
    quotas = derive(
        targets,
        wanted="bigint(round(target))",
        blocks=f"(source_size + {block_size - 1}) div {block_size}",
    )
    quotas = derive(
        quotas.where("wanted > 0"),
        epochs="wanted div source_size",
        rest="wanted % source_size",
    )
    quotas = derive(
        quotas, quota=f"epochs * blocks + (rest + {block_size - 1}) div {block_size}"
    )
    return (
        group_and_order(quotas, [], ["pool"])
        .scan(tickets_end=running_sum("quota"))
        .rows
    )


def _sample_slot_sources(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Sample a source for each output position (``place``), and index the samples within each source (``draw``)."""
    n_slots, n_sources = quotas.selectExpr(
        "coalesce(sum(quota), 0)", "count(*)"
    ).first()
    # Each source covers ``quota`` consecutive ``ticket`` values. Equal-width bins turn the range join into an equi-join.
    bin_width = n_slots // max(n_sources, 1) + 1
    bins_sql = f"explode(sequence((tickets_end - quota) div {bin_width}, (tickets_end - 1) div {bin_width}))"
    random_values = quotas.sparkSession.range(n_slots).selectExpr(
        "id AS place",
        f"id div {config.shard_blocks} AS shard",
        f"pmod(xxhash64({config.seed}, id), {n_slots}) AS ticket",
    )
    samples = derive(random_values, ticket_range=f"ticket div {bin_width}")
    samples = samples.join(
        broadcast_if_small(derive(quotas, ticket_range=bins_sql)), "ticket_range"
    )
    samples = samples.where("ticket >= tickets_end - quota AND ticket < tickets_end")
    shard_counts = checkpoint_stage(
        aggregate_by(
            samples,
            ["shard", "pool"],
            draws="count(*)",
            places="sort_array(collect_list(place))",
        )
    )
    running_counts = (
        group_and_order(shard_counts, ["pool"], ["shard"])
        .scan(so_far=running_sum("draws"))
        .rows
    )
    running_counts = running_counts.hint("rebalance", "shard", "pool").selectExpr(
        "*", "posexplode(places) AS (turn, place)"
    )
    slots = running_counts.selectExpr("place", "pool", "so_far - draws + turn AS draw")
    return _rebalance_slots(
        slots,
        quotas.join(
            aggregate_by(shard_counts, ["pool"], drawn="sum(draws)"), "pool", "left"
        ),
    )


def _rebalance_slots(slots: DataFrame, quotas: DataFrame) -> DataFrame:
    """Reassign over-quota slots to under-quota sources, matching the n-th surplus slot to the n-th missing draw."""
    balances = derive(
        quotas,
        surplus="greatest(drawn - quota, 0)",
        shortfall="greatest(quota - coalesce(drawn, 0), 0)",
    )
    balances = group_and_order(balances, [], ["pool"]).scan(
        spared=running_sum("surplus"), owed=running_sum("shortfall")
    )
    balances = checkpoint_stage(balances.rows)
    slots = slots.join(broadcast_if_small(balances), "pool")
    surplus_slots = slots.where("draw >= quota").selectExpr(
        "place", "spared - surplus + draw - quota AS number"
    )
    missing_draws = derive(
        balances, draw=f"explode({span('quota - shortfall', 'quota - 1')})"
    )
    reassigned = surplus_slots.join(
        missing_draws.selectExpr("pool", "draw", "owed + draw - quota AS number"),
        "number",
    )
    return (
        slots.where("draw < quota")
        .select("place", "pool", "draw")
        .union(reassigned.select("place", "pool", "draw"))
    )


def _assign_blocks(slots: DataFrame, quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Map each draw to a block.

    A source's partial block comes last in each epoch, and its final draw is truncated to match the target.
    """
    block_size = config.block_tokens
    draws = slots.join(broadcast_if_small(quotas), "pool")
    draws = derive(
        draws,
        epoch="draw div blocks",
        step="draw % blocks",
        full_blocks=f"source_size div {block_size}",
    )
    permuted_sql = permuted_index("step", "full_blocks", f"{config.seed}, pool, epoch")
    return with_columns_evaluated_once(
        draws, block=f"if(step < full_blocks, {permuted_sql}, step)"
    ).selectExpr(
        f"place div {config.shard_blocks} AS shard",
        f"int(place % {config.shard_blocks}) AS slot",
        "pool",
        "source",
        "int(epoch) AS epoch",
        "block",
        f"if(epoch < epochs, {block_size}, least({block_size}, rest - step * {block_size})) AS block_limit",
    )


def permuted_index(index: str, count: str, key: str) -> str:
    """Return SQL that maps ``index`` through a keyed permutation of 0..count-1, without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway.
    """
    partner_sql = f"pmod(pmod(xxhash64({key}, pass), {count}) - at, {count})"
    swap_sql = (
        f"if(xxhash64({key}, pass, greatest(at, {partner_sql})) < 0, {partner_sql}, at)"
    )
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), (at, pass) -> {swap_sql})"


def _pack_documents(sizes: DataFrame, block_size: int) -> DataFrame:
    """Split documents into pieces of ``tokens`` tokens, starting at ``first_token``, at ``offset`` within a ``block``.

    Each source's running total is computed in range buckets (``lane``) defined by the leading bits of the sort key, so
    no single task processes an entire source.
    """
    n_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = derive(
        sizes.where("size > 0"),
        lane=f"shiftright(shuffled, {64 - n_partitions.bit_length()})",
    )
    buckets = aggregate_by(df, ["pool", "lane"], total="sum(size)")
    buckets = buckets.selectExpr(
        "pool",
        "lane",
        "sum(total) OVER (PARTITION BY pool ORDER BY lane) - total AS lane_start",
    )
    offset_in_bucket_sql = "sum(size) OVER (PARTITION BY pool, lane ORDER BY shuffled, key_id ROWS UNBOUNDED PRECEDING) - size"
    df = derive(
        derive(df, in_lane=offset_in_bucket_sql).join(buckets, ["pool", "lane"]),
        packed_at="lane_start + in_lane",
    )
    df = derive(
        df,
        block=f"explode(sequence(packed_at div {block_size}, (packed_at + size - 1) div {block_size}))",
    )
    df = derive(df, start=f"greatest(packed_at, block * {block_size})")
    return df.selectExpr(
        *KEY_COLUMNS,
        "doc_id",
        "pool",
        "packed_at",
        "block",
        f"start - block * {block_size} AS offset",
        "start - packed_at AS first_token",
        f"least(packed_at + size, (block + 1) * {block_size}) - start AS tokens",
    )
