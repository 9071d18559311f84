"""Approximate aggregations over the activity log, using bounded-size sketches built map-side before the shuffle."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.times import MILLISECOND, micros_between, utc_date
from realmlake.plans.ordered import lag
from realmlake.sources.activity import select_timestamped_events, build_timeline

DATE_SERVER_KEY = ("activity_date", "server_id")
# Aggregation that merges sketches for the same date and server. Merging is idempotent.
SKETCH_MERGE = {"sketch": "hll_union_agg(sketch)"}

# 2^14 HyperLogLog buckets: 16 kB per sketch, with a standard error of 0.8 percent.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequency estimate's error is less than 3.5 / counters of the total row count.
_FREQUENCY_COUNTERS = 4_096


def build_account_sketches(activity: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of active accounts per UTC date and server."""
    with_date = derive(activity, activity_date=utc_date("ts"))
    return aggregate_by(
        with_date, DATE_SERVER_KEY, sketch=f"hll_sketch_agg(account_id, {_HLL_BITS})"
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day active accounts per date and server."""
    exploded = derive(
        derive(sketches, age="explode(sequence(0, 6))"),
        activity_date="date_add(activity_date, age)",
    )
    estimates = aggregate_by(
        exploded,
        DATE_SERVER_KEY,
        daily_accounts="max(if(age = 0, hll_sketch_estimate(sketch), NULL))",
        weekly_accounts="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return estimates.where("daily_accounts IS NOT NULL")


def estimate_attack_gap_quantiles(
    activity: DataFrame, band_width: int = 50
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the time between a client's attacks, per attack speed band."""
    condition = "kind = 'attack' AND NOT server_run AND attack.speed IS NOT NULL"
    attacks = select_timestamped_events(
        activity,
        condition,
        "connection_id",
        f"int(attack.speed div {int(band_width)}) AS speed_band",
    )
    gaps = (
        build_timeline(attacks, ["connection_id"])
        .scan(last_at=lag("ts"))
        .rows.where("last_at IS NOT NULL")
    )
    gap_ms = f"{micros_between('last_at', 'ts')} / {MILLISECOND}D"
    quantiles = aggregate_by(
        gaps,
        ["speed_band"],
        gaps="count(*)",
        ms=f"percentile_approx({gap_ms}, array(0.05, 0.5, 0.95), {_QUANTILE_ACCURACY})",
    )
    return quantiles.selectExpr(
        "speed_band", "gaps", "ms[0] AS p05_ms", "ms[1] AS p50_ms", "ms[2] AS p95_ms"
    )


def find_heavy_hitters(activity: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find characters that account for at least ``min_share`` of a server's rows, including duplicates.

    The threshold is set 25% below ``min_share``. This margin exceeds the sketch's error, preventing false negatives.
    """
    if not 16 / _FREQUENCY_COUNTERS <= min_share <= 1:
        raise ValueError(f"the share must lie between {16 / _FREQUENCY_COUNTERS} and 1")
    threshold = 0.75 * min_share
    top_k_sql = (
        f"approx_top_k(character_id, {int(2 / threshold)}, {_FREQUENCY_COUNTERS})"
    )
    top_k_by_server = aggregate_by(
        activity, ["server_id"], server_rows="count(*)", top=top_k_sql
    )
    return (
        top_k_by_server.selectExpr(
            "server_id", "server_rows", "inline(top) AS (character_id, estimated_rows)"
        )
        .where(f"estimated_rows >= {threshold}D * server_rows")
        .select("server_id", "character_id", "server_rows", "estimated_rows")
    )
