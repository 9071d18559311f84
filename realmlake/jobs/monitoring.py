"""Streaming alerts within seconds, at the cost of dropping rows that arrive later than the watermark ``delay``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from realmlake.operators import anticheat
from realmlake.operators.anticheat import SpeedLimits
from realmlake.plans.concurrency import run_concurrently
from realmlake.sources import bus
from realmlake.sources.results import JobOutput
from realmlake.sources.tables import stream_table
from realmlake.streaming import live


def live_monitor(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    delay: str = "10 minutes",
    keep_running: bool = False,
    limits: SpeedLimits = SpeedLimits(),
) -> DataFrame:
    """Emit attack speed violations, self-defense periods and metric windows as soon as the watermark passes them.

    Appends to the Parquet sinks ``attack_violations``, ``defense_periods`` and ``metric_windows``, and returns the
    contents of ``attack_violations``.
    """
    out = JobOutput(spark, output)
    activity = stream_table(spark, tables, "activity_log")
    rule = anticheat.build_attack_rule(limits)
    attacks = live.apply_stream_state_machine(
        anticheat.attack_events(activity), ["character_id"], rule, delay
    )
    streams = {
        "attack_violations": attacks.where("violation").drop("violation"),
        "defense_periods": live.defense_periods(activity, delay),
        "metric_windows": live.metric_windows(
            bus.parse_metrics(stream_table(spark, tables, "bus_messages")), delay
        ),
    }

    def run_streaming_query(name: str) -> None:
        writer = streams[name].writeStream.option(
            "checkpointLocation", f"{out.path}/_checkpoint/{name}"
        )
        (writer if keep_running else writer.trigger(availableNow=True)).start(
            f"{out.path}/{name}"
        ).awaitTermination()

    run_concurrently(spark, [partial(run_streaming_query, name) for name in streams])
    return spark.read.schema(streams["attack_violations"].schema).parquet(
        f"{out.path}/attack_violations"
    )
