"""Game configuration lookups. Each ``config_key`` has one row, with its definition in the ``<kind>_def`` struct."""

from pyspark.sql import DataFrame

from realmlake.plans.lookups import broadcast_if_small


def definitions(config: DataFrame, kind: str) -> DataFrame:
    """Return ``<kind>_key``, ``config_no``, ``caption`` and the fields of each non-null definition of a kind."""
    definitions_df = config.where(f"{kind}_def IS NOT NULL")
    return definitions_df.selectExpr(
        f"config_key AS {kind}_key", "config_no", "caption", f"{kind}_def.*"
    )


def with_definition(
    df: DataFrame, config: DataFrame, kind: str, *fields: str, how: str = "inner"
) -> DataFrame:
    """Add definition fields, or expressions over them, by joining on ``<kind>_key``."""
    lookup = definitions(config, kind).selectExpr(f"{kind}_key", *fields)
    return df.join(broadcast_if_small(lookup), f"{kind}_key", how)
