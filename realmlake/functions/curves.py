"""Experience curves, which define the experience threshold for each level."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from realmlake.functions.formulas import formula_to_sql

MAX_LEVEL = 400


@dataclass(frozen=True)
class Curve:
    """A formula in ``level`` (see ``formulas``) and a maximum level. Levels start at 1, master levels at 0."""

    formula: str
    top_level: int

    def starts(self, spark: SparkSession, first_level: int) -> list[int]:
        """Return experience thresholds indexed by level, truncated to integers. Levels below ``first_level`` get 0."""
        formula_sql = formula_to_sql(self.formula, "level")
        if formula_sql is None or self.top_level < first_level:
            raise ValueError(f"unreadable experience curve: {self}")
        levels = f"sequence({first_level}, {int(self.top_level)})"
        thresholds = spark.sql(
            f"SELECT transform({levels}, level -> try_cast({formula_sql} AS bigint))"
        ).first()[0]
        if None in thresholds:
            raise ValueError(
                f"{self.formula} has no value at level {first_level + thresholds.index(None)}"
            )
        return [0] * first_level + thresholds


LEVEL_CURVE = Curve(
    "10*(level+8)*(level-1)^2 + if(level < 256, 0, 1000*(level-247)*(level-256)^2)",
    MAX_LEVEL,
)
MASTER_CURVE = Curve("505*level^3 + 228045*level^2 + 35278500*level", 200)
