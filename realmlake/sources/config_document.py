"""Read and write the game configuration as a single nested JSON document.

The format is ``{"$id": "configuration", "Records": [...]}``. Each record embeds its child objects, such as rules,
products and layouts, and encodes links to other records as ``{"$ref": key}``. Storing one record per line lets Spark
read and write in parallel. If the document spans multiple part files, concatenate them in filename order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from realmlake.functions.json_values import reference_to
from realmlake.plans.ordered import group_and_order, row_number
from realmlake.sources.schemas import SCHEMAS
from realmlake.sources.storage import Location

# Fields that link to other records, in addition to those ending in _key or _keys.
LINK_FIELDS = (
    "allows",
    "combo_steps",
    "drop_groups",
    "monsters",
    "replaces",
    "requires",
)

_JSON_FIELD_NAMES = {"config_key": "$id", "kind": "$type"}
_OPENING = '{"$id":"configuration","Records":['
_CLOSING = "]}"


def _build_link_transform_sql(
    expr: str,
    data_type: DataType,
    transform_link: Callable[[str], str],
    is_link: bool = False,
    depth: int = 0,
) -> str:
    """Build a SQL expression that recursively applies ``transform_link`` to every link in a configuration value."""
    if isinstance(data_type, ArrayType):
        element = f"element_{depth}"
        return f"transform({expr}, {element} -> {_build_link_transform_sql(element, data_type.elementType, transform_link, is_link, depth + 1)})"
    if isinstance(data_type, StructType):
        field_exprs = []
        for field in data_type:
            is_link_field = (
                field.name.endswith(("_key", "_keys")) or field.name in LINK_FIELDS
            )
            field_exprs.append(
                f"'{field.name}', {_build_link_transform_sql(f'{expr}.{field.name}', field.dataType, transform_link, is_link_field, depth)}"
            )
        return f"if({expr} IS NULL, NULL, named_struct({', '.join(field_exprs)}))"
    return transform_link(expr) if is_link else expr


def _transform_links(df: DataFrame, transform_link: Callable[[str], str]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS["game_config"])
    return df.selectExpr(
        *(
            f"{_build_link_transform_sql(field.name, field.dataType, transform_link)} AS {field.name}"
            for field in schema
        )
    )


def serialize_config_records(config: DataFrame) -> DataFrame:
    """Serialize each record to JSON, returning ``config_key``, ``kind`` and ``document``."""
    records = _transform_links(config, reference_to).withColumnsRenamed(
        _JSON_FIELD_NAMES
    )
    return records.selectExpr(
        "`$id` AS config_key", "`$type` AS kind", "to_json(struct(*)) AS document"
    )


def write_config_document(records: DataFrame, output_dir: Location) -> None:
    """Write the output of ``serialize_config_records`` to a new directory as a single document."""
    first_key = records.select(F.min("config_key")).scalar()
    separator = F.when(F.col("config_key") == first_key, "").otherwise(",")
    lines = records.select(
        F.lit(1).alias("section"),
        "config_key",
        F.concat(separator, "document").alias("line"),
    )
    envelope_df = output_dir.spark.sql(
        "VALUES (0, '', ?), (2, '', ?)", [_OPENING, _CLOSING]
    )
    with output_dir.staged() as staging:
        lines.union(envelope_df).orderBy("section", "config_key").select(
            "line"
        ).write.mode("append").text(staging.path)


def build_config_chunks(records: DataFrame) -> DataFrame:
    """Build the configuration document as archive entry chunks (``place``, ``text``) for ``write_archives``."""
    envelope_df = records.sparkSession.sql(
        "VALUES (array(0L), ?), (array(2L), ?)", [_OPENING, _CLOSING]
    )
    numbered = group_and_order(records, [], ["config_key"]).scan(turn=row_number()).rows
    return numbered.selectExpr("array(1L, turn) AS place", "document AS text").union(
        envelope_df
    )


def read_config_document(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a configuration document into a DataFrame with the ``game_config`` schema."""
    lines = spark.read.text(input_dir).where(~F.col("value").isin(_OPENING, _CLOSING))
    return parse_config_records(lines.selectExpr("ltrim(',', value) AS document"))


def parse_config_records(records: DataFrame) -> DataFrame:
    """Parse each record's JSON ``document`` into a ``game_config`` row."""
    template_df = records.select(
        F.lit(None).cast(StructType.fromDDL(SCHEMAS["game_config"])).alias("row")
    ).select("row.*")
    schema = (
        _transform_links(template_df, reference_to)
        .withColumnsRenamed(_JSON_FIELD_NAMES)
        .schema
    )
    parsed = records.select(
        F.explode(F.array(F.from_json("document", schema, {"mode": "FAILFAST"})))
    )
    renamed = parsed.select("col.*").withColumnsRenamed(
        {json_name: column for column, json_name in _JSON_FIELD_NAMES.items()}
    )
    return _transform_links(renamed, lambda link: f"{link}.`$ref`")
