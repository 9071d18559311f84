"""Validation of the coin shop catalog."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, array_or_empty, aggregate_by
from realmlake.sources.catalog import definitions, with_definition

PACKAGE_ISSUES = {
    "no_products": "products IS NULL",
    "duplicate_package_number": "namesakes > 1",
    "negative_bundle_price": "bundle AND price < 0",
}
# Product issue codes are suffixed with the product's price number.
PRODUCT_ISSUES = {
    "duplicate_price_number": "count(*) > 1",
    "negative_price": "bool_or(price < 0 AND NOT bundle)",
    "invalid_quantity": "bool_or(quantity < 1)",
    "missing_item": "bool_or(NOT has_item)",
    "time_limited": "bool_or(has_item AND duration_s > 0)",
}


def _issues_array_sql(conditions: dict[str, str], suffix: str) -> str:
    issues_sql = ", ".join(
        f"if({condition}, concat('{issue}', {suffix}), NULL)"
        for issue, condition in conditions.items()
    )
    return f"array_compact(array({issues_sql}))"


def audit_packages(config: DataFrame) -> DataFrame:
    """Return each package's configuration issues and whether it is sellable.

    A product is deliverable if it has a known item and no time limit. A bundle requires all of its products to be
    deliverable; any other package requires at least one.
    """
    packages = derive(
        definitions(config, "package"),
        bundle="bundle IS TRUE",
        price="coalesce(price, 0)",
    )
    products = packages.selectExpr(
        "package_key", "bundle", "inline(array_compact(products))"
    ).fillna(0)
    products = with_definition(
        products, config, "item", "true AS has_item", how="left"
    ).fillna(False)
    checks_by_price_no = aggregate_by(
        derive(products, deliverable="has_item AND duration_s <= 0"),
        ["package_key", "price_no"],
        issues=_issues_array_sql(PRODUCT_ISSUES, "':', price_no"),
        complete="bool_and(deliverable)",
        offered="bool_or(deliverable AND price >= 0)",
    )
    checks_by_package = aggregate_by(
        checks_by_price_no,
        ["package_key"],
        products="""struct(flatten(collect_list(issues)) AS issues, bool_and(complete) AS complete,
            bool_or(offered) AS offered)""",
    )
    config_no_counts = aggregate_by(packages, ["config_no"], namesakes="count(*)")
    return (
        packages.drop("products")
        .join(checks_by_package, "package_key", "left")
        .join(config_no_counts, "config_no", "left")
        .selectExpr(
            "package_key",
            "(for_sale AND if(bundle, price >= 0 AND products.complete, products.offered)) IS TRUE AS sellable",
            f"""sort_array(concat({_issues_array_sql(PACKAGE_ISSUES, "''")}, {array_or_empty('products.issues')})) AS issues""",
        )
    )
