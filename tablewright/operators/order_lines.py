"""Normalize single-item and multi-item orders into one child table of order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode_outer, when

from tablewright.functions import documents, tokens
from tablewright.functions.numbers import to_cents, to_integer
from tablewright.plans.design import LINEAGE


def order_lines(orders_df: DataFrame) -> DataFrame:
    """Return one line per object in a non-empty `items` array, falling back to the order's `item` as line 0."""
    exploded_items = posexplode_outer(documents.elements(col("items"))).alias(
        "position", "element"
    )
    line = col("line")

    def choose_by_source(order_value: Column, line_value: Column) -> Column:
        return when(col("position").isNull(), order_value).otherwise(line_value)

    # A release may have widened the order-level numeric columns to text, so cast to string before parsing.
    order_quantity = to_integer(col("quantity").cast("string"))
    order_price = to_integer(col("price_cents").cast("string"), "bigint")
    return (
        orders_df.select(*LINEAGE, "item", "quantity", "price_cents", exploded_items)
        .where(
            choose_by_source(col("item").isNotNull(), tokens.is_object(col("element")))
        )
        .withColumn("line", documents.members(tokens.to_json(col("element"))))
        .select(
            *LINEAGE,
            choose_by_source(lit(0), col("position") + 1).alias("line_no"),
            choose_by_source(col("item"), tokens.to_text(line["name"])).alias("item"),
            choose_by_source(order_quantity, tokens.to_integer(line["qty"])).alias(
                "quantity"
            ),
            choose_by_source(
                order_price, to_cents(tokens.to_scalar_text(line["price"]))
            ).alias("price_cents"),
        )
    )
