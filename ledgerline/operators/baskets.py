"""Products bought together: counts of product pairs over all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lines of an order that are paired in one go; a larger order is cut into blocks of about this many.
BLOCK_LINES = 256


def pair_counts(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """How many orders hold both of two products: ``first``, ``second`` (the larger id) and ``orders``.

    An order of n products has n (n - 1) / 2 pairs.  Large orders are cut into
    blocks by a hash of the product, and each pair of blocks is a join key of
    its own, so the pairs of one very large order are made by many tasks.
    """
    large = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_lines)
    blocks = F.coalesce(F.ceil(F.col("n") / block_lines), F.lit(1)).cast("int")
    placed = lines.join(large, "order_id", "left").select(
        "order_id", "product_id", blocks.alias("blocks"), F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("own")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("order_id", F.col("product_id").alias("first"), F.col("own").alias("row"), every.alias("column"))
    second = placed.select("order_id", F.col("product_id").alias("second"), every.alias("row"), F.col("own").alias("column"))
    pairs = first.join(second, ["order_id", "row", "column"]).where(F.col("first") < F.col("second"))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(lines: DataFrame, partners: int = 5, block_lines: int = BLOCK_LINES) -> DataFrame:
    """For every product, the products most often bought in the same order.

    ``lines`` has one row per order and product.  ``share`` is the part of the
    product's orders that also hold the other one; ``lift`` compares that with
    the other product's part of all orders.  Ties go to the lower product id.
    Each task keeps its own best ``partners`` per product before the shuffle.
    """
    counts = pair_counts(lines, block_lines)
    both_ways = counts.select(
        F.inline(F.array(
            F.struct(F.col("first").alias("product_id"), F.col("second").alias("other_product_id")),
            F.struct(F.col("second").alias("product_id"), F.col("first").alias("other_product_id")),
        )),
        F.col("orders").alias("orders_together"),
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    top = both_ways.withColumn("position", F.row_number().over(best)).where(F.col("position") <= partners)
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = lines.select("order_id").distinct().agg(F.count(F.lit(1)).alias("all_orders"))
    other = per_product.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    share = F.col("orders_together") / F.col("orders")
    return (
        top.join(per_product, "product_id")
        .join(other, "other_product_id")
        .join(F.broadcast(all_orders))
        .select(
            "product_id", F.col("position").cast("int").alias("position"), "other_product_id",
            F.col("orders_together").cast("bigint").alias("orders_together"),
            share.alias("share"), (share / (F.col("other_orders") / F.col("all_orders"))).alias("lift"),
        )
    )
