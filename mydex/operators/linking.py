"""Connected components of users linked by shared market orders.

An order seen under many ids links each of them to the least id of that order,
one edge per id rather than all pairs; the components of those edges are the
components of the full graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mydex.operators.components import connected_components


def user_order_edges(lines: DataFrame) -> DataFrame:
    """Distinct (user, market, order number) links of non-empty ids."""
    return (lines.filter(F.col("id").isNotNull() & (F.col("id") != "")
                         & F.col("name_market").isNotNull() & F.col("order_number").isNotNull())
            .select(F.col("id").alias("user_ref"), "name_market", "order_number").distinct())


def connected_users(edges: DataFrame) -> DataFrame:
    """(user_ref, group_id) of every id that shares an order; group_id is the component's least id."""
    order = ["name_market", "order_number"]
    least = edges.groupBy(*order).agg(F.min("user_ref").alias("b"))
    links = edges.join(least, order).select(F.col("user_ref").alias("a"), "b")
    return connected_components(links).select(F.col("node").alias("user_ref"), F.col("root").alias("group_id"))


def linked_user_groups(lines: DataFrame) -> DataFrame:
    """Ids in components of two or more ids, with the component's least id and size."""
    comp = connected_users(user_order_edges(lines))
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "group_id").select("user_ref", "group_id", "size")
