"""Shopping marts built from the kept lines: order table, category mix, facets.

The order table stacks three grains that share one schema: an order row per
purchase, a subtotal row per buyer and month, and a lifetime row per buyer.
All three are aggregates with map-side combining; the monthly and lifetime
rows aggregate the (much smaller) order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mydex import labels

ORDER_COLUMNS = [
    "proposal", "year", "month", "id", "name_market", "order_number", "cnt_order",
    "cnt_item", "sum_qty", "sum_cost", "o_saved", "o_shipping", "o_payment", "agg_c1",
    "create_at",
]
ORDER_KEYS = ["proposal", "year", "month", "id", "name_market", "order_number", "cnt_item",
              "o_payment", "o_shipping", "o_saved", "create_at"]


def _render_mix(per_cat: DataFrame, keys: list[str]) -> DataFrame:
    """Category mix text per ``keys`` from (keys, category1, _n) counts."""
    return (per_cat.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("category1", "_n"))).alias("_mix"))
            .select(*keys, F.array_join(F.transform(
                "_mix", lambda e: F.concat(e["category1"], F.lit("("), e["_n"].cast("string"), F.lit(")"))),
                "; ").alias("agg_c1")))


def category_mix(items: DataFrame, keys: list[str]) -> DataFrame:
    """Text like 'food(2); home(1)': line count per category1, ascending by category.

    Counts are combined per (keys, category1) first, so each group's list
    holds one entry per distinct category.
    """
    per_cat = items.groupBy(*keys, "category1").agg(F.count(F.lit(1)).alias("_n"))
    return _render_mix(per_cat, keys)


def order_category_mix(items: DataFrame) -> DataFrame:
    """Category mix per order (market not in the key), dated orders only."""
    keys = ["proposal", "year", "month", "id", "order_number"]
    dated = items.filter(F.col("year").isNotNull() & F.col("month").isNotNull()
                         & F.col("id").isNotNull() & F.col("order_number").isNotNull())
    return category_mix(dated, keys)


def order_rows(kept_lines: DataFrame) -> DataFrame:
    """One row per purchase; lines with a null key are left out."""
    complete = None
    for k in ORDER_KEYS:
        term = F.col(k).isNotNull()
        complete = term if complete is None else complete & term
    g = (kept_lines.filter(complete).groupBy(*ORDER_KEYS)
         .agg(F.sum("qty").alias("sum_qty"), F.sum("cost").alias("sum_cost"),
              F.sum("item_amount").alias("_items")))
    return g.select(
        "proposal", "year", "month", "id", "name_market", "order_number",
        F.lit(None).cast("bigint").alias("cnt_order"), "cnt_item", "sum_qty", "sum_cost",
        (F.col("o_saved") + F.col("_items") - F.col("sum_cost")).alias("o_saved"),
        "o_shipping", "o_payment", "create_at")


def _subtotals(orders: DataFrame, keys: list[str]) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cnt_order"), F.sum("cnt_item").alias("cnt_item"),
        F.sum("sum_qty").alias("sum_qty"), F.sum("sum_cost").alias("sum_cost"),
        F.sum("o_saved").alias("o_saved"), F.sum("o_shipping").alias("o_shipping"),
        F.sum("o_payment").alias("o_payment"))


def month_rows(orders: DataFrame) -> DataFrame:
    """Per buyer and month: order count and sums, labelled as month totals."""
    g = _subtotals(orders, ["proposal", "year", "month", "id"])
    return g.select(
        "proposal", "year", "month", "id", F.lit(labels.MONTH_TOTAL).alias("name_market"),
        F.format_string(labels.MONTH_TOTAL_ORDER.replace("{mm}", "%s"), F.col("month")).alias("order_number"),
        "cnt_order", "cnt_item", "sum_qty", "sum_cost", "o_saved", "o_shipping", "o_payment",
        F.lit(labels.MONTH_TOTAL).alias("create_at"))


def lifetime_rows(orders: DataFrame) -> DataFrame:
    """Per buyer over all time, labelled as the whole-period total."""
    g = _subtotals(orders, ["proposal", "id"])
    lt = labels.LIFETIME_TOTAL
    return g.select(
        "proposal", F.lit(labels.LIFETIME_YEAR).alias("year"),
        F.lit(labels.LIFETIME_MONTH).alias("month"), "id", F.lit(lt).alias("name_market"),
        F.lit(lt).alias("order_number"), "cnt_order", "cnt_item", "sum_qty", "sum_cost",
        "o_saved", "o_shipping", "o_payment", F.lit(lt).alias("create_at"))


def shopping_order_table(kept_lines: DataFrame) -> DataFrame:
    """Order, buyer-month and buyer-lifetime rows stacked, each with its category mix.

    The lines are counted once per (order, category1); the month and
    lifetime mixes roll those counts up, so the lines are shuffled twice in
    all (order totals and category counts) and every later step works on
    aggregated rows.
    """
    orders = order_rows(kept_lines)
    order_grain = ["proposal", "year", "month", "id", "order_number"]
    per_cat = (kept_lines.groupBy(*order_grain, "category1")
               .agg(F.count(F.lit(1)).alias("_n")))
    dated = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("id").isNotNull()
    order_mix = _render_mix(per_cat.filter(dated & F.col("order_number").isNotNull()), order_grain)
    month_cat = (per_cat.filter(dated).groupBy("proposal", "year", "month", "id", "category1")
                 .agg(F.sum("_n").alias("_n")))
    month_mix = _render_mix(month_cat, ["proposal", "year", "month", "id"])
    life_cat = (per_cat.filter(F.col("id").isNotNull()).groupBy("proposal", "id", "category1")
                .agg(F.sum("_n").alias("_n")))
    life_mix = _render_mix(life_cat, ["proposal", "id"])
    o = orders.join(order_mix, order_grain, "left")
    m = month_rows(orders).join(month_mix, ["proposal", "year", "month", "id"], "left")
    life = lifetime_rows(orders).join(life_mix, ["proposal", "id"], "left")
    return (o.select(*ORDER_COLUMNS)
            .unionByName(m.select(*ORDER_COLUMNS))
            .unionByName(life.select(*ORDER_COLUMNS)))


def month_facet(items: DataFrame) -> DataFrame:
    """Per proposal, the distinct months present, ascending as text."""
    return (items.select("proposal", "month").distinct()
            .groupBy("proposal").agg(F.sort_array(F.collect_list("month")).alias("months")))


def category_facet(items: DataFrame) -> DataFrame:
    """Per (proposal, category1), the distinct category2 values, ascending."""
    return (items.select("proposal", "category1", "category2").distinct()
            .groupBy("proposal", "category1")
            .agg(F.sort_array(F.collect_list("category2")).alias("categories2")))
