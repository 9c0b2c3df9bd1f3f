"""Shopping purchase lines and the cleaning steps of the item table.

Every step keeps ``proposal`` in its grouping keys, so one run cleans all
proposals at once.  All groups of lines lie within one order number of a
proposal, so ``by_scope`` moves the lines once and the steps after it find
their groups in place.  Lines without an order number are dealt out by their
product, and those with an incomplete key are split apart or dropped where a
step doesn't group them.  Facts about a whole category (leaf repair) are
aggregated and joined back; that aggregate is taxonomy-sized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mydex import labels
from mydex.functions.columns import (category_levels, month_of,
                                     normalize_status, null_safe_join, scheme_of, year_of)
from mydex.sources.lookups import checked_broadcast

MARKET_SCHEMA = (
    "struct<name: string, orders: array<struct<orderNumber: string, date: string, "
    "paymentAmount: string, shippingCost: string, savedAmount: string, amount: string, "
    "details: array<struct<name: string, unitAmount: string, count: string, amount: string, "
    "status: string, isCancelled: string, option: string, "
    "categories: array<struct<category: string>>>>>>>"
)

LINE_COLUMNS = [
    "proposal", "sub_id", "pos", "id", "create_at", "name_market", "date", "o_amount",
    "order_number", "o_shipping", "o_payment", "o_saved", "item_amount", "is_cancelled",
    "qty", "name", "price", "status", "option",
    "category1", "category2", "category3", "category4",
]
COUNTED_COLUMNS = LINE_COLUMNS + ["cnt_item"]
MEASURES = ["o_amount", "o_shipping", "o_payment", "o_saved", "item_amount", "qty", "price"]
CATEGORIES = ["category1", "category2", "category3", "category4"]

ITEM_COLUMNS = [
    "proposal", "year", "month", "id", "name_market", "order_number", "cnt_item",
    "o_payment", "cost", "price", "qty", "name", "option",
    "category1", "category2", "category3", "category4", "create_at",
]

_EMPTY = "array<string>"


def _market_lines(groups: Column) -> Column:
    """All detail lines of an envelope's market groups, in document order.

    A list group is taken whole when its first record is an OpenMarket
    record; orders and details are inner (null or empty arrays add nothing).
    Each record is parsed once; lambdas then read the parsed structs.
    """
    taken = F.filter(groups, lambda g: g.isNotNull() & (scheme_of(F.get(g, 0)) == "OpenMarket"))
    parsed = F.transform(F.flatten(taken), lambda r: F.from_json(r, MARKET_SCHEMA))

    def record_lines(m):
        def order_lines(o):
            return F.coalesce(F.transform(o["details"], lambda d: F.struct(
                m["name"].alias("name_market"), o["date"].alias("date"),
                o["amount"].alias("o_amount"), o["orderNumber"].alias("order_number"),
                o["shippingCost"].alias("o_shipping"), o["paymentAmount"].alias("o_payment"),
                o["savedAmount"].alias("o_saved"), d["amount"].alias("item_amount"),
                d["isCancelled"].alias("is_cancelled"), d["count"].alias("qty"),
                d["name"].alias("name"), d["unitAmount"].alias("price"),
                d["status"].alias("status"), d["option"].alias("option"),
                d["categories"].alias("categories"))), F.array())
        return F.flatten(F.coalesce(F.transform(m["orders"], order_lines), F.array()))

    return F.flatten(F.transform(parsed, record_lines))


def shopping_lines(envelopes: DataFrame) -> DataFrame:
    """One row per order detail of the market groups of valid envelopes.

    ``pos`` numbers a submission's lines from 0 in document order.  Measures
    become doubles; a fifth category level fails the job.
    """
    exploded = envelopes.select(
        "proposal", "sub_id", F.col("user_ref").alias("id"), "create_at",
        F.posexplode(_market_lines(F.col("groups"))).alias("pos", "line"))
    return exploded.select(
        "proposal", "sub_id", F.col("pos").cast("bigint").alias("pos"), "id", "create_at",
        "line.name_market", "line.date",
        F.col("line.o_amount").cast("double").alias("o_amount"),
        "line.order_number",
        F.col("line.o_shipping").cast("double").alias("o_shipping"),
        F.col("line.o_payment").cast("double").alias("o_payment"),
        F.col("line.o_saved").cast("double").alias("o_saved"),
        F.col("line.item_amount").cast("double").alias("item_amount"),
        "line.is_cancelled",
        F.col("line.qty").cast("double").alias("qty"),
        "line.name",
        F.col("line.price").cast("double").alias("price"),
        "line.status", "line.option",
        *category_levels(F.col("line.categories")),
    )


PRODUCT = "_product"


def by_scope(lines: DataFrame) -> DataFrame:
    """Bring the lines of each (proposal, order_number) together for all steps that group within it.

    Lines without an order number are grouped with those of the same market,
    name and option at most, so ``_product`` deals them out by these.
    """
    product = F.when(F.col("order_number").isNull(), F.hash("name_market", "name", "option"))
    return lines.withColumn(PRODUCT, product).repartition("proposal", "order_number", PRODUCT)


SCOPE = "_scope"


def with_scope(lines: DataFrame) -> DataFrame:
    """Add ``_scope``, a number that all lines of one group have in common in every cleaning step.

    It stands for (proposal, order_number), and for the product where the order
    number is null.  Scopes that share a number by chance are only handled together.
    """
    product = F.when(F.col("order_number").isNull(), F.hash("name_market", "name", "option"))
    return lines.withColumn(SCOPE, F.xxhash64("proposal", "order_number", product))


def _placed(lines: DataFrame) -> list[str]:
    """The column that the lines were dealt out by, if any: as a part of a group's key it changes no group."""
    return [c for c in lines.columns if c in (PRODUCT, SCOPE)]


DEDUP_PARTS = 64


def dedup_uncategorized(lines: DataFrame) -> DataFrame:
    """Drop uncategorised copies of a line when a categorised or earlier copy exists.

    Group: (proposal, id, name_market, date, order_number, name, option), nulls
    grouping together.  Categorised lines always stay; an uncategorised line
    stays only when its group has no categorised line and it is the first by
    (sub_id, pos).

    Lines whose keys are null can all share one group, so a group is decided
    in two steps: each of its parts by submission names one candidate, its
    first categorised line or else its first line, and only the candidates
    meet.  Other categorised lines stay wherever they are.
    """
    keys = ["proposal", "id", "name_market", "date", "order_number", "name", "option", *_placed(lines)]
    place, categorised = F.struct("sub_id", "pos"), F.col("category1").isNotNull()
    rank = F.struct((~categorised).alias("uncategorised"), "sub_id", "pos")
    part = Window.partitionBy(*keys, F.pmod(F.hash("sub_id"), F.lit(DEDUP_PARTS)))
    candidate = F.col("_best.sub_id").eqNullSafe(F.col("sub_id")) & F.col("_best.pos").eqNullSafe(F.col("pos"))
    first = (lines.withColumn("_best", F.min(rank).over(part)).withColumn("_candidate", candidate)
             .filter(categorised | F.col("_candidate")))
    group = Window.partitionBy(*keys, F.when(~F.col("_candidate"), place))
    return (first.withColumn("_best", F.min(rank).over(group)).filter(categorised | candidate)
            .select(*lines.columns))


def keep_latest_snapshot(lines: DataFrame) -> DataFrame:
    """Keep the newest snapshot of each order line, across users.

    Group: (proposal, order_number, name_market, name, option), nulls grouping
    together.  Lines whose create_at is the greatest text are kept (ties
    too); null create_at lines are always kept and do not compete.
    """
    keys = ["proposal", "order_number", "name_market", "name", "option", *_placed(lines)]
    newest = F.max("create_at").over(Window.partitionBy(*keys))
    return (lines.withColumn("_newest", newest)
            .filter(F.col("create_at").isNull() | (F.col("create_at") == F.col("_newest")))
            .select(*lines.columns))


def fill_categories(lines: DataFrame) -> DataFrame:
    """Null category levels become the unclassified label."""
    return lines.fillna(labels.UNCLASSIFIED, subset=CATEGORIES)


LEAF_PATH = ["proposal", "category1", "category2", "category3"]


def leaf_flags(lines: DataFrame) -> DataFrame:
    """Per category path (proposal, category1..3): ``_other_leaf`` is 1 when a
    category4 other than the unclassified label is seen under it, else 0."""
    return lines.groupBy(*LEAF_PATH).agg(
        F.max((F.col("category4") != labels.UNCLASSIFIED).cast("int")).alias("_other_leaf"))


def is_repair_target() -> Column:
    """Lines whose leaf repair depends on their path's flag."""
    u = labels.UNCLASSIFIED
    return (F.col("category3") != u) & (F.col("category4") == u)


def repair_with_flags(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Leaf repair of ``lines`` given the path flags of all lines (see repair_leaf_category)."""
    u = labels.UNCLASSIFIED
    j = null_safe_join(lines, F.broadcast(flags), LEAF_PATH, "left")
    repaired = (F.when(F.col("_other_leaf") == 1, F.concat(F.col("category3"), F.lit(f"({u})")))
                .otherwise(F.col("category3")))
    return j.withColumn("category4", F.when(is_repair_target(), repaired).otherwise(F.col("category4"))) \
        .select(*lines.columns)


def repair_leaf_category(lines: DataFrame) -> DataFrame:
    """Fill an unknown category4 from category3.

    For lines with a known category3 and unknown category4: when no other
    category4 is seen under their (category1, category2, category3) among all
    lines, category4 becomes category3, otherwise category3 + '(미분류)'.
    The path aggregate is taxonomy-sized and sent to the lines.
    """
    return repair_with_flags(lines, leaf_flags(lines))


def coerce_measures(lines: DataFrame) -> DataFrame:
    """Null measures become 0 and a null option becomes ''."""
    return lines.fillna(0.0, subset=MEASURES).fillna("", subset=["option"])


def normalize_statuses(lines: DataFrame) -> DataFrame:
    """Statuses containing a cancellation word become 'cancel'."""
    return lines.withColumn("status", normalize_status("status"))


def net_item_count(lines: DataFrame) -> DataFrame:
    """cnt_item per (proposal, id, date, order_number): named lines − cancelled lines.

    Null when id, date or order_number is null; may be 0 or negative.  Lines
    with an incomplete key each form their own window group, so null keys
    never pile up in one task.
    """
    complete = F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("order_number").isNotNull()
    w = Window.partitionBy("proposal", "id", "date", "order_number", *_placed(lines),
                           F.when(~complete, F.col("sub_id")), F.when(~complete, F.col("pos")))
    net = F.count("name").over(w) - F.count_if(F.col("status") == labels.CANCEL).over(w)
    return lines.withColumn("cnt_item", F.when(complete, net.cast("bigint")))


def drop_cancelled_orders(lines: DataFrame) -> DataFrame:
    """Drop lines of orders whose net item count is 0 (null stays)."""
    return lines.filter(~F.col("cnt_item").eqNullSafe(0))


def drop_status_conflicts(lines: DataFrame) -> DataFrame:
    """Keep lines whose (proposal, id, order_number, o_payment, name, option)
    group has exactly one distinct non-null status and non-null id, order
    number and name; this removes bought-then-cancelled pairs.
    """
    complete = F.col("id").isNotNull() & F.col("order_number").isNotNull() & F.col("name").isNotNull()
    w = Window.partitionBy("proposal", "id", "order_number", "o_payment", "name", "option", *_placed(lines))
    marked = lines.filter(complete).withColumns({"_lo": F.min("status").over(w),
                                                 "_hi": F.max("status").over(w)})
    return (marked.filter(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")))
            .select(*lines.columns))


def status_conflict_audit(lines: DataFrame) -> DataFrame:
    """Groups that drop_status_conflicts removes, with their reason.

    The distinct status set of a group is small (a handful of status words),
    so collecting it per group is bounded.
    """
    keys = ["proposal", "id", "order_number", "o_payment", "name", "option"]
    g = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    null_key = F.col("id").isNull() | F.col("order_number").isNull() | F.col("name").isNull()
    n = F.size("statuses")
    reason = (F.when(null_key, F.lit("null_key"))
              .when(n >= 2, F.lit("conflict"))
              .when(n == 0, F.lit("no_status")))
    return (g.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*keys, "lines", "statuses", "reason"))


def normalize_market(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace market names by their display alias on an exact keyword match.

    No match, or a null alias target, keeps the original.  A keyword listed
    twice fails the job.
    """
    checked = (aliases.groupBy("keyword")
               .agg(F.count(F.lit(1)).alias("_n"), F.max("name_market").alias("_alias"))
               .select(F.col("keyword").alias("_kw"),
                       F.when(F.col("_n") > 1, F.raise_error(F.concat(
                           F.lit("duplicate market alias keyword: "), F.col("keyword"))))
                       .otherwise(F.col("_alias")).alias("_alias")))
    j = lines.join(checked_broadcast(checked), F.col("name_market") == F.col("_kw"), "left")
    return (j.withColumn("name_market", F.coalesce(F.col("_alias"), F.col("name_market")))
            .select(*lines.columns))


RULE_FIELDS = ["rule_pos", "keyword", "category1", "category2", "category3", "category4"]
SCANNED_RULES = 1000         # more are looked up through an index
PART_LENGTH = 3              # characters of a keyword that the index knows it by


def _rules_array(rules: DataFrame) -> Column:
    """All rules as one array ordered by rule_pos, as a scalar subquery.

    Spark evaluates the subquery once and ships the array with the tasks.
    """
    return rules.agg(F.array_sort(F.collect_list(F.struct(*RULE_FIELDS)))).scalar()


def _parts(text: str, size: int) -> Column:
    """All runs of ``size`` characters of a text; a shorter text is its own only part."""
    last = F.greatest(F.length(text) - size + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(F.col(text), i, F.lit(size)))


def _rules_by_part(rules: DataFrame) -> DataFrame:
    """(part, keyword, _hit): each keyword with its first rule, under the part that the fewest keywords share."""
    first = rules.filter("keyword is not null").groupBy("keyword").agg(F.min(F.struct(*RULE_FIELDS)).alias("_hit"))
    parts = first.select("keyword", F.explode(F.array_distinct(_parts("keyword", PART_LENGTH))).alias("part"))
    shared = parts.groupBy("part").agg(F.count(F.lit(1)).alias("_n"))
    rarest = parts.join(shared, "part").groupBy("keyword").agg(F.min(F.struct("_n", "part"))["part"].alias("part"))
    return rarest.join(first, "keyword")


def _first_rule_by_name(names: DataFrame, rules: DataFrame) -> DataFrame:
    """(name, _hit) of the distinct names that contain a keyword, found through the keywords' parts."""
    every = F.array_distinct(F.concat(F.array(F.lit("")), *[_parts("name", n) for n in range(1, PART_LENGTH + 1)]))
    return (names.select("name", F.explode(every).alias("part"))
            .join(checked_broadcast(_rules_by_part(rules), rules), "part")
            .filter(F.col("name").contains(F.col("keyword"))).groupBy("name").agg(F.min("_hit").alias("_hit")))


def classify_with_rule(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """classify_by_keyword plus ``_rule_pos``, the rule that classified a line.

    Up to ``SCANNED_RULES`` ordered rules travel with the tasks: each
    unclassified line scans them inside the JVM and takes the first whose
    keyword occurs literally in its name, with no shuffle.  More rules are
    indexed by a part of their keyword, and each distinct name meets only the
    rules whose part it has; this reads ``lines`` twice.
    """
    u = labels.UNCLASSIFIED
    todo = F.col("_todo")
    marked = lines.withColumn("_todo", F.col("category1") == u)
    if rules.limit(SCANNED_RULES + 1).count() <= SCANNED_RULES:
        hit = F.get(F.filter(F.col("_rules"), lambda r: F.col("name").contains(r["keyword"])), 0)
        out = (marked.withColumn("_rules", _rules_array(rules))
               .withColumn("_hit", F.when(todo & F.col("name").isNotNull(), hit)))
    else:
        names = marked.filter(todo & F.col("name").isNotNull()).select("name").distinct()
        out = marked.join(_first_rule_by_name(names, rules), "name", "left")
    levels = {c: F.when(todo, F.when(F.col("_hit").isNotNull(), F.col(f"_hit.{c}"))
                        .otherwise(F.lit(u))).otherwise(F.col(c)) for c in CATEGORIES}
    return out.select(*[levels.get(c, F.col(c)).alias(c) for c in lines.columns],
                      F.when(todo, F.col("_hit.rule_pos")).alias("_rule_pos"))


def classify_by_keyword(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """For unclassified lines, the first rule whose keyword occurs in the name
    sets all four category levels; no match sets all four to unclassified.
    """
    return classify_with_rule(lines, rules).drop("_rule_pos")


def drop_cancelled_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with status 'cancel' (null status stays)."""
    return lines.filter(~F.col("status").eqNullSafe(labels.CANCEL))


def with_cost(lines: DataFrame) -> DataFrame:
    """Add year and month (characters of the date) and cost = price × qty."""
    return lines.withColumns({"year": year_of("date"), "month": month_of("date"),
                              "cost": F.col("price") * F.col("qty")})


def cleaning_stages(lines: DataFrame, rules: DataFrame, aliases: DataFrame,
                    share: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Every intermediate of the cleaning order, keyed by the step name.

    Leaf repair reads the newest-snapshot lines twice (its taxonomy aggregate
    and the lines it repairs); ``share`` (for example a persist) is applied to
    them so that the payload parse and the steps before repair run once.
    """
    s: dict[str, DataFrame] = {"dedup_uncategorized_lines": dedup_uncategorized(by_scope(lines))}
    s["keep_latest_snapshot"] = keep_latest_snapshot(s["dedup_uncategorized_lines"])
    if share is not None:
        s["keep_latest_snapshot"] = share(s["keep_latest_snapshot"])
    s["repair_leaf_category"] = repair_leaf_category(fill_categories(s["keep_latest_snapshot"]))
    s.update(after_repair(s["repair_leaf_category"], rules, aliases))
    return {"shopping_lines": lines} | {name: step.drop(PRODUCT) for name, step in s.items()}


def after_repair(repaired: DataFrame, rules: DataFrame, aliases: DataFrame) -> dict[str, DataFrame]:
    """The cleaning steps after leaf repair, keyed by the step name.

    Every group they use lies within one (proposal, order_number) scope.
    """
    s: dict[str, DataFrame] = {}
    s["net_item_count"] = net_item_count(normalize_statuses(coerce_measures(repaired)))
    s["status_input"] = drop_cancelled_orders(s["net_item_count"])
    s["drop_status_conflicts"] = drop_status_conflicts(s["status_input"])
    s["normalize_market"] = normalize_market(s["drop_status_conflicts"], aliases)
    s["classified"] = classify_with_rule(s["normalize_market"], rules)
    s["classify_by_keyword"] = s["classified"].drop("_rule_pos")
    s["kept_lines"] = with_cost(drop_cancelled_lines(s["classify_by_keyword"]))
    return s


def item_table(kept_lines: DataFrame) -> DataFrame:
    """Project kept lines to the item table columns."""
    return kept_lines.select(*ITEM_COLUMNS)
