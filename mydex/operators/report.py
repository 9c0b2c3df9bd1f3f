"""The three-section shopping report.

A request names a proposal, a month and two category levels.  Items of the
month form three nested scopes: ``cate0`` (all items of the month, in any
year), ``cate1`` (category1 matches) and ``cate2`` (category2 matches too).
Items are first summed per proposal, month and the columns a section needs.
Requests are a small lookup, joined to those sums on (proposal, month); each
sum is tagged with every scope it belongs to and added up per section.  Ratios and shares are windows over the few
aggregated rows of a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mydex import labels
from mydex.functions.formats import format_quantity, format_ratio, format_share
from mydex.session import checkpoint_dir
from mydex.sources.lookups import checked_broadcast

SCOPE_KEYS = ["request_id", "year", "month", "cate", "label"]


def padded_requests(requests: DataFrame) -> DataFrame:
    """Requests with the month zero-padded to two digits ('7' → '07'); longer months stay and match nothing."""
    return requests.select("request_id", "proposal",
                           F.lpad("month", F.greatest(F.length("month"), F.lit(2)), F.lit("0")).alias("month"), "cate1", "cate2")


def scoped_items(items: DataFrame, requests: DataFrame, by: list[str]) -> DataFrame:
    """Money and item lines per request, scope and the columns ``by``, one row per group of items in the scope."""
    summed = (items.groupBy("proposal", "year", "month", "category1", "category2", *by)
              .agg(F.sum("cost").alias("money"), F.count(F.lit(1)).alias("item")))
    j = summed.join(checked_broadcast(padded_requests(requests)), ["proposal", "month"], "inner")
    in1 = F.col("category1") == F.col("cate1")
    in2 = in1 & (F.col("category2") == F.col("cate2"))
    scopes = F.array_compact(F.array(
        F.struct(F.lit("cate0").alias("cate"), F.lit(labels.ALL).alias("label")),
        F.when(in1, F.struct(F.lit("cate1").alias("cate"), F.col("cate1").alias("label"))),
        F.when(in2, F.struct(F.lit("cate2").alias("cate"), F.col("cate2").alias("label"))),
    ))
    return j.withColumn("_scope", F.explode(scopes)).select(
        "request_id", "year", "month", "_scope.cate", "_scope.label", "category1", *by, "money", "item")


def buyer_spend(items: DataFrame, orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Each buyer's money and items per request and scope in the focus month.

    cate0 takes the paid amount and net item count of the buyer's month-total
    row; cate1 and cate2 take Σcost and the number of item lines.
    """
    req = checked_broadcast(padded_requests(requests))
    month_totals = orders.filter(F.col("name_market") == labels.MONTH_TOTAL)
    cate0 = (month_totals.join(req, ["proposal", "month"], "inner")
             .filter(F.col("id").isNotNull())
             .select("request_id", "year", "month", F.lit("cate0").alias("cate"),
                     F.lit(labels.ALL).alias("label"), "id",
                     F.col("o_payment").alias("money"), F.col("cnt_item").alias("item")))
    scoped = (scoped_items(items.filter(F.col("id").isNotNull()), requests, ["id"])
              .filter(F.col("cate") != "cate0"))
    deeper = (scoped.groupBy("request_id", "year", "month", "cate", "label", "id")
              .agg(F.sum("money").alias("money"), F.sum("item").alias("item")))
    return cate0.unionByName(deeper)


def funnel(spend: DataFrame, per_year: bool = False) -> DataFrame:
    """Buyers, money and items per scope with ratios to the previous scope row.

    Rows of a request are ordered by (year, month, cate, label); a ratio is
    value / previous value × 100, null for the first row or a zero previous.
    By default a year's first row is compared with the previous year's last
    row; ``per_year`` starts the comparison afresh in each year.
    """
    g = (spend.groupBy(*SCOPE_KEYS)
         .agg(F.count("id").alias("buyers"), F.sum("money").alias("money"),
              F.sum("item").alias("item")))
    parts = ["request_id", "year"] if per_year else ["request_id"]
    w = Window.partitionBy(*parts).orderBy("year", "month", "cate", "label")

    def ratio(c):
        prev = F.lag(c).over(w)
        return F.when(prev != 0, F.col(c) / prev * 100)
    return g.select(*SCOPE_KEYS, "buyers", ratio("buyers").alias("per_id"),
                    "money", ratio("money").alias("per_money"),
                    "item", ratio("item").alias("per_item"))


def percentile_targets(values: DataFrame, keys: list[str], value: str, ps: list[float],
                       accuracy: int = 10_000, extra: list | None = None) -> DataFrame:
    """One aggregate per group: ``extra`` aggregates plus, per percentile, its
    target position and a sketch bracket [``_lo``, ``_hi``] around it."""
    delta = 3.0 / accuracy
    probes = [x for p in ps for x in (max(p - delta, 0.0), min(p + delta, 1.0))]
    return values.groupBy(*keys).agg(
        *(extra or []), F.count(value).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.percentile_approx(value, probes, accuracy).alias("_probe"))


def exact_percentiles(values: DataFrame, keys: list[str], value: str, ps: list[float],
                      accuracy: int = 10_000, stats: DataFrame | None = None) -> DataFrame:
    """Exact percentiles (linear interpolation at p × (n − 1)) of ``value`` per ``keys``.

    No group is gathered in one task.  A quantile sketch of bounded size
    brackets each target rank (``percentile_targets``, or ``stats`` when
    the caller already has it); one aggregation then counts, per group and
    percentile, the values below the bracket and the distinct values inside
    it (about 8 × n / accuracy of them), and only those are ranked exactly.
    A bracket reaches three sketch errors to either side.  In a group of fewer
    than ``accuracy`` values that is less than the two ranks interpolation
    needs, so there the bracket is the whole group.  A miss would be an
    error, not a guess.  Output: ``keys`` plus ``_p``, an
    array with one value per ``ps``.
    """
    st = stats if stats is not None else percentile_targets(values, keys, value, ps, accuracy)
    few = F.col("_n") < accuracy
    targets = st.select(*keys, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(p).alias("_pv"),
                 F.when(few, F.col("_min")).otherwise(F.col("_probe")[2 * i]).alias("_lo"),
                 F.when(few, F.col("_max")).otherwise(F.col("_probe")[2 * i + 1]).alias("_hi"))
        for i, p in enumerate(ps)])).alias("_t")).select(*keys, "_n", "_t.*")
    h = F.col("_pv") * (F.col("_n") - 1)
    targets = targets.select(*keys, "_i", "_lo", "_hi", h.alias("_h"),
                             F.floor(h).alias("_r1"), F.ceil(h).alias("_r2"))
    v = F.col(value)
    below = v < F.col("_lo")
    counted = (values.select(*keys, value).join(targets, keys)
               .filter(v <= F.col("_hi"))
               .groupBy(*keys, "_i", "_h", "_r1", "_r2", below.alias("_below"),
                        F.when(~below, v).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*keys, "_i").orderBy(F.col("_below").desc(), "_v")
         .rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_end", F.sum("_c").over(w) - 1)
    picked = ranked.groupBy(*keys, "_i", "_h", "_r1", "_r2").agg(
        F.min(F.when(F.col("_end") >= F.col("_r1"), F.col("_v"))).alias("_v1"),
        F.min(F.when(F.col("_end") >= F.col("_r2"), F.col("_v"))).alias("_v2"),
        F.coalesce(F.sum(F.when(F.col("_below"), F.col("_c"))), F.lit(0)).alias("_nb"),
        F.max("_end").alias("_last"))
    ok = (F.col("_nb") <= F.col("_r1")) & (F.col("_r2") <= F.col("_last"))
    interp = F.col("_v1") + (F.col("_h") - F.col("_r1")) * (F.col("_v2") - F.col("_v1"))
    found = F.when(ok, interp).otherwise(F.raise_error(F.lit("percentile outside its bracket")).cast("double"))
    return (picked.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_i", found.alias("_x")))).alias("_xs"))
            .select(*keys, F.transform("_xs", lambda e: e["_x"]).alias("_p")))


def distribution(spend: DataFrame, q1: float = 25.0, q3: float = 75.0) -> DataFrame:
    """Count, total, mean, min, quartiles, median and max of money and items per scope.

    Percentiles are exact with linear interpolation at p × (n − 1), computed
    without gathering a scope's buyers in one task (``exact_percentiles``);
    the plain aggregates ride on the same pass as the percentile sketch.
    The per-buyer values are read twice, so they are checkpointed once to
    the shared checkpoint folder (one row per buyer, scope and measure).
    """
    checkpoint_dir(spend.sparkSession)
    long = spend.select(*SCOPE_KEYS, "id", F.explode(F.array(
        F.struct(F.lit(labels.MONEY_SPENT).alias("type"), F.col("money").cast("double").alias("v")),
        F.struct(F.lit(labels.ITEMS_BOUGHT).alias("type"), F.col("item").cast("double").alias("v")),
    )).alias("_m")).select(*SCOPE_KEYS, "id", "_m.type", "_m.v").checkpoint()
    keys = SCOPE_KEYS + ["type"]
    ps = [q1 / 100.0, 0.5, q3 / 100.0]
    stats = percentile_targets(long, keys, "v", ps, extra=[
        F.count("id").alias("cnt_id"), F.sum("v").alias("total"), F.avg("v").alias("avg"),
        F.min("v").alias("min"), F.max("v").alias("max")])
    pct = exact_percentiles(long.filter(F.col("v").isNotNull()), keys, "v", ps, stats=stats)
    return stats.join(pct, keys, "left").select(
        *SCOPE_KEYS, "type", "cnt_id", "total", "avg", "min",
        F.col("_p")[0].alias("q1"), F.col("_p")[1].alias("median"), F.col("_p")[2].alias("q3"), "max")


def breakdown(items: DataFrame, requests: DataFrame, per_year: bool = False) -> DataFrame:
    """Money and item shares per scope by category, by market and in total.

    A share is the group's value / the largest value of the same request and
    cate × 100 (across years, or within the year with ``per_year``); a zero
    largest gives null.
    """
    s = scoped_items(items, requests, ["name_market", "category4"])
    by_cat = F.when(F.col("cate") == "cate0", F.col("category1")).otherwise(F.col("category4"))
    cat_name = F.when(F.col("cate") == "cate0", F.lit("_c1")).otherwise(F.lit("_c4"))
    groups = F.array(
        F.struct(F.concat(F.col("cate"), cat_name).alias("g"), by_cat.alias("word")),
        F.struct(F.concat(F.col("cate"), F.lit("_market")).alias("g"), F.col("name_market").alias("word")),
        F.struct(F.concat(F.col("cate"), F.lit("_total")).alias("g"), F.lit(labels.ALL).alias("word")),
    )
    tagged = s.select("request_id", "year", "month", "money", "item", F.explode(groups).alias("_g"))
    agg = (tagged.groupBy("request_id", "year", "month", F.col("_g.g").alias("cate"),
                          F.col("_g.word").alias("word"))
           .agg(F.sum("money").alias("money"), F.sum("item").alias("item")))
    w = Window.partitionBy("request_id", "cate", *(["year"] if per_year else []))

    def share(c):
        top = F.max(c).over(w)
        return F.when(top != 0, F.col(c) / top * 100)
    return agg.select("request_id", "year", "month", "cate", "word",
                      "money", share("money").alias("share_money"),
                      "item", share("item").alias("share_item"))


def render_report(fun: DataFrame, dist: DataFrame, brk: DataFrame, units: dict) -> DataFrame:
    """One JSON document per request with the three formatted sections."""
    person, money, item, pct = (units["person"], units["money_kr"], units["item"], units["percent"])
    s1 = fun.select(
        "request_id", F.struct(
            "year", "month", "cate", "label",
            format_quantity("buyers", person).alias("id"), format_ratio("per_id", pct).alias("per_id"),
            format_quantity("money", money).alias("money"), format_ratio("per_money", pct).alias("per_money"),
            format_quantity("item", item).alias("item"), format_ratio("per_item", pct).alias("per_item"),
        ).alias("row"))
    unit = F.when(F.col("type") == labels.MONEY_SPENT, F.lit(money)).otherwise(F.lit(item))

    def q(c):
        return F.when(F.col(c).isNotNull(), F.concat(F.format_number(F.col(c).cast("long"), 0), unit))
    s2 = dist.select("request_id", F.struct(
        "year", "month", "cate", "label", "type", format_quantity("cnt_id", person).alias("cnt_id"),
        *[q(c).alias(c) for c in ["total", "avg", "min", "q1", "median", "q3", "max"]]).alias("row"))
    s3 = brk.select("request_id", F.struct(
        "year", "month", "cate", "word",
        format_quantity("money", money).alias("money"),
        format_share("word", "share_money", pct).alias("word_per_money"),
        format_quantity("item", item).alias("item"),
        format_share("word", "share_item", pct).alias("word_per_item")).alias("row"))

    def section(df, name):
        return df.groupBy("request_id").agg(F.array_sort(F.collect_list("row")).alias(name))
    req_ids = fun.select("request_id").unionByName(s3.select("request_id")).distinct()
    doc = (req_ids.join(section(s1, "shopping_section1"), "request_id", "left")
           .join(section(s2, "shopping_section2"), "request_id", "left")
           .join(section(s3, "shopping_section3"), "request_id", "left"))
    empty = F.array()
    body = F.struct(F.struct(
        F.coalesce("shopping_section1", empty).alias("shopping_section1"),
        F.coalesce("shopping_section2", empty).alias("shopping_section2"),
        F.coalesce("shopping_section3", empty).alias("shopping_section3")).alias("data"))
    return doc.select("request_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("report_json"))
