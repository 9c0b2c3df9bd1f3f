"""Analyses over the cleaned shopping tables and the domain tables.

Each function is one declarative plan: aggregates combine on the map side,
distinct counts are planned by Spark as two-level aggregation, and windows
only run over already-aggregated rows or over groups bounded by one buyer's
months.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mydex import labels
from mydex.functions.columns import (is_cancel_status, month_of, number_or_null,
                                     parse_created, year_of)
from mydex.sources.lookups import BROADCAST_MAX_ROWS


def top_k(df: DataFrame, groups: list[str], order: list[Column], k: int,
          spread: Column | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (exact).

    Ranking runs twice: first inside (group, hash bucket of ``spread``) and
    then over the at most k × buckets survivors of each group, so a group
    with millions of rows never sorts in one task.
    """
    if spread is not None:
        b = F.pmod(F.hash(spread), F.lit(buckets))
        first = Window.partitionBy(*groups, b).orderBy(*order)
        df = df.withColumn("_r0", F.row_number().over(first)).filter(F.col("_r0") <= k).drop("_r0")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def month_totals(orders: DataFrame) -> DataFrame:
    """Buyer-month subtotal rows of the order table."""
    return orders.filter(F.col("name_market") == labels.MONTH_TOTAL)


def category_month_summary(items: DataFrame) -> DataFrame:
    return (items.groupBy("proposal", "year", "month", "category1", "category2")
            .agg(F.count_distinct("id").alias("buyers"), F.sum("cost").alias("money"),
                 F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty")))


def market_share_by_month(items: DataFrame) -> DataFrame:
    g = (items.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
         .groupBy("proposal", "year", "month", "name_market")
         .agg(F.sum("cost").alias("money"), F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("proposal", "year", "month")
    total_m, total_l = F.sum("money").over(w), F.sum("lines").over(w)
    return g.select("proposal", "year", "month", "name_market", "money", "lines",
                    F.when(total_m != 0, F.col("money") / total_m * 100).alias("share_money"),
                    F.when(total_l != 0, F.col("lines") / total_l * 100).alias("share_lines"))


def cancellation_rate_by_market(lines: DataFrame) -> DataFrame:
    cancelled = is_cancel_status("status") | F.coalesce(F.col("status") == labels.CANCEL, F.lit(False))
    g = (lines.filter(F.col("date").isNotNull())
         .groupBy("name_market", year_of("date").alias("year"), month_of("date").alias("month"))
         .agg(F.count(F.lit(1)).alias("lines"), F.count_if(cancelled).alias("cancelled")))
    return g.withColumn("rate", F.col("cancelled") / F.col("lines"))


def buyer_month_over_month(orders: DataFrame) -> DataFrame:
    """Each buyer-month payment next to the buyer's previous active month."""
    m = month_totals(orders).select("proposal", "id", "year", "month", F.col("o_payment").alias("paid"))
    w = Window.partitionBy("proposal", "id").orderBy("year", "month")
    return (m.withColumn("prev_year", F.lag("year").over(w))
            .withColumn("prev_month", F.lag("month").over(w))
            .withColumn("prev_paid", F.lag("paid").over(w))
            .withColumn("change", F.col("paid") - F.col("prev_paid")))


def buyer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort active N months later."""
    m = (month_totals(orders)
         .filter(F.col("year").rlike("^[0-9]+$") & F.col("month").rlike("^(0[1-9]|1[0-2])$"))
         .select("proposal", "id", "year", "month").distinct())
    first = Window.partitionBy("proposal", "id")
    c = m.withColumn("_cohort", F.min(F.struct("year", "month")).over(first))
    c = c.select("proposal", "id", F.col("_cohort.year").alias("cohort_year"),
                 F.col("_cohort.month").alias("cohort_month"),
                 (12 * (F.col("year").cast("int") - F.col("_cohort.year").cast("int"))
                  + F.col("month").cast("int") - F.col("_cohort.month").cast("int"))
                 .cast("int").alias("months_since"))
    active = (c.groupBy("proposal", "cohort_year", "cohort_month", "months_since")
              .agg(F.count_distinct("id").alias("active")))
    size = (c.filter(F.col("months_since") == 0)
            .groupBy("proposal", "cohort_year", "cohort_month")
            .agg(F.count_distinct("id").alias("cohort_size")))
    return (active.join(size, ["proposal", "cohort_year", "cohort_month"])
            .withColumn("rate", F.col("active") / F.col("cohort_size")))


def top_products_by_month(items: DataFrame, k: int = 10) -> DataFrame:
    g = (items.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("name").isNotNull())
         .groupBy("proposal", "year", "month", "name")
         .agg(F.sum("cost").alias("money"), F.count(F.lit(1)).alias("lines")))
    t = top_k(g, ["proposal", "year", "month"], [F.col("money").desc(), F.col("name").asc()], k,
              spread=F.col("name"))
    return t.select("proposal", "year", "month", "rank", "name", "money", "lines")


def top_buyers_by_month(orders: DataFrame, k: int = 10) -> DataFrame:
    m = month_totals(orders)
    t = top_k(m, ["proposal", "year", "month"], [F.col("o_payment").desc(), F.col("id").asc()], k,
              spread=F.col("id"))
    return t.select("proposal", "year", "month", "rank", "id", "o_payment", "cnt_order", "cnt_item")


def unclassified_products(items: DataFrame) -> DataFrame:
    return (items.filter(F.col("category1") == labels.UNCLASSIFIED)
            .groupBy("proposal", "name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("buyers"),
                 F.sum("cost").alias("money")))


def order_payment_mismatch(lines: DataFrame) -> DataFrame:
    """Orders whose payment differs from Σ line amounts + shipping − savings by over 0.5."""
    z = lines.fillna(0.0, subset=["o_payment", "o_shipping", "o_saved", "item_amount"])
    g = (z.groupBy("sub_id", "name_market", "order_number")
         .agg(F.sum("item_amount").alias("_items"),
              F.min_by(F.struct("o_payment", "o_shipping", "o_saved"), F.col("pos")).alias("_o")))
    expected = F.col("_items") + F.col("_o.o_shipping") - F.col("_o.o_saved")
    out = g.select("sub_id", "name_market", "order_number", F.col("_o.o_payment").alias("o_payment"),
                   expected.alias("expected"))
    out = out.withColumn("diff", F.col("o_payment") - F.col("expected"))
    return out.filter(F.abs("diff") > 0.5)


def cross_user_resubmissions(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("order_number").isNotNull())
            .groupBy("proposal", "name_market", "order_number")
            .agg(F.count_distinct("id").alias("users"), F.count_distinct("sub_id").alias("submissions"),
                 F.max("create_at").alias("newest_create_at"))
            .filter(F.col("users") >= 2))


def duplicate_deliveries(submissions: DataFrame) -> DataFrame:
    return (submissions.groupBy("sub_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"))
            .filter(F.col("copies") > 1))


def submission_latency(deliveries: DataFrame) -> DataFrame:
    created = parse_created(F.col("create_at"))
    delay_days = (F.unix_micros(F.col("received_at")) - F.unix_micros(created)) / 86_400_000_000.0
    return (deliveries.select(F.date_format("received_at", "yyyy-MM").alias("arrival_month"),
                              created.alias("_created"), delay_days.alias("_delay"))
            .groupBy("arrival_month")
            .agg(F.count(F.lit(1)).alias("submissions"),
                 F.count_if(F.col("_created").isNull()).alias("unparsed"),
                 F.count_if(F.col("_delay") > 7).alias("late"),
                 F.max("_delay").alias("max_delay_days")))


def app_install_popularity(profiles: DataFrame) -> DataFrame:
    with_apps = profiles.filter(F.col("user_installed_app").isNotNull())
    apps = (with_apps.select("user_ref", F.explode(F.split("user_installed_app", "/")).alias("app"))
            .filter(F.col("app") != ""))
    total = with_apps.agg(F.count_distinct("user_ref")).scalar()
    return (apps.groupBy("app").agg(F.count_distinct("user_ref").alias("users"))
            .withColumn("share", F.col("users") / total))


def region_gender_spend(items: DataFrame, profiles: DataFrame) -> DataFrame:
    p = profiles.select(F.col("user_ref").alias("id"), "user_region", "user_gender")
    return (items.join(p, "id", "left")
            .groupBy("user_region", "user_gender")
            .agg(F.count_distinct("id").alias("buyers"), F.sum("cost").alias("money"),
                 F.count(F.lit(1)).alias("lines")))


def buyer_market_loyalty(orders: DataFrame) -> DataFrame:
    """Each buyer's most-used market of a year and its share of what they paid.

    Most order rows win, then the larger payment, then the first name.  The
    share is null where nothing was paid.
    """
    own = orders.filter(~F.col("name_market").eqNullSafe(labels.MONTH_TOTAL)
                        & ~F.col("name_market").eqNullSafe(labels.LIFETIME_TOTAL))
    buyer = ["proposal", "id", "year"]
    markets = own.groupBy(*buyer, "name_market").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_payment").alias("paid"))
    rank = F.struct(-F.col("orders"), -F.coalesce("paid", F.lit(0.0)), "name_market")
    best = markets.groupBy(*buyer).agg(
        F.min_by(F.struct("name_market", "orders", "paid"), rank).alias("best"), F.sum("paid").alias("money"))
    return best.select(*buyer, "best.name_market", "best.orders", F.col("best.paid").alias("market_money"), "money",
                       F.when(F.col("money") != 0, F.col("best.paid") / F.col("money") * 100).alias("share"))


def checkup_infant_findings(findings: DataFrame) -> DataFrame:
    """Findings and users per result type and judgement; checkups without a finding do not count."""
    return (findings.filter(F.col("result_type").isNotNull()).groupBy("result_type", "judgement")
            .agg(F.count(F.lit(1)).alias("findings"), F.count_distinct("user_id").alias("users")))


def co_purchased_categories(items: DataFrame) -> DataFrame:
    """Unordered pairs of distinct top-level categories bought in one order.

    An order's category set is bounded by the number of top-level
    categories, so its pairs are few; they are built with array functions.
    """
    keys = ["proposal", "id", "order_number", "name_market"]
    cats = (items.filter(F.col("id").isNotNull() & F.col("order_number").isNotNull())
            .groupBy(*keys).agg(F.array_sort(F.collect_set("category1")).alias("_c")))
    pairs = F.flatten(F.transform("_c", lambda a, i: F.transform(
        F.slice("_c", i + 2, F.greatest(F.size("_c") - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    p = cats.select("id", F.explode(pairs).alias("_p"))
    return (p.groupBy(F.col("_p.category_a").alias("category_a"), F.col("_p.category_b").alias("category_b"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("id").alias("buyers")))


def repeat_purchases(items: DataFrame) -> DataFrame:
    return (items.filter(F.col("id").isNotNull() & F.col("name").isNotNull()
                         & F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("proposal", "id", "name")
            .agg(F.count_distinct("year", "month").alias("months"),
                 F.count(F.lit(1)).alias("lines"), F.sum("cost").alias("money"))
            .filter(F.col("months") >= 2))


def search_terms(search: DataFrame) -> DataFrame:
    """Search rows with a usable keyword: keyword_norm and the 'yyyy-MM' month."""
    norm = F.lower(F.trim(F.col("keyword")))
    head = F.substring("use_date", 1, 7)
    return (search.filter(F.col("keyword").isNotNull() & (F.trim(F.col("keyword")) != ""))
            .withColumn("keyword_norm", norm)
            .withColumn("month", F.when(head.rlike(r"^\d{4}-\d{2}$"), head)))


def search_keyword_trends(search: DataFrame) -> DataFrame:
    return (search_terms(search).groupBy("platform_name", "keyword_norm", "month")
            .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users")))


def search_to_purchase(search: DataFrame, kept_lines: DataFrame, days: int = 7) -> DataFrame:
    """Share of searches followed within ``days`` by a purchase whose name contains the keyword.

    Searches are reduced to (user, keyword, day) with a count and expanded
    to the days they can convert on.  "Name contains keyword" becomes an
    equi-join: each purchased name is cut into its substrings of the lengths
    that its buyer searched for, so only matching (keyword, day) keys meet
    and no search is paired with a purchase it does not match.  The work is
    linear in name length times the buyer's distinct keyword lengths.  Where
    the keywords of all users are few enough to be sent to the purchases,
    other substrings are dropped before they are moved.  The reduced searches
    are persisted, since four steps read them.
    """
    s = search_terms(search).filter(F.col("user_id").isNotNull())
    s = s.withColumn("_day", F.try_to_date(F.substring("use_date", 1, 10), "yyyy-MM-dd"))
    keys = (s.filter(F.col("_day").isNotNull())
            .groupBy(F.col("user_id").alias("_user"), "keyword_norm", "_day")
            .agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK))
    words = keys.select("keyword_norm").distinct()
    lengths = (keys.groupBy("_user")
               .agg(F.collect_set(F.length("keyword_norm")).alias("_lengths")))
    pdate = F.try_to_date(F.regexp_replace(F.substring("date", 1, 10), "[./]", "-"), "yyyy-MM-dd")
    buys = (kept_lines.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
            .select(F.col("id").alias("_user"), pdate.alias("_bday"), F.lower("name").alias("_name"))
            .filter(F.col("_bday").isNotNull()).distinct())
    name = F.col("_name")
    pieces = F.flatten(F.transform(
        F.filter("_lengths", lambda n: n <= F.length(name)),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(name) - n + 1),
                              lambda i: F.substring(name, i, n))))
    bought = buys.join(lengths, "_user").select("_user", "_bday", F.explode(pieces).alias("keyword_norm"))
    if words.count() <= BROADCAST_MAX_ROWS:
        bought = bought.join(F.broadcast(words), "keyword_norm", "left_semi")
    bought = bought.distinct()
    reach = keys.select("_user", "keyword_norm", "_day",
                        F.explode(F.sequence(F.col("_day"), F.date_add("_day", days))).alias("_bday"))
    hits = (reach.join(bought, ["_user", "keyword_norm", "_bday"], "left_semi")
            .select("_user", "keyword_norm", "_day").distinct()
            .withColumn("_hit", F.lit(True)))
    j = keys.join(hits, ["_user", "keyword_norm", "_day"], "left")
    return (j.groupBy("keyword_norm")
            .agg(F.sum("_n").alias("searches"),
                 F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("searches")))


def bank_monthly_cashflow(bank: DataFrame) -> DataFrame:
    t = F.col("transaction_time")
    head = F.substring(t, 1, 7)
    month = (F.when(t.rlike("^[0-9]+$"), F.date_format(F.timestamp_millis(t.try_cast("long")), "yyyy-MM"))
             .when(head.rlike(r"^\d{4}-\d{2}$"), head))
    return (bank.filter(F.col("data_category") == "Transactions")
            .groupBy("user_id", "transaction_currency", "transaction_type", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(number_or_null("transaction_amount")).alias("amount")))


def card_spend_by_store(card: DataFrame) -> DataFrame:
    store = F.regexp_replace("transaction_store_name", r"^[ \t]+|[ \t]+$", "")
    return (card.filter(F.col("data_category").isNotNull())
            .groupBy("user_id", F.nullif(store, F.lit("")).alias("store"))
            .agg(F.count(F.lit(1)).alias("approvals"),
                 F.sum(number_or_null("transaction_approved_amount_krw")).alias("krw"),
                 F.count_if(F.col("data_category") == "ForeignTransactions").alias("foreign")))


def card_foreign_share(card: DataFrame) -> DataFrame:
    krw = number_or_null("transaction_approved_amount_krw")
    g = (card.filter(F.col("data_category").isNotNull()).groupBy("user_id")
         .agg(F.sum(F.when(F.col("data_category") == "DomesticTransactions", krw)).alias("domestic_krw"),
              F.sum(F.when(F.col("data_category") == "ForeignTransactions", krw)).alias("foreign_krw")))
    total = F.col("domestic_krw") + F.col("foreign_krw")
    return g.withColumn("share", F.when(total != 0, F.col("foreign_krw") / total))


def stock_holdings_value(stock: DataFrame) -> DataFrame:
    return (stock.filter(F.col("data_category") == "Assets")
            .groupBy("user_id", "assets_currency")
            .agg(F.count(F.lit(1)).alias("holdings"),
                 F.sum(number_or_null("assets_purchase_amount")).alias("purchase"),
                 F.sum(number_or_null("assets_valuation_amount")).alias("valuation"))
            .withColumn("gain", F.col("valuation") - F.col("purchase")))


def insurance_coverage_summary(insurance: DataFrame) -> DataFrame:
    return (insurance.filter(F.col("coverage_name").isNotNull())
            .groupBy("user_id", "coverage_status")
            .agg(F.count(F.lit(1)).alias("coverages"),
                 F.count_distinct("contract_policy_number").alias("policies"),
                 F.sum(number_or_null("coverage_amount")).alias("amount")))


def medication_summary(medical: DataFrame) -> DataFrame:
    return (medical.filter(F.col("medicine_name").isNotNull())
            .groupBy("user_id", "medicine_name")
            .agg(F.count(F.lit(1)).alias("prescriptions"),
                 F.sum(number_or_null("medicine_medication_days")).alias("days"),
                 F.count_distinct("hospital_name").alias("hospitals")))


CHECKUP_METRICS = ["height", "weight", "bmi", "high_blood_pressure", "low_blood_pressure",
                   "fasting_blood_glucose", "total_cholesterol"]


def latest_checkup_metrics(general: DataFrame) -> DataFrame:
    """Each user's latest checkup preview: latest date, then newest export, then least bmi."""
    p = (general.filter((F.col("data_category") == "preview") & F.col("user_id").isNotNull()
                        & F.col("checkup_date").isNotNull())
         .withColumn("_d", F.regexp_replace("checkup_date", "[-./]", "")))
    best = p.groupBy("user_id").agg(F.max(F.struct("_d", "data_created")).alias("_best"))
    cand = p.join(best, "user_id").filter(
        (F.col("_d") == F.col("_best._d")) & F.col("data_created").eqNullSafe(F.col("_best.data_created")))
    pick = cand.groupBy("user_id").agg(F.min(F.struct(
        F.col("bmi").isNull().alias("_nb"), "bmi", "checkup_date",
        *[c for c in CHECKUP_METRICS if c != "bmi"])).alias("_r"))
    return pick.select("user_id", "_r.checkup_date", *[F.col(f"_r.{c}").alias(c) for c in CHECKUP_METRICS])


def approx_distinct(text: str, rsd: float) -> Column:
    """Estimated number of distinct non-null texts, for groupings with very many small groups.

    The sketch grows with the values it has seen, where that of
    ``approx_count_distinct`` has its full size from the first one on.  It
    passes over empty texts, so each text gets a letter in front.
    """
    lg_registers = ceil(2 * log2(1.04 / rsd))
    sketch = F.hll_sketch_agg(F.concat(F.lit("."), text), lg_registers)
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_distinct_buyers(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (items.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("id").isNotNull())
            .groupBy("year", "month", "category1")
            .agg(approx_distinct("id", rsd).alias("buyers_est")))


def approx_spend_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    ps = [0.25, 0.5, 0.75, 0.9, 0.99]
    g = (month_totals(orders).groupBy("year", "month")
         .agg(F.count(F.lit(1)).alias("buyers"),
              F.percentile_approx("o_payment", ps, accuracy).alias("_q")))
    return g.select("year", "month", "buyers",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])])


def approx_top_markets(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Markets with at least ``min_share`` of a month's lines.

    Per-(month, market) counts are exact: the aggregate has one row per
    market and month, far smaller than the lines, so no sketch is needed.
    """
    g = (lines.filter(F.col("date").isNotNull())
         .groupBy(year_of("date").alias("year"), month_of("date").alias("month"), "name_market")
         .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("year", "month")
    return (g.withColumn("_total", F.sum("_n").over(w))
            .filter(F.col("_n") >= F.col("_total") * min_share)
            .select("year", "month", "name_market", F.col("_n").cast("double").alias("lines_est")))


def approx_distinct_keywords(search: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (search_terms(search).groupBy("platform_name", "month")
            .agg(approx_distinct("keyword_norm", rsd).alias("keywords_est"),
                 approx_distinct("user_id", rsd).alias("users_est")))


def quarantine_unidentified(envelopes: DataFrame) -> DataFrame:
    """Per envelope, only its records with no identifier or an unknown scheme.

    Groups that end up empty are dropped; an export whose only element is a
    list holding a profile record keeps one leading empty group.
    """
    known = F.array(*[F.lit(s) for s in labels.KNOWN_SCHEMES])

    def unknown(r):
        s = F.get_json_object(r, "$.identifier.scheme")
        return s.isNull() | ~F.array_contains(known, s)
    lists = F.filter("groups", lambda g: g.isNotNull())
    kept = F.filter(F.transform(lists, lambda g: F.filter(g, unknown)), lambda g: F.size(g) > 0)
    only = F.get(F.col("groups"), 0)
    lead = ((F.size("groups") == 1) & only.isNotNull()
            & F.exists(F.coalesce(only, F.array().cast("array<string>")),
                       lambda r: F.get_json_object(r, "$.identifier.scheme") == "UserInfo"))
    groups = F.when(lead, F.concat(F.array(F.array().cast("array<string>")), kept)).otherwise(kept)
    out = envelopes.select("sub_id", F.col("user_ref").alias("id"), "create_at", groups.alias("groups"))
    out = out.withColumn("n_records", F.aggregate("groups", F.lit(0), lambda acc, g: acc + F.size(g)))
    return out.filter(F.size("groups") > 0)
