"""What is known of one user across all domains: net worth and a timeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mydex.functions.columns import number_or_null, parse_created


def _amounts(currency: str, cash: list[str], holdings: list[str], debt: list[str]) -> Column:
    """One row's currency and its three amounts; null and text that is no number count as 0."""
    def total(columns):
        return reduce(Column.__add__, [F.coalesce(number_or_null(c), F.lit(0.0)) for c in columns], F.lit(0.0))
    return F.struct(F.upper(currency).alias("currency"), total(cash).alias("cash"),
                    total(holdings).alias("holdings"), total(debt).alias("debt"))


def _account_rows(df: DataFrame, kind: str, amounts: Column) -> DataFrame:
    return (df.filter((F.col("user_id") != "") & (F.col("account_number") != ""))
            .select("user_id", F.lit(kind).alias("kind"), "account_company_code", "account_number",
                    "delivery", "data_created", amounts.alias("_a")))


def user_net_worth(bank: DataFrame, stock: DataFrame) -> DataFrame:
    """Cash, holdings and debt per user and currency, from each account's newest delivery.

    ``bank`` and ``stock`` are the flattened tables with their ``delivery``.
    Rows are first summed per account, delivery and currency, so an account
    sent many times is one short list per delivery when the newest is picked.
    """
    b = _account_rows(bank, "bank", F.when(F.col("data_category") == "Details", _amounts(
        "details_currency", ["details_balance"], [], [])))
    s = _account_rows(stock, "stock", F.when(F.col("data_category") == "Basics", _amounts(
        "basics_currency", ["basics_deposit"], [], ["basics_credit_loan_amount", "basics_mortgage_amount"]))
        .when(F.col("data_category") == "Assets", _amounts(
            "assets_currency", [], ["assets_valuation_amount"], [])))
    account = ["user_id", "kind", "account_company_code", "account_number"]
    sums = [F.sum(f"_a.{c}").alias(c) for c in ("cash", "holdings", "debt")]
    per_currency = (b.unionByName(s)
                    .groupBy(*account, "delivery", "data_created", F.col("_a").isNotNull().alias("_counts"),
                             F.col("_a.currency").alias("currency")).agg(*sums))
    entry = F.when(F.col("_counts"), F.struct("currency", "cash", "holdings", "debt"))
    created = parse_created("data_created")
    newest = (per_currency.groupBy(*account, "delivery", "data_created").agg(F.collect_list(entry).alias("_entries"))
              .groupBy(*account).agg(F.max_by("_entries", F.struct(
                  created.isNotNull(), created, "delivery")).alias("_entries")))
    return (newest.select("user_id", F.inline("_entries"))
            .groupBy("user_id", "currency")
            .agg(*[F.sum(c).alias(c) for c in ("cash", "holdings", "debt")])
            .withColumn("net", F.col("cash") + F.col("holdings") - F.col("debt")))


def event_day(text: str) -> Column:
    """The day of a date or time text; null when it is in none of the forms that the exports use.

    Read are year, month and day parted by '-', '.' or '/' (a time may
    follow), the same as eight digits, and 13 digits as epoch milliseconds.
    """
    c = F.col(text)
    parted = F.regexp_extract(c, r"(?s)^(\d{4}([-./])\d{2}\2\d{2})(?:[ T].*)?$", 1)
    return (F.when(c.rlike(r"^\d{13}$"), F.to_date(F.timestamp_millis(c.try_cast("bigint"))))
            .when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))
            .otherwise(F.try_to_date(F.translate(parted, "./", "--"), "yyyy-MM-dd")))


def events(table: DataFrame, kind: str, date: str, title: str, amount: str | None = None) -> DataFrame:
    """Dated rows of one flattened table in the shape of the timeline."""
    value = number_or_null(amount) if amount else F.lit(None).cast("double")
    return (table.filter(F.col("user_id") != "")
            .select("user_id", event_day(date).alias("day"), F.lit(kind).alias("kind"),
                    F.col(title).alias("title"), value.alias("amount"))
            .filter(F.col("day").isNotNull()))


def user_timeline(timeline: DataFrame) -> DataFrame:
    """Add ``gap_days``, the days since the user's latest earlier day with an event.

    Gaps are taken between a user's distinct days, of which there are few
    however many events a user has.
    """
    days = timeline.select("user_id", "day").distinct()
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    return (timeline.join(days.withColumn("gap_days", gap), ["user_id", "day"])
            .select("user_id", "day", "kind", "title", "amount", "gap_days"))


def bank_balance_history(bank: DataFrame) -> DataFrame:
    """Per user, currency and month: the accounts seen so far and the sum of their latest balances.

    Takes flattened bank rows.  An account counts from the month of its first
    transaction to the last month in which its user has one in any currency.
    Transactions are brought down to one balance per account and month first;
    of several at one moment the greatest balance counts.
    """
    t = F.col("transaction_time")
    time = (F.when(t.rlike(r"^\d{13}$"), F.timestamp_millis(t.try_cast("long")))
            .when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
    account = ["user_id", "account_company_code", "account_number", "currency"]
    ends = (bank.filter((F.col("data_category") == "Transactions") & (F.col("user_id") != "") & (F.col("account_number") != ""))
            .select(*account[:3], F.upper("transaction_currency").alias("currency"), time.alias("time"),
                    number_or_null("transaction_balance").alias("balance"))
            .filter(F.col("time").isNotNull() & F.col("balance").isNotNull())
            .groupBy(*account, F.to_date(F.date_trunc("month", "time")).alias("from"))
            .agg(F.max(F.struct("time", "balance")).alias("last")))
    until = ends.groupBy("user_id").agg(F.max("from").alias("until"))
    following = F.add_months(F.lead("from").over(Window.partitionBy(*account).orderBy("from")), -1)
    months = F.explode(F.expr("sequence(from, to, interval 1 month)"))
    return (ends.withColumn("_to", following).join(until, "user_id")
            .withColumn("to", F.coalesce("_to", "until"))
            .select("user_id", "currency", months.alias("month"), F.col("last.balance").alias("balance"))
            .groupBy("user_id", "currency", F.date_format("month", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").alias("balance")))
