"""Jobs that gather one user's data across domains."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.operators import domains, users
from mydex.plans.convert import records_of
from mydex.session import scratch_path


def _stored_records(spark: SparkSession, tables_dir: str, schemes: list[str]) -> DataFrame:
    """Records of some schemes, written once so that several flatteners read them without parsing payloads again."""
    path = scratch_path(spark, "records")
    (records_of(spark, tables_dir).filter(F.col("scheme").isin(*schemes))
     .withColumn("delivery", F.col("sub_id")).write.partitionBy("scheme").parquet(path))
    return spark.read.parquet(path)


def user_net_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's cash, holdings and debt per currency, from the newest state of every account."""
    records = _stored_records(spark, tables_dir, ["FPBank", "FPBankAccount", "FPStock", "FPStockAccount"])
    return users.user_net_worth(domains.bank(records), domains.stock(records))


def bank_balance_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's total bank balance at the end of every month."""
    return users.bank_balance_history(domains.bank(records_of(spark, tables_dir)))


def user_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, searches, medicines, bank transactions and card approvals of each user by day."""
    records = _stored_records(spark, tables_dir, ["OpenMarket", "KeywordEngine", "MedicalRecord", "FPBank",
                                                  "FPBankAccount", "FPCard", "FPCardAccount"])
    orders = domains.open_market(records).filter(F.col("details_unit_name").isNotNull())
    transactions = domains.bank(records).filter(F.col("data_category") == "Transactions")
    return users.user_timeline(reduce(DataFrame.unionByName, [
        users.events(orders, "order", "order_date", "details_unit_name", "details_unit_amount"),
        users.events(domains.search_keywords(records), "search", "use_date", "keyword"),
        users.events(domains.medical_records(records), "medicine", "medicine_treatment_date", "medicine_name"),
        users.events(transactions, "bank", "transaction_time", "transaction_memo", "transaction_amount"),
        users.events(domains.card(records), "card", "transaction_approved_time", "transaction_store_name",
                     "transaction_approved_amount_krw")]))
