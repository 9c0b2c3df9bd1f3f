"""Analysis jobs over the shopping marts, the raw lines and the domain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mydex.operators import analytics as A
from mydex.operators import domains, envelopes, marts, profiles
from mydex.plans.convert import envelope_records, records_of
from mydex.plans.shopping import envelopes_of, items_of, kept_lines_of, lines_of, stages_of
from mydex.session import scratch_path
from mydex.sources import tables
from mydex.sources.exports import append_quarantine


def _orders(spark, tables_dir):
    return marts.shopping_order_table(kept_lines_of(spark, tables_dir))


def _profiles(spark, tables_dir):
    return profiles.latest_user_profile(envelopes_of(spark, tables_dir))


def _domain(spark, tables_dir, data_type):
    return domains.FLATTENERS[data_type](records_of(spark, tables_dir))


def category_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_month_summary(items_of(spark, tables_dir))


def market_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_share_by_month(items_of(spark, tables_dir))


def cancellation_rate_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cancellation_rate_by_market(lines_of(spark, tables_dir))


def buyer_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.buyer_month_over_month(_orders(spark, tables_dir))


def buyer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.buyer_cohort_retention(_orders(spark, tables_dir))


def top_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_products_by_month(items_of(spark, tables_dir))


def top_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_buyers_by_month(_orders(spark, tables_dir))


def unclassified_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unclassified_products(items_of(spark, tables_dir))


def order_payment_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_payment_mismatch(lines_of(spark, tables_dir))


def cross_user_resubmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cross_user_resubmissions(lines_of(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_deliveries(tables.read_submissions(spark, tables_dir))


def submission_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.submission_latency(tables.read_deliveries(spark, tables_dir))


def app_install_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.app_install_popularity(_profiles(spark, tables_dir))


def region_gender_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.region_gender_spend(items_of(spark, tables_dir), _profiles(spark, tables_dir))


def co_purchased_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.co_purchased_categories(items_of(spark, tables_dir))


def repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_purchases(items_of(spark, tables_dir))


def search_keyword_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.search_keyword_trends(_domain(spark, tables_dir, "KeywordEngine"))


def search_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.search_to_purchase(_domain(spark, tables_dir, "KeywordEngine"),
                                stages_of(spark, tables_dir)["kept_lines"])


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users each combination of profile attributes would single out."""
    return profiles.reidentification_risk(_profiles(spark, tables_dir))


def bank_monthly_cashflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bank_monthly_cashflow(_domain(spark, tables_dir, "FPBank"))


def card_spend_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_spend_by_store(_domain(spark, tables_dir, "FPCard_account_transaction"))


def card_foreign_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.card_foreign_share(_domain(spark, tables_dir, "FPCard_account_transaction"))


def stock_holdings_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.stock_holdings_value(_domain(spark, tables_dir, "FPStock"))


def insurance_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.insurance_coverage_summary(_domain(spark, tables_dir, "FPInsurance"))


def medication_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.medication_summary(_domain(spark, tables_dir, "MedicalRecord"))


def latest_checkup_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_checkup_metrics(_domain(spark, tables_dir, "MedicalCheckup_general"))


def buyer_market_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.buyer_market_loyalty(_orders(spark, tables_dir))


def checkup_infant_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring infant checkup findings, over current and archived submissions."""
    both = tables.read_all_deliveries(spark, tables_dir)
    return A.checkup_infant_findings(domains.FLATTENERS["MedicalCheckup_infant"](envelope_records(both)))


def quarantine_unidentified(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Envelopes reduced to records of no known scheme.

    They are also appended as JSON Lines to ``quarantine_dir`` (by default
    under the checkpoint folder).
    """
    found = A.quarantine_unidentified(envelopes_of(spark, tables_dir))
    append_quarantine(found, quarantine_dir or scratch_path(spark, "unidentified"))
    return found


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_buyers(items_of(spark, tables_dir))


def approx_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_spend_quantiles(_orders(spark, tables_dir))


def approx_top_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_top_markets(lines_of(spark, tables_dir))


def approx_distinct_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_keywords(_domain(spark, tables_dir, "KeywordEngine"))


def scheme_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes.scheme_inventory(envelopes_of(spark, tables_dir))
