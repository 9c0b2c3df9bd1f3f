"""Convert jobs: flatten envelopes into the domain tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mydex.operators import domains, envelopes, profiles
from mydex.session import scratch_path
from mydex.sources import tables

log = logging.getLogger(__name__)


def envelope_records(deliveries: DataFrame, with_stem: bool = False) -> DataFrame:
    """Records of valid envelopes with the envelope's profile (and stem on request)."""
    env = profiles.with_profile(envelopes.valid_envelopes(deliveries, number_text=True))
    keep = ["sub_id", "user_ref", "create_at", "profile"] + (["stem"] if with_stem else [])
    return envelopes.records(env, keep=keep)


def records_of(spark: SparkSession, tables_dir: str, with_stem: bool = False) -> DataFrame:
    """Records of valid, distinct envelopes with the envelope's profile."""
    return envelope_records(tables.read_deliveries(spark, tables_dir), with_stem)


def domain_table(spark: SparkSession, tables_dir: str, data_type: str) -> DataFrame:
    """One domain table; only payloads that may hold its records are read."""
    wanted = envelopes.may_hold(F.col("payload"), domains.TABLE_SCHEMES[data_type])
    return domains.FLATTENERS[data_type](envelope_records(tables.read_deliveries(spark, tables_dir).filter(wanted)))


def convert_open_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "OpenMarket")


def convert_search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "KeywordEngine")


def convert_medical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "MedicalRecord")


def convert_checkup_general(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "MedicalCheckup_general")


def convert_checkup_infant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "MedicalCheckup_infant")


def convert_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "FPStock")


def convert_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "FPBank")


def convert_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "FPCard_account_transaction")


def convert_insurance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return domain_table(spark, tables_dir, "FPInsurance")


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.user_profiles(envelopes.valid_envelopes(tables.read_deliveries(spark, tables_dir)))


def latest_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.latest_user_profile(envelopes.valid_envelopes(tables.read_deliveries(spark, tables_dir)))


def parse_submissions(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validation summary of each distinct delivery.

    Deliveries that cannot be read are written as JSON Lines with the reason
    to ``quarantine_dir`` (by default under the checkpoint folder).
    """
    deliveries = tables.read_deliveries(spark, tables_dir)
    envelopes.quarantined_payloads(deliveries).write.mode("append").json(
        quarantine_dir or scratch_path(spark, "invalid-payloads"))
    counts = envelopes.delivery_counts(tables.read_submissions(spark, tables_dir)).first()
    log.info("%d deliveries, %d distinct", counts["delivered"], counts["distinct_sub_ids"])
    return envelopes.parse_submissions(deliveries)
