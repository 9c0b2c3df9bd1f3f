"""Flattening of records into the nine domain tables.

Each domain is declared as field maps (output column ← JSON key) per level
of nesting.  A record is parsed once with a schema generated from its maps;
levels are unnested with ``explode``/``explode_outer`` and sibling arrays
are *stacked* (each turned into one tagged struct type, concatenated and
exploded once), never crossed.  All leaves are read as text, so numbers keep
their JSON text and booleans become 'true'/'false'.  Every step is row-local:
flattening never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mydex.functions.columns import blank_to_null, category_levels, scrub_text
from mydex.operators.profiles import PROFILE_COLUMNS

BASE_COLUMNS = ["data_type", "data_created", "user_id"]

# ---------------------------------------------------------------- field maps
# Each map lists (output column, JSON key) in output order.

MARKET = [("open_market_type", "openMarketType"), ("open_market_name", "name"),
          ("is_connected", "isConnected")]
MARKET_ORDER = [("order_market_type", "openMarketType"), ("order_number", "orderNumber"),
                ("order_date", "date"), ("order_payment_total", "paymentAmount"),
                ("order_shipping_cost", "shippingCost"), ("order_saved_amount", "savedAmount"),
                ("order_amount", "amount")]
MARKET_DETAIL = [("details_status", "status"), ("details_is_cancelled", "isCancelled"),
                 ("details_unit_price", "unitAmount"), ("details_unit_qty", "count"),
                 ("details_unit_amount", "amount"), ("details_unit_name", "name"),
                 ("details_unit_option", "option")]

SEARCH = [("platform_type", "keywordType"), ("platform_name", "name"), ("is_connected", "isConnected")]
SEARCH_KEYWORD = [("use_date", "dateTime"), ("keyword", "name"), ("image_url", "image"),
                  ("engine_type", "keywordType"), ("service_type", "mainType"), ("use_type", "subType")]

MEDICAL = [("patient_type", "type"), ("treatment_type", "treatmentType"),
           ("treatment_start_date", "treatmentStartDate"), ("hospital_name", "hospital"),
           ("visit_days", "visitDays"), ("num_medications", "numberOfMedications"),
           ("num_prescriptions", "numberOfPrescriptions")]
MEDICINE = [("medicine_treatment_type", "treatmentType"), ("medicine_treatment_date", "treatmentDate"),
            ("medicine_medication_days", "medicationDays"), ("medicine_effect", "medicineEffect"),
            ("medicine_name", "medicineName"), ("medicine_num_prescriptions", "numberOfPrescriptions")]

CHECKUP_REFERENCE = [
    ("category_type", "type"), ("height", "height"), ("weight", "weight"), ("waist", "waist"),
    ("bmi", "bmi"), ("sight", "sight"), ("hearing", "hearing"), ("blood_pressure", "bloodPressure"),
    ("total_cholesterol", "totalCholesterol"), ("hdl_cholesterol", "hdlCholesterol"),
    ("ldl_cholesterol", "ldlCholesterol"), ("hemoglobin", "hemoglobin"),
    ("fasting_blood_glucose", "fastingBloodGlucose"), ("urinary_protein", "urinaryProtein"),
    ("triglyceride", "triglyceride"), ("serum_creatinine", "serumCreatinine"), ("gfr", "gfr"),
    ("ast", "ast"), ("alt", "alt"), ("ygpt", "ygpt"), ("tb_chest_disease", "tbChestDisease"),
    ("osteoporosis", "osteoporosis")]
CHECKUP_PREVIEW = [
    ("checkup_date", "checkupDate"), ("checkup_place", "checkupPlace"), ("height", "height"),
    ("weight", "weight"), ("waist", "waist"), ("bmi", "bmi"), ("left_sight", "leftSight"),
    ("right_sight", "rightSight"), ("left_hearing", "leftHearing"), ("right_hearing", "rightHearing"),
    ("high_blood_pressure", "highBloodPressure"), ("low_blood_pressure", "lowBloodPressure"),
    ("total_cholesterol", "totalCholesterol"), ("hdl_cholesterol", "hdlCholesterol"),
    ("ldl_cholesterol", "ldlCholesterol"), ("hemoglobin", "hemoglobin"),
    ("fasting_blood_glucose", "fastingBloodGlucose"), ("urinary_protein", "urinaryProtein"),
    ("triglyceride", "triglyceride"), ("serum_creatinine", "serumCreatinine"), ("gfr", "gfr"),
    ("ast", "ast"), ("alt", "alt"), ("ygpt", "ygpt"), ("tb_chest_disease", "tbChestDisease"),
    ("osteoporosis", "osteoporosis"), ("judgement", "judgement")]
CHECKUP_RESULT = [
    ("checkup_date", "checkupDate"), ("target_type", "type"), ("checkup_type", "checkupType"),
    ("organization", "organization"), ("question_info", "questionInfo"), ("opinion", "opinion"),
    ("original_data", "originalData")]
INFANT_CHECKUP = [
    ("checkup_target", "checkupTarget"), ("resident_id", "residentID"), ("doctor_name", "doctor"),
    ("license_number", "licenseNumber"), ("nursing_symbol", "nursingSymbol"),
    ("document_title", "documentTitle"), ("issue_number", "issueNumber"), ("issue_type", "type"),
    ("issue_purpose", "purpose"), ("sight_questionnaire", "sightQuestionnaire"),
    ("sight_chart", "sightChart"), ("sight_test", "sightTest"), ("left_sight", "leftSight"),
    ("right_sight", "rightSight"), ("hearing_questionnaire", "hearingQuestionnaire"),
    ("development_evaluation_name", "developmentEvaluationName"),
    ("development_evaluation_result", "developmentEvaluationResult"),
    ("oral_health_awareness", "healthAwareness"), ("oral_problem_history", "problemHistory"),
    ("oral_problematic_habit1", "problematicHabit1"), ("oral_problematic_habit2", "problematicHabit2"),
    ("oral_problematic_habit3", "problematicHabit3"), ("oral_condition", "condition"),
    ("oral_restored_teeth", "restoredTeeth"), ("oral_caries", "caries"),
    ("oral_risky_caries", "riskyCaries"), ("oral_proximal_caries", "proximalCaries"),
    ("oral_plague", "plague"), ("oral_hygiene", "hygieneTest"), ("oral_analysis", "resultAnalysis"),
    ("oral_etc", "etcOpinion"), ("total_judgement", "totalJudgement")]
INFANT_FINDING = [("item", "item"), ("result", "result"), ("judgement", "judgement"),
                  ("reference", "reference"), ("remark", "remark")]
# Infant finding arrays and the result_type each is tagged with.
INFANT_FINDING_ARRAYS = [("physicalOpinions", "opinions"), ("physicalExaminations", "examinations"),
                         ("healthEducations", "educations"), ("guides", "guides"), ("actions", "actions")]
INFANT_CHECKUP_ARRAYS = ["infantMedicalCheckups", "infantDentalCheckups"]

INSTITUTION = [("company_code", "companyCode"), ("company_name", "companyName"),
               ("is_connected", "isConnected"), ("timestamp", "timestamp")]
STOCK_ACCOUNT = [
    ("is_connected", "isConnected"), ("account_company_code", "companyCode"),
    ("account_company_name", "companyName"), ("account_number", "accountNumber"),
    ("account_name", "accountName"), ("account_type", "accountType"),
    ("account_issue_date", "issueDate"), ("account_base_date", "baseDate"),
    ("account_is_tax_benefits", "isTaxBenefits"), ("account_search_date", "searchDate"),
    ("account_timestamp", "timestamp")]
STOCK_BASICS = [("basics_deposit", "deposit"), ("basics_currency", "currency"),
                ("basics_credit_loan_amount", "creditLoanAmount"),
                ("basics_mortgage_amount", "mortgageAmount"), ("basics_timestamp", "timestamp")]
STOCK_ASSETS = [("assets_product_type", "productType"), ("assets_product_type_detail", "productTypeDetail"),
                ("assets_product_code", "productCode"), ("assets_product_name", "productName"),
                ("assets_credit_type", "creditType"), ("assets_quantity", "quantity"),
                ("assets_purchase_amount", "purchaseAmount"), ("assets_valuation_amount", "valuationAmount"),
                ("assets_currency", "currency"), ("assets_timestamp", "timestamp")]
BANK_ACCOUNT = [
    ("account_company_code", "companyCode"), ("account_company_name", "companyName"),
    ("account_number", "accountNumber"), ("account_name", "accountName"),
    ("account_type", "accountType"), ("account_status", "accountStatus"),
    ("account_is_minus", "isMinus"), ("account_is_foreign_deposit", "isForeignDeposit"),
    ("account_is_trans_memo_agreed", "isTransMemoAgreed"), ("account_search_date", "searchDate"),
    ("account_timestamp", "timestamp")]
BANK_BASICS = [("basics_saving_type", "savingType"), ("basics_issue_date", "issueDate"),
               ("basics_expire_date", "expireDate"), ("basics_currency", "currency"),
               ("basics_timestamp", "timestamp")]
BANK_DETAILS = [("details_balance", "balance"), ("details_withdraw_amount", "withdrawAmount"),
                ("details_offered_rate", "offeredRate"), ("details_latest_round", "latestRound"),
                ("details_currency", "currency"), ("details_timestamp", "timestamp")]
BANK_TRANSACTIONS = [("transaction_time", "transactionTime"), ("transaction_number", "transactionNumber"),
                     ("transaction_type", "transactionType"), ("transaction_class", "transactionClass"),
                     ("transaction_amount", "amount"), ("transaction_balance", "balance"),
                     ("transaction_memo", "memo"), ("transaction_currency", "currency")]
CARD_ACCOUNT = [
    ("account_company_code", "companyCode"), ("account_company_name", "companyName"),
    ("account_card_id", "cardId"), ("account_card_number", "cardNumber"),
    ("account_card_name", "cardName"), ("account_card_type", "cardType"),
    ("account_card_brand", "cardBrand"), ("account_annual_fee", "annualFee"),
    ("account_issue_date", "issueDate"), ("account_is_traffic", "isTraffic"),
    ("account_is_cashcard", "isCashCard"), ("account_is_store_number_agreed", "isStoreNumberAgreed"),
    ("account_search_date", "searchDate"), ("account_timestamp", "timestamp")]
CARD_TRANSACTION = [
    ("transaction_approved_number", "approvedNumber"), ("transaction_approved_time", "approvedTime"),
    ("transaction_approved_status", "approvedStatus"), ("transaction_payment_type", "paymentType"),
    ("transaction_store_name", "storeName"), ("transaction_store_number", "storeNumber"),
    ("transaction_approved_amount", "approvedAmount"), ("transaction_approved_amount_krw", "krwAmount"),
    ("transaction_approved_country_code", "countryCode"), ("transaction_approved_currency", "currency"),
    ("transaction_modified_time", "modifiedTime"), ("transaction_modified_amount", "modifiedAmount"),
    ("transaction_installment_count", "installmentCount"), ("transaction_timestamp", "timestamp")]
INSURANCE_CONTRACT = [
    ("contract_company_code", "companyCode"), ("contract_company_name", "companyName"),
    ("contract_policy_number", "policyNumber"), ("contract_name", "contractName"),
    ("contract_type", "contractType"), ("contract_status", "contractStatus"),
    ("contract_issue_date", "issueDate"), ("contract_expire_date", "expireDate"),
    ("contract_pay_amount", "payAmount"), ("contract_pay_cycle", "payCycle"),
    ("contract_pay_end_date", "payEndDate"), ("contract_pay_count", "payCount"),
    ("contract_krw_amount", "krwAmount"), ("contract_currency", "currency"),
    ("contract_is_renewable", "isRenewable"), ("contract_is_universal", "isUniversal"),
    ("contract_is_variable", "isVariable"), ("contract_search_date", "searchDate"),
    ("contract_timestamp", "timestamp")]
INSURANCE_CAR_CONTRACT = [
    ("contract_company_code", "companyCode"), ("contract_company_name", "companyName"),
    ("contract_policy_number", "policyNumber"), ("contract_type", "contractType"),
    ("contract_status", "contractStatus"), ("contract_issue_date", "issueDate"),
    ("contract_expire_date", "expireDate"), ("contract_pay_amount", "payAmount"),
    ("contract_pay_count", "payCount"), ("contract_search_date", "searchDate"),
    ("contract_timestamp", "timestamp"), ("car_name", "carName"), ("car_number", "carNumber"),
    ("car_contract_age", "contractAge"), ("car_contract_driver", "contractDriver"),
    ("car_self_pay_amount", "selfPayAmount"), ("car_self_pay_rate", "selfPayRate"),
    ("car_is_own_dmg_coverage", "isOwnDmgCoverage")]
COVERAGE = [("coverage_name", "coverageName"), ("coverage_amount", "coverageAmount"),
            ("coverage_currency", "currency"), ("coverage_status", "coverageStatus"),
            ("coverage_expire_date", "expireDate"), ("coverage_timestamp", "timestamp")]

# Output columns between the base columns and the profile columns.
COLUMNS = {
    "OpenMarket": [c for c, _ in MARKET + MARKET_ORDER + MARKET_DETAIL]
    + ["category1", "category2", "category3", "category4"],
    "KeywordEngine": [c for c, _ in SEARCH + SEARCH_KEYWORD],
    "MedicalRecord": [c for c, _ in MEDICAL + MEDICINE],
    "MedicalCheckup_general": [
        "data_category", "category_type", "checkup_date", "checkup_target", "target_type",
        "checkup_type", "organization", "original_data", "checkup_place", "question_info",
        "opinion", "height", "weight", "waist", "bmi", "sight", "left_sight", "right_sight",
        "hearing", "left_hearing", "right_hearing", "blood_pressure", "high_blood_pressure",
        "low_blood_pressure", "total_cholesterol", "hdl_cholesterol", "ldl_cholesterol",
        "hemoglobin", "fasting_blood_glucose", "urinary_protein", "triglyceride",
        "serum_creatinine", "gfr", "ast", "alt", "ygpt", "tb_chest_disease", "osteoporosis",
        "judgement"],
    "MedicalCheckup_infant": [
        "data_category", "checkup_date", "checkup_target", "resident_id", "target_type",
        "checkup_type", "organization", "original_data", "question_info", "opinion",
        "doctor_name", "license_number", "nursing_symbol", "document_title", "issue_number",
        "issue_type", "issue_purpose", "sight_questionnaire", "sight_chart", "sight_test",
        "left_sight", "right_sight", "hearing_questionnaire", "development_evaluation_name",
        "development_evaluation_result", "oral_health_awareness", "oral_problem_history",
        "oral_problematic_habit1", "oral_problematic_habit2", "oral_problematic_habit3",
        "oral_condition", "oral_restored_teeth", "oral_caries", "oral_risky_caries",
        "oral_proximal_caries", "oral_plague", "oral_hygiene", "oral_analysis", "oral_etc",
        "total_judgement", "result_type", "item", "result", "judgement", "reference", "remark"],
    "FPStock": [c for c, _ in INSTITUTION] + [c for c, _ in STOCK_ACCOUNT if c != "is_connected"]
    + ["data_category"] + [c for c, _ in STOCK_BASICS + STOCK_ASSETS],
    "FPBank": [c for c, _ in INSTITUTION + BANK_ACCOUNT] + ["data_category"]
    + [c for c, _ in BANK_BASICS + BANK_DETAILS + BANK_TRANSACTIONS],
    "FPCard_account_transaction": [c for c, _ in INSTITUTION + CARD_ACCOUNT] + ["data_category"]
    + [c for c, _ in CARD_TRANSACTION],
    "FPInsurance": [c for c, _ in INSTITUTION] + ["data_category"]
    + [c for c, _ in INSURANCE_CONTRACT if c not in ("contract_search_date", "contract_timestamp")]
    + [c for c, _ in COVERAGE]
    + [c for c, _ in INSURANCE_CAR_CONTRACT if c.startswith("car_")]
    + ["contract_search_date", "contract_timestamp"],
}

# Table name (data_type) → record schemes it reads.
TABLE_SCHEMES = {
    "OpenMarket": ["OpenMarket"],
    "KeywordEngine": ["KeywordEngine"],
    "MedicalRecord": ["MedicalRecord"],
    "MedicalCheckup_general": ["MedicalCheckup"],
    "MedicalCheckup_infant": ["MedicalCheckup"],
    "FPStock": ["FPStock", "FPStockAccount"],
    "FPBank": ["FPBank", "FPBankAccount"],
    "FPCard_account_transaction": ["FPCard", "FPCardAccount"],
    "FPInsurance": ["FPInsurance", "FPInsuranceContract", "FPInsuranceCarContract"],
}

STR = T.StringType()


# ------------------------------------------------------------------ schemas

def _struct(*maps, **arrays) -> T.StructType:
    """Struct of the JSON keys in ``maps`` (as text) plus nested arrays."""
    keys: list[str] = []
    for m in maps:
        for _, k in m:
            if k not in keys:
                keys.append(k)
    fields = [T.StructField(k, STR) for k in keys]
    fields += [T.StructField(k, T.ArrayType(v)) for k, v in arrays.items()]
    return T.StructType(fields)


CATEGORY = T.StructType([T.StructField("category", STR)])
MARKET_SCHEMA = _struct(MARKET, orders=_struct(
    MARKET_ORDER, details=_struct(MARKET_DETAIL, categories=CATEGORY)))
SEARCH_SCHEMA = _struct(SEARCH, keywords=_struct(SEARCH_KEYWORD))
MEDICAL_SCHEMA = _struct(MEDICAL, medicines=_struct(MEDICINE))
_FINDING = _struct(INFANT_FINDING)
_INFANT = _struct(INFANT_CHECKUP, **{a: _FINDING for a, _ in INFANT_FINDING_ARRAYS})
CHECKUP_SCHEMA = T.StructType(
    [T.StructField("checkupTarget", STR),
     T.StructField("references", T.ArrayType(_struct(CHECKUP_REFERENCE))),
     T.StructField("previews", T.ArrayType(_struct(CHECKUP_PREVIEW))),
     T.StructField("results", T.ArrayType(_struct(
         CHECKUP_RESULT, **{a: _INFANT for a in INFANT_CHECKUP_ARRAYS})))])
STOCK_ACCOUNT_SCHEMA = _struct(STOCK_ACCOUNT, basics=_struct(STOCK_BASICS), assets=_struct(STOCK_ASSETS))
STOCK_SCHEMA = _struct(INSTITUTION, accounts=STOCK_ACCOUNT_SCHEMA)
BANK_ACCOUNT_SCHEMA = _struct(BANK_ACCOUNT, basics=_struct(BANK_BASICS), details=_struct(BANK_DETAILS),
                              transactions=_struct(BANK_TRANSACTIONS))
BANK_SCHEMA = _struct(INSTITUTION, accounts=BANK_ACCOUNT_SCHEMA)
CARD_ACCOUNT_SCHEMA = _struct(CARD_ACCOUNT, domesticTransactions=_struct(CARD_TRANSACTION),
                              foreignTransactions=_struct(CARD_TRANSACTION))
CARD_SCHEMA = _struct(INSTITUTION, accounts=CARD_ACCOUNT_SCHEMA)
CONTRACT_SCHEMA = _struct(INSURANCE_CONTRACT, coverages=_struct(COVERAGE))
CAR_CONTRACT_SCHEMA = _struct(INSURANCE_CAR_CONTRACT)
INSURANCE_SCHEMA = _struct(INSTITUTION, contracts=CONTRACT_SCHEMA, carContracts=CAR_CONTRACT_SCHEMA)


# ------------------------------------------------------------------ helpers

def _null() -> Column:
    return F.lit(None).cast("string")


def _pick(src: Column, fmap, columns: list[str]) -> list[Column]:
    """``columns`` filled from ``src`` by ``fmap``; columns not in the map are null."""
    m = dict(fmap)
    return [(src[m[c]] if c in m else _null()).alias(c) for c in columns]


def _stack(parts, columns: list[str]) -> Column:
    """Concatenate sibling arrays as one array of uniformly typed tagged structs.

    ``parts`` lists (tag, array column, field map); a null array adds nothing.
    """
    def tagger(tag, fmap):
        return lambda e: F.struct(F.lit(tag).alias("_tag"), *_pick(e, fmap, columns))
    return F.concat(*[F.coalesce(F.transform(arr, tagger(tag, fmap)), F.array())
                      for tag, arr, fmap in parts])


OPTIONAL = ["stem", "delivery"]


def _carry(records: DataFrame) -> list[str]:
    """Record columns that flattening keeps; the optional ones only when the caller supplied them."""
    return ["create_at", "user_ref", "profile"] + [c for c in OPTIONAL if c in records.columns]


def _finish(df: DataFrame, data_type: str) -> DataFrame:
    """Base columns first, profile columns last, in the table's column order.

    ``stem`` (for per-file exports) and ``delivery`` are kept last when present.
    """
    return df.select(F.lit(data_type).alias("data_type"), F.col("create_at").alias("data_created"),
                     F.col("user_ref").alias("user_id"), *COLUMNS[data_type],
                     *[F.col(f"profile.{c}").alias(c) for c in PROFILE_COLUMNS],
                     *[c for c in OPTIONAL if c in df.columns])


def _records_of(records: DataFrame, schemes: list[str]) -> DataFrame:
    return records.filter(F.col("scheme").isin(*schemes))


# --------------------------------------------------------------- flatteners

def open_market(records: DataFrame) -> DataFrame:
    """One row per market record × order × detail, outer at both levels."""
    r = _records_of(records, ["OpenMarket"]).withColumn("_r", F.from_json("record", MARKET_SCHEMA))
    o = r.withColumn("_o", F.explode_outer("_r.orders"))
    d = o.withColumn("_d", F.explode_outer("_o.details"))
    cols = (_pick(F.col("_r"), MARKET, [c for c, _ in MARKET])
            + _pick(F.col("_o"), MARKET_ORDER, [c for c, _ in MARKET_ORDER])
            + _pick(F.col("_d"), MARKET_DETAIL, [c for c, _ in MARKET_DETAIL])
            + category_levels(F.col("_d.categories")))
    flat = d.select(*_carry(records), *cols)
    flat = flat.withColumn("details_unit_option", blank_to_null("details_unit_option"))
    for c in ("details_status", "details_unit_name", "details_unit_option"):
        flat = flat.withColumn(c, scrub_text(c))
    return _finish(flat, "OpenMarket")


def search_keywords(records: DataFrame) -> DataFrame:
    """One row per search-engine record × keyword, outer."""
    r = _records_of(records, ["KeywordEngine"]).withColumn("_r", F.from_json("record", SEARCH_SCHEMA))
    k = r.withColumn("_k", F.explode_outer("_r.keywords"))
    flat = k.select(*_carry(records),
                    *_pick(F.col("_r"), SEARCH, [c for c, _ in SEARCH]),
                    *_pick(F.col("_k"), SEARCH_KEYWORD, [c for c, _ in SEARCH_KEYWORD]))
    return _finish(flat.withColumn("keyword", scrub_text("keyword")), "KeywordEngine")


def medical_records(records: DataFrame) -> DataFrame:
    """One row per hospital visit × medicine, outer."""
    r = _records_of(records, ["MedicalRecord"]).withColumn("_r", F.from_json("record", MEDICAL_SCHEMA))
    m = r.withColumn("_m", F.explode_outer("_r.medicines"))
    flat = m.select(*_carry(records),
                    *_pick(F.col("_r"), MEDICAL, [c for c, _ in MEDICAL]),
                    *_pick(F.col("_m"), MEDICINE, [c for c, _ in MEDICINE]))
    return _finish(flat, "MedicalRecord")


def checkup_general(records: DataFrame) -> DataFrame:
    """References, previews and adult results (type '0') of checkups, stacked.

    Inner: a checkup with none of them gives no row.
    """
    cols = [c for c in COLUMNS["MedicalCheckup_general"] if c not in ("data_category", "checkup_target")]
    r = _records_of(records, ["MedicalCheckup"]).withColumn("_r", F.from_json("record", CHECKUP_SCHEMA))
    adult = F.filter("_r.results", lambda x: x["type"] == "0")
    stacked = _stack([("reference", F.col("_r.references"), CHECKUP_REFERENCE),
                      ("preview", F.col("_r.previews"), CHECKUP_PREVIEW),
                      ("result", adult, CHECKUP_RESULT)], cols)
    e = r.withColumn("_e", F.explode(stacked))
    flat = e.select(*_carry(records), F.col("_e._tag").alias("data_category"),
                    F.col("_r.checkupTarget").alias("checkup_target"),
                    *[F.col(f"_e.{c}").alias(c) for c in cols])
    return _finish(flat.withColumn("opinion", scrub_text("opinion")), "MedicalCheckup_general")


def checkup_infant(records: DataFrame) -> DataFrame:
    """Infant checkups (results of type '1' or '2') to one row per finding.

    Medical and dental checkups are stacked (inner, tagged with the array
    key); their five finding arrays are stacked outer, tagged in result_type.
    """
    finding_cols = [c for c, _ in INFANT_FINDING]
    checkup_cols = [c for c, _ in INFANT_CHECKUP]
    r = _records_of(records, ["MedicalCheckup"]).withColumn("_r", F.from_json("record", CHECKUP_SCHEMA))
    res = (r.withColumn("_res", F.explode("_r.results"))
           .filter(F.col("_res.type").isin("1", "2")))
    finding_type = T.ArrayType(T.StructType([T.StructField("_tag", STR)]
                                            + [T.StructField(c, STR) for c in finding_cols]))

    def findings(ck):
        return _stack([(tag, ck[a], INFANT_FINDING) for a, tag in INFANT_FINDING_ARRAYS], finding_cols)

    def checkup_tagger(a):
        return lambda ck: F.struct(F.lit(a).alias("_tag"), *[ck[k].alias(c) for c, k in INFANT_CHECKUP],
                                   findings(ck).cast(finding_type).alias("_findings"))
    checkups = F.concat(*[F.coalesce(F.transform(F.col(f"_res.{a}"), checkup_tagger(a)), F.array())
                          for a in INFANT_CHECKUP_ARRAYS])
    ck = res.withColumn("_ck", F.explode(checkups))
    fi = ck.withColumn("_f", F.explode_outer("_ck._findings"))
    result_cols = {c: k for c, k in CHECKUP_RESULT}
    out = []
    for c in COLUMNS["MedicalCheckup_infant"]:
        if c == "data_category":
            out.append(F.col("_ck._tag").alias(c))
        elif c == "result_type":
            out.append(F.col("_f._tag").alias(c))
        elif c in checkup_cols:
            out.append(F.col(f"_ck.{c}").alias(c))
        elif c in finding_cols:
            out.append(F.col(f"_f.{c}").alias(c))
        else:
            out.append(F.col("_res")[result_cols[c]].alias(c))
    flat = fi.select(*_carry(records), *out)
    for c in ("opinion", "oral_analysis", "oral_etc"):
        flat = flat.withColumn(c, scrub_text(c))
    return _finish(flat, "MedicalCheckup_infant")


def _accounts(records: DataFrame, parent: str, bare: str, parent_schema, account_schema) -> DataFrame:
    """Parent records × accounts (outer) plus bare account records with a null parent."""
    rs = _records_of(records, [parent, bare])
    parsed_parent = F.from_json("record", parent_schema)
    parsed_bare = F.from_json("record", account_schema)
    accounts = F.when(F.col("scheme") == parent, parsed_parent["accounts"]).otherwise(F.array(parsed_bare))
    return (rs.withColumn("_p", F.when(F.col("scheme") == parent, parsed_parent))
            .withColumn("_a", F.explode_outer(accounts)))


def stock(records: DataFrame) -> DataFrame:
    """Brokerage accounts to one row per balance or holding; is_connected from the account."""
    child_cols = [c for c, _ in STOCK_BASICS + STOCK_ASSETS]
    a = _accounts(records, "FPStock", "FPStockAccount", STOCK_SCHEMA, STOCK_ACCOUNT_SCHEMA)
    stacked = _stack([("Basics", F.col("_a.basics"), STOCK_BASICS),
                      ("Assets", F.col("_a.assets"), STOCK_ASSETS)], child_cols)
    e = a.withColumn("_e", F.explode_outer(stacked))
    acct_cols = [c for c, _ in STOCK_ACCOUNT]
    flat = e.select(*_carry(records),
                    *_pick(F.col("_p"), [m for m in INSTITUTION if m[0] != "is_connected"],
                           ["company_code", "company_name", "timestamp"]),
                    *_pick(F.col("_a"), STOCK_ACCOUNT, acct_cols),
                    F.col("_e._tag").alias("data_category"),
                    *[F.col(f"_e.{c}").alias(c) for c in child_cols])
    return _finish(flat, "FPStock")


def bank(records: DataFrame) -> DataFrame:
    """Bank accounts to one row per basic, detail or transaction entry."""
    child_cols = [c for c, _ in BANK_BASICS + BANK_DETAILS + BANK_TRANSACTIONS]
    a = _accounts(records, "FPBank", "FPBankAccount", BANK_SCHEMA, BANK_ACCOUNT_SCHEMA)
    stacked = _stack([("Basics", F.col("_a.basics"), BANK_BASICS),
                      ("Details", F.col("_a.details"), BANK_DETAILS),
                      ("Transactions", F.col("_a.transactions"), BANK_TRANSACTIONS)], child_cols)
    e = a.withColumn("_e", F.explode_outer(stacked))
    flat = e.select(*_carry(records),
                    *_pick(F.col("_p"), INSTITUTION, [c for c, _ in INSTITUTION]),
                    *_pick(F.col("_a"), BANK_ACCOUNT, [c for c, _ in BANK_ACCOUNT]),
                    F.col("_e._tag").alias("data_category"),
                    *[F.col(f"_e.{c}").alias(c) for c in child_cols])
    return _finish(flat, "FPBank")


def card(records: DataFrame) -> DataFrame:
    """Card accounts to one row per domestic or foreign approval (shared columns)."""
    child_cols = [c for c, _ in CARD_TRANSACTION]
    a = _accounts(records, "FPCard", "FPCardAccount", CARD_SCHEMA, CARD_ACCOUNT_SCHEMA)
    stacked = _stack([("DomesticTransactions", F.col("_a.domesticTransactions"), CARD_TRANSACTION),
                      ("ForeignTransactions", F.col("_a.foreignTransactions"), CARD_TRANSACTION)],
                     child_cols)
    e = a.withColumn("_e", F.explode_outer(stacked))
    flat = e.select(*_carry(records),
                    *_pick(F.col("_p"), INSTITUTION, [c for c, _ in INSTITUTION]),
                    *_pick(F.col("_a"), CARD_ACCOUNT, [c for c, _ in CARD_ACCOUNT]),
                    F.col("_e._tag").alias("data_category"),
                    *[F.col(f"_e.{c}").alias(c) for c in child_cols])
    return _finish(flat, "FPCard_account_transaction")


def insurance(records: DataFrame) -> DataFrame:
    """Insurance contracts × coverages (outer); car contracts one row each.

    Bare contract records act as one contract with null insurer columns.
    """
    contract_cols = sorted({c for c, _ in INSURANCE_CONTRACT + INSURANCE_CAR_CONTRACT},
                           key=COLUMNS["FPInsurance"].index)
    cov_type = T.ArrayType(_struct(COVERAGE))
    rs = _records_of(records, ["FPInsurance", "FPInsuranceContract", "FPInsuranceCarContract"])
    parent = F.from_json("record", INSURANCE_SCHEMA)
    is_parent = F.col("scheme") == "FPInsurance"
    contracts = F.when(is_parent, parent["contracts"]).otherwise(
        F.when(F.col("scheme") == "FPInsuranceContract",
               F.array(F.from_json("record", CONTRACT_SCHEMA))))
    cars = F.when(is_parent, parent["carContracts"]).otherwise(
        F.when(F.col("scheme") == "FPInsuranceCarContract",
               F.array(F.from_json("record", CAR_CONTRACT_SCHEMA))))

    def part(tag, arr, fmap, with_cov):
        return F.coalesce(F.transform(arr, lambda e: F.struct(
            F.lit(tag).alias("_tag"), *_pick(e, fmap, contract_cols),
            (e["coverages"] if with_cov else F.lit(None)).cast(cov_type).alias("_cov"))), F.array())
    stacked = F.concat(part("Contract", contracts, INSURANCE_CONTRACT, True),
                       part("CarContract", cars, INSURANCE_CAR_CONTRACT, False))
    e = (rs.withColumn("_p", F.when(is_parent, parent))
         .withColumn("_e", F.explode_outer(stacked))
         .withColumn("_c", F.explode_outer("_e._cov")))
    flat = e.select(*_carry(records),
                    *_pick(F.col("_p"), INSTITUTION, [c for c, _ in INSTITUTION]),
                    F.col("_e._tag").alias("data_category"),
                    *[F.col(f"_e.{c}").alias(c) for c in contract_cols],
                    *_pick(F.col("_c"), COVERAGE, [c for c, _ in COVERAGE]))
    return _finish(flat, "FPInsurance")


FLATTENERS = {
    "OpenMarket": open_market,
    "KeywordEngine": search_keywords,
    "MedicalRecord": medical_records,
    "MedicalCheckup_general": checkup_general,
    "MedicalCheckup_infant": checkup_infant,
    "FPStock": stock,
    "FPBank": bank,
    "FPCard_account_transaction": card,
    "FPInsurance": insurance,
}
