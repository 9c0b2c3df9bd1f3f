"""Literal data values that appear in inputs and outputs.

These strings are part of the data contract of the shopping tables and the
report, so they are kept together here and referenced by name everywhere.
"""

# Category given to products that no rule or source category classifies.
UNCLASSIFIED = "미분류"

# Status words that mark a purchase line as cancelled, returned, refunded or
# sold out; any status containing one of them becomes CANCEL.
CANCEL_WORDS = ("취소", "반품", "환불", "품절")
CANCEL = "cancel"

# Labels of the stacked subtotal rows of the order table.
MONTH_TOTAL = "월합계"            # market and create_at of a buyer-month row
MONTH_TOTAL_ORDER = "{mm}월 합계"  # order_number of a buyer-month row
LIFETIME_TOTAL = "기간총계"        # the three labels of a buyer-lifetime row
LIFETIME_YEAR = "0000"
LIFETIME_MONTH = "00"

# Report words: the "all" scope label and the two distribution row types.
ALL = "전체"
MONEY_SPENT = "소비금액"
ITEMS_BOUGHT = "소비물품"

# Record schemes an export can hold, in the order exports list them.
KNOWN_SCHEMES = (
    "UserInfo", "OpenMarket", "KeywordEngine", "MedicalRecord", "MedicalCheckup",
    "FPStock", "FPStockAccount", "FPBank", "FPBankAccount", "FPCard",
    "FPCardAccount", "FPInsurance", "FPInsuranceContract", "FPInsuranceCarContract",
)

# Report units and percentile ranks used when the variables table lacks them.
DEFAULT_UNITS = {"person": "명", "money_kr": "원", "item": "개", "percent": "%"}
DEFAULT_RANKS = {"q1": 25.0, "q3": 75.0}
