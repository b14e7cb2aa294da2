"""Column names shared across the library.

A *row* is a raw source record. A *bar* is the deduplicated record for a date and security.
Missing values are always NULL: NaN and infinities are removed when bars are built.
"""

DATE = "trade_date"
CODE = "securities_code"
KEY = (DATE, CODE)

SEQ = "row_seq"
DELIVERY = "delivery_date"
TEMPLATE_SEQ = "template_seq"

CLOSE = "close_price"
FACTOR = "adjustment_factor"
DIVIDEND = "expected_dividend"
LABEL = "target_return"

SCORE = "score"
PREDICTION = "prediction"
RANK = "rank_no"
SPLIT = "split_name"
MODEL = "model_name"
SUBMISSION = "submission_id"

TRADE_VALUES = ("open_price", "high_price", "low_price", CLOSE, "volume")
BAR_VALUES = (*TRADE_VALUES, FACTOR, DIVIDEND, "supervision_flag")
