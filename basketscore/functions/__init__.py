"""Column expressions: JSON reading, dates, money and scoring rules."""

from basketscore.functions.dates import (
    DEFAULT_AS_OF,
    DEFAULT_DATE_PATTERN,
    day_text,
    days_since,
    parse_purchase_date,
    utc_date,
)
from basketscore.functions.json import (
    ITEM_SCHEMA,
    ITEMS_SCHEMA,
    is_whole_object,
    items_json,
    parse_items,
    parse_record,
)
from basketscore.functions.money import cents_text, line_amount, unrounded_total
from basketscore.functions.scoring import rfm_code, score_fewer_is_better, score_more_is_better

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_DATE_PATTERN",
    "ITEM_SCHEMA",
    "ITEMS_SCHEMA",
    "cents_text",
    "day_text",
    "days_since",
    "is_whole_object",
    "items_json",
    "line_amount",
    "parse_items",
    "parse_purchase_date",
    "parse_record",
    "rfm_code",
    "score_fewer_is_better",
    "score_more_is_better",
    "unrounded_total",
    "utc_date",
]
