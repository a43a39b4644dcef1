"""Column expressions (``Column -> Column``) used by every operator."""

from risklens.functions.parse import (
    parse_bool,
    parse_date,
    parse_money,
    parse_number,
    parse_timestamp,
    to_int_nullable,
)
from risklens.functions.scores import (
    HIGH_BANDS,
    RISK_BANDS,
    clip,
    exp_severity,
    financial_year_from_date,
    financial_year_label,
    floor_zero,
    hashed_uid,
    ratio_pct,
    risk_band,
    safe_rate,
    stable_uid,
    weighted_mean_available,
)
from risklens.functions.text import (
    NULL_TOKENS,
    SUMMARY_SERIALS,
    clean_text,
    is_blank,
    is_summary_serial,
    link_key,
    match_text,
    null_tokens,
    nullif_blank,
    utrim,
)

__all__ = [
    "HIGH_BANDS", "NULL_TOKENS", "RISK_BANDS", "SUMMARY_SERIALS",
    "clean_text", "clip", "exp_severity", "financial_year_from_date", "financial_year_label",
    "floor_zero", "hashed_uid", "is_blank", "is_summary_serial", "link_key", "match_text", "null_tokens",
    "nullif_blank", "parse_bool", "parse_date", "parse_money", "parse_number", "parse_timestamp",
    "ratio_pct", "risk_band", "safe_rate", "stable_uid", "to_int_nullable", "utrim",
    "weighted_mean_available",
]
