"""Column-level functions: typed casts of source text, hashed keys, addresses, rounding."""

from marketlake.functions.columns import (
    address_hash,
    blank_to_null,
    date_key,
    decimal_ratio,
    month_start,
    normalize_city,
    normalize_state,
    pad_zip,
    ratio,
    surrogate_key,
    to_decimal,
    to_int,
    to_money,
    to_timestamp,
)

__all__ = [
    "address_hash", "blank_to_null", "date_key", "decimal_ratio", "month_start",
    "normalize_city", "normalize_state", "pad_zip", "ratio", "surrogate_key",
    "to_decimal", "to_int", "to_money", "to_timestamp",
]
