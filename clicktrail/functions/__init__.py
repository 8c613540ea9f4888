"""Column expressions used by the jobs; all are native Spark expressions."""

from clicktrail.functions.ids import composite_key, decode_client_id, device_id_of, user_id_of
from clicktrail.functions.numbers import (
    clean_price_decimal,
    clean_price_double,
    non_null_count,
    parse_flag,
    percentage,
)
from clicktrail.functions.times import iso_text, parse_time, plain_text

__all__ = [
    "clean_price_decimal",
    "clean_price_double",
    "composite_key",
    "decode_client_id",
    "device_id_of",
    "iso_text",
    "non_null_count",
    "parse_flag",
    "parse_time",
    "percentage",
    "plain_text",
    "user_id_of",
]
