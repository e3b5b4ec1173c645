"""Column expressions: text normalization and JSON coding, all JVM-side."""

from routewise.functions.jsoncodec import (
    clean_struct,
    parse_customer,
    parsed_or_null,
    split_json_array,
    to_json_keep_nulls,
    to_json_omit_nulls,
)
from routewise.functions.text import (
    decode_utf8,
    is_blank_json,
    lookup_key,
    prefix_key,
    strip_unicode,
)

__all__ = [
    "clean_struct",
    "decode_utf8",
    "is_blank_json",
    "lookup_key",
    "parse_customer",
    "parsed_or_null",
    "prefix_key",
    "split_json_array",
    "strip_unicode",
    "to_json_keep_nulls",
    "to_json_omit_nulls",
]
