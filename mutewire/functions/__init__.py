"""Column expressions: record codecs, block-list splitting and word masking."""

from mutewire.functions.codec import (
    ERROR_CODES,
    MESSAGE_FIELDS,
    decode_key,
    encode_key,
    encode_message_value,
    message_error,
    parse_message_value,
    variant_text,
    utf8_text,
)
from mutewire.functions.text import (
    count_occurrences,
    find_words,
    mask_text,
    split_block_list,
)

__all__ = [
    "ERROR_CODES",
    "MESSAGE_FIELDS",
    "count_occurrences",
    "decode_key",
    "encode_key",
    "encode_message_value",
    "find_words",
    "mask_text",
    "message_error",
    "parse_message_value",
    "variant_text",
    "split_block_list",
    "utf8_text",
]
