"""Column expressions: words, document names and number formats."""

from termindex.functions.numbers import (
    NUMBER_PATTERN,
    is_number,
    parse_number,
    shortest_double,
    two_decimals_half_even,
    two_decimals_half_up,
)
from termindex.functions.text import (
    ASCII_LED_PATTERN,
    BYTE_ORDER_MARK,
    DOC_SUFFIX_CHARS,
    WORD_PATTERN,
    base_name,
    doc_name,
    is_ascii_led,
    is_hidden,
    record_order,
    without_mark,
    words,
)

__all__ = [
    "ASCII_LED_PATTERN",
    "BYTE_ORDER_MARK",
    "DOC_SUFFIX_CHARS",
    "NUMBER_PATTERN",
    "WORD_PATTERN",
    "base_name",
    "doc_name",
    "is_ascii_led",
    "is_hidden",
    "is_number",
    "parse_number",
    "record_order",
    "shortest_double",
    "two_decimals_half_even",
    "two_decimals_half_up",
    "without_mark",
    "words",
]
