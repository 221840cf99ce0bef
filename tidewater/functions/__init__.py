"""Column expressions (all built-in Spark functions, no Python UDFs)."""

from tidewater.functions.numbers import (
    all_strict_integers,
    as_bigints,
    is_strict_integer,
    list_distinct,
    list_max,
    list_min,
    list_sum,
    list_sum_multiples,
)
from tidewater.functions.text import char_bigrams, hashtags, mentions, space_tokens

__all__ = [
    "all_strict_integers", "as_bigints", "char_bigrams", "hashtags",
    "is_strict_integer", "list_distinct", "list_max", "list_min", "list_sum",
    "list_sum_multiples", "mentions", "space_tokens",
]
