"""Column expressions over text: space tokens, character bigrams, mentions and
hashtags.  All are built-in Spark expressions, so they run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mention: '@' then ASCII word characters, not preceded by an ASCII word character.
# A hashtag: '#' then Unicode letters, digits or '_', not preceded by one of them.
# The preceding character is matched (and consumed) rather than looked behind
# at: a look-behind sees only half of a character outside the basic plane.  A
# consumed character always ends the previous tag, so no tag is lost.
MENTION_PATTERN = r"(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)"
HASHTAG_PATTERN = r"(?:^|[^\p{L}\p{Nd}_])#([\p{L}\p{Nd}_]+)"
# Overlapping pairs of code points: a look-ahead captures the pair, the dot
# consumes one code point (DOTALL, so line breaks are characters too).
BIGRAM_PATTERN = r"(?s)(?=(..))."


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on single spaces.

    Trailing spaces (U+0020 only) are removed first; leading and inner empty
    tokens stay.  An empty line gives one empty token, a non-empty line of only
    spaces gives none, and null gives null.
    """
    line = _c(line)
    trimmed = F.rtrim(line)
    return (F.when((trimmed == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def char_bigrams(text: Column | str) -> Column:
    """Overlapping two-code-point sequences, in order and with repeats.

    A one-code-point text gives itself; an empty text gives an empty array;
    null gives null.  Emoji outside the basic plane count as one code point.
    """
    text = _c(text)
    return (F.when(F.length(text) == 1, F.array(text))
            .otherwise(F.regexp_extract_all(text, F.lit(BIGRAM_PATTERN), 1)))


def mentions(body: Column | str) -> Column:
    """Lower-cased handles of the ``@mentions`` in a text."""
    return F.transform(F.regexp_extract_all(_c(body), F.lit(MENTION_PATTERN), 1), F.lower)


def hashtags(body: Column | str) -> Column:
    """Lower-cased tags of the ``#hashtags`` in a text."""
    return F.transform(F.regexp_extract_all(_c(body), F.lit(HASHTAG_PATTERN), 1), F.lower)
