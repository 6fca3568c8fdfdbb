"""Tokenizers with the splitting rules of the classic word-count jobs.

The split behaves like the JVM's ``String.split``: leading empty
tokens are kept, trailing empty tokens are dropped, an empty string gives one
empty token and a string made only of separators gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not word characters: everything outside ASCII letters,
# digits and underscore (so accented letters split words: "café" -> "caf").
NON_WORD = "[^A-Za-z0-9_]"
# The six ASCII whitespace characters: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def word_tokens(text: Column, drop_empty: bool = False) -> Column:
    """Lower-case, then split on runs of non-word characters.

    With ``drop_empty`` the empty token (from a leading separator or an empty
    line) is removed, as the word-count sinks do; the leading/trailing rules
    then no longer matter and a plain split suffices.
    """
    lowered = F.lower(text)
    if drop_empty:
        return F.array_remove(F.split(lowered, NON_WORD + "+"), "")
    parts = F.split(lowered, NON_WORD + "+")
    return (F.when(lowered == "", F.array(F.lit("")))
            .when(~lowered.rlike("[A-Za-z0-9_]"), F.array().cast("array<string>"))
            .when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1))
            .otherwise(parts))


def whitespace_tokens(text: Column) -> Column:
    """Split at every single whitespace character, keeping case and punctuation."""
    stripped = F.rtrim(text, F.lit(" \t\n\x0b\f\r"))
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE)))
