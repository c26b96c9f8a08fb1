"""Column expressions for tokens and word shingles.

Both tokenizers keep case and code points exactly; nothing is normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job tokens: maximal runs of Unicode alphabetic characters or ASCII digits.
ALPHABETIC_TOKEN = r"[\p{IsAlphabetic}0-9]+"
# A text that starts with a character outside the alphabetic token class.
LEADING_SEPARATOR = r"^[^\p{IsAlphabetic}0-9]"
# Notebook tokens: maximal runs of Unicode letters, numbers or the underscore.
WORD_TOKEN = r"[\p{L}\p{N}_]+"


def _runs(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def alphabetic_tokens(text: Column) -> Column:
    """Tokens as a regex split on non-alphabetic runs would give them.

    Splitting on separators keeps one empty token in front when the text is
    empty, or when it starts with a separator and holds at least one token;
    trailing empty tokens are dropped. Null text gives an empty list.
    """
    runs = _runs(text, ALPHABETIC_TOKEN)
    leading_empty = (text == F.lit("")) | (text.rlike(LEADING_SEPARATOR) & (F.size(runs) > 0))
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when(leading_empty, F.concat(F.array(F.lit("")), runs))
        .otherwise(runs)
    )


def word_tokens(text: Column) -> Column:
    """Runs of letters, numbers and underscores; never empty. Null gives []."""
    return F.coalesce(_runs(text, WORD_TOKEN), F.array().cast("array<string>"))


def shingle_count(n_tokens: Column, ngram_size: int, min_tokens: int) -> Column:
    """How many shingles a token list yields.

    ``k - n + 1`` windows of ``n`` tokens when ``k >= n``; one partial shingle
    of all tokens when ``min_tokens <= k < n``; none below ``min_tokens``.
    """
    return (
        F.when(n_tokens < min_tokens, F.lit(0))
        .when(n_tokens >= ngram_size, n_tokens - ngram_size + 1)
        .otherwise(F.lit(1))
    )


def shingle_at(tokens: Column, pos: Column, ngram_size: int) -> Column:
    """The shingle starting at 0-based ``pos``: up to n tokens joined by one space."""
    return F.array_join(F.slice(tokens, pos + 1, F.lit(ngram_size)), " ")
