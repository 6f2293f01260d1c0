"""Lexicon sentiment of post content."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a post as positive, matched as case-sensitive substrings.
POSITIVE_WORDS = (
    "upgrade", "upgraded", "long", "buy", "buying", "growth", "good",
    "gained", "well", "great", "nice", "top", "support", "update", "strong",
    "bullish", "bull", "highs", "win", "positive", "profits", "bonus",
    "potential", "success", "winner", "winning",
)

# Words that mark a post as negative, matched the same way.
NEGATIVE_WORDS = (
    "downgraded", "bears", "bear", "bearish", "drop", "volatile", "short",
    "sell", "selling", "forget", "down", "resistance", "sold", "sellers",
    "negative", "blowout", "losses", "war", "lost", "loser",
)


def contains_any(text: Column, words) -> Column:
    """True if ``text`` holds any of ``words``; an empty list matches none."""
    if not words:
        return F.lit(False)
    return reduce(or_, [text.contains(w) for w in words])


def lexicon_score(content: Column, positive=POSITIVE_WORDS,
                  negative=NEGATIVE_WORDS) -> Column:
    """+1 if any positive word occurs, else -1 if any negative word, else 0.

    Substrings count ('nonstop' holds 'top'), case matters ('BUY' is not
    'buy') and repeats do not add up.
    """
    return (F.when(contains_any(content, positive), F.lit(1))
            .when(contains_any(content, negative), F.lit(-1))
            .otherwise(F.lit(0)))
