"""Values the dashboard draws: sentiment colours and candle shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour of a sentiment total: positive, negative, zero.
POSITIVE_COLOR = "#5CFF5C"
NEGATIVE_COLOR = "#FF5C5C"
NEUTRAL_COLOR = "#5C5CFF"


def sentiment_color(total: Column) -> Column:
    return (F.when(total > 0, F.lit(POSITIVE_COLOR))
            .when(total < 0, F.lit(NEGATIVE_COLOR))
            .otherwise(F.lit(NEUTRAL_COLOR)))


def candle_geometry(open_: Column, high: Column, low: Column,
                    close: Column) -> list[Column]:
    """Body and wick of a candle bar.

    With ``b = min(open, close)`` the body spans ``[max(open, close), b]``
    and both wick offsets start from ``b``: ``[b - low, high - b]``.
    """
    base = F.least(open_, close)
    return [
        F.greatest(open_, close).alias("body_top"),
        base.alias("body_bottom"),
        (base - low).alias("wick_low"),
        (high - base).alias("wick_high"),
    ]
