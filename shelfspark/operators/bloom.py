"""Approximate membership tests against sets too large to broadcast, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum rows in the filter, each a word index and a bitmask. Enough for about ten million members.
MAX_WORDS = 2**21


def mark_members(
    df: DataFrame,
    members: DataFrame,
    hash_col: str,
    output_col: str,
    num_words: int = MAX_WORDS,
) -> DataFrame:
    """Flag rows whose 64-bit hash in ``hash_col`` may be in ``members``, with no false negatives.

    Uses a blocked Bloom filter: each hash selects one word and three bits within it. The broadcast
    size is bounded, so adding members only raises the false positive rate.
    """
    word_index = expr(f"pmod({hash_col} >> 18, {num_words})")
    mask = " | ".join(
        f"shiftleft(1L, int({hash_col} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom = members.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return (
        df.withColumn("_word", word_index)
        .join(broadcast(bloom), "_word", "left")
        .withColumn(output_col, expr(f"(~coalesce(_bits, 0) & ({mask})) = 0"))
        .drop("_word", "_bits")
    )
