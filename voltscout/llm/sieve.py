"""Join documents to a lookup table while avoiding a shuffle of the unmatched texts.

A lookup table too large to broadcast is summarized as a bounded-size Bloom filter, stored as a table of 64-bit
words. Only documents that pass the filter reach the exact join, so it affects the cost but never the result.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from voltscout.operators.groups import (
    BROADCAST_ROWS,
    FILTER_WORDS,
    BLOOM_KEYS_PER_WORD,
    Keys,
    skew_safe_join,
    split_by_bloom_filter,
    union_by_name,
)
from voltscout.workspace import checkpoint

# At this many keys per word, the false positive rate is about one in six.
_MOST_KEYS_PER_WORD = 16


def prefiltered_join(
    rows: DataFrame,
    listed: DataFrame,
    by: Keys,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Run ``skew_safe_join`` with a Bloom prefilter, for wide rows with few matches.

    The filter is skipped if ``listed`` is small enough to broadcast or large enough to saturate it.
    """
    listed = checkpoint(listed)
    lookup_count = listed.count()
    if not BROADCAST_ROWS < lookup_count <= _MOST_KEYS_PER_WORD * FILTER_WORDS:
        return skew_safe_join(rows, listed, by, how, BROADCAST_ROWS)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, listed, by, min(lookup_count // BLOOM_KEYS_PER_WORD + 1, FILTER_WORDS)
    )
    joined_df = skew_safe_join(candidates_df, listed, by, how, BROADCAST_ROWS)
    return union_by_name([joined_df, unmatched_df]) if how == "left" else joined_df
