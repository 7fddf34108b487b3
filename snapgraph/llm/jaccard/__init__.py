"""Exact Jaccard similarity join on word shingles, using parity sketches."""

from snapgraph.llm.jaccard.join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)

__all__ = ["JaccardJoin", "drop_near_duplicates", "near_duplicate_groups"]
