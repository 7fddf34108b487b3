"""Align the tokens that two tokenizers produce for the same texts.

Alignment links transfer per-token labels, losses or logits from one vocabulary to the other.
Corpus-wide link counts identify each token's best match in the other vocabulary.
"""

from snapgraph.llm.alignment.counts import best_matches, pair_counts, with_support
from snapgraph.llm.alignment.links import align
from snapgraph.llm.alignment.transfer import carry_over

__all__ = ["align", "best_matches", "carry_over", "pair_counts", "with_support"]
