"""Allow or block pages by URL, using a matching rule if there is one and a trained model otherwise.

Training and scoring use built-in Spark functions only.
"""

from snapgraph.llm.urls.evaluation import hold_out, performance, threshold_for
from snapgraph.llm.urls.lists import ALLOW, BLOCK
from snapgraph.llm.urls.model import UrlModel, train
from snapgraph.llm.urls.verdicts import judge, keep_allowed

__all__ = [
    "ALLOW",
    "BLOCK",
    "UrlModel",
    "hold_out",
    "judge",
    "keep_allowed",
    "performance",
    "threshold_for",
    "train",
]
