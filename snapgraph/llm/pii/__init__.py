"""Detect and redact PII using regex patterns and a semi-Markov conditional random field."""

from snapgraph.llm.pii.detection import default_model, find_personal_data, redact, train
from snapgraph.llm.pii.spans import KINDS, PATTERN_KINDS

__all__ = [
    "KINDS",
    "PATTERN_KINDS",
    "default_model",
    "find_personal_data",
    "redact",
    "train",
]
