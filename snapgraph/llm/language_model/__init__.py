"""Score texts with a log-bilinear language model trained on the corpus itself."""

from snapgraph.llm.language_model.network import Settings
from snapgraph.llm.language_model.scoring import score
from snapgraph.llm.language_model.training import LanguageModel, train

__all__ = ["LanguageModel", "Settings", "score", "train"]
