"""Detect consecutively repeated word sequences and collapse them to a single occurrence."""

from snapgraph.llm.periodic.runs import collapse_runs, find_runs

__all__ = ["collapse_runs", "find_runs"]
