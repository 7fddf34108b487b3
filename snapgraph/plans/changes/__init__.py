"""Diffs between two exports, and the changelog built from diff documents."""
