"""The taxonomy and its coverage by partnerships."""
