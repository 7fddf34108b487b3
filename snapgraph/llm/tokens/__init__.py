"""Tokenization, detokenization and packing of token IDs into training sequences."""
