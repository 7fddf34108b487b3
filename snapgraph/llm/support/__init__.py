"""Shared operator utilities: document columns, Arrow buffers, word hashing and key counting."""
