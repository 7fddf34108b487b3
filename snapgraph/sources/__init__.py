"""Readers and writers for exports, taxonomies, uploaded files, diff documents and result tables."""
