"""Detect licenses by the digests of their canonical texts."""

from snapgraph.llm.licenses.scan import catalog_of, default_catalog, scan_licenses

__all__ = ["catalog_of", "default_catalog", "scan_licenses"]
