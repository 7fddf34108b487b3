"""The audit trail across all uploads."""
