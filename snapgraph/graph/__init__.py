"""Iterative algorithms on the partner network, built from joins and aggregations.

State is written to the shared checkpoint directory every few iterations, which truncates lineage
and lets a job survive executor loss.
"""
