"""DataFrame-to-DataFrame transformations.

An *export* has ``row_no`` and the raw string columns as exported. A *registry* is an export parsed
by :func:`snapgraph.operators.registry.load_registry`, with numeric IDs and list columns as arrays.
"""
