"""Job entry points that read input, write results and report run metrics."""
