"""Models trained on the registry, each with an evaluation metric on held-out data."""
