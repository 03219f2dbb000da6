"""Estimates from mergeable sketches, for metrics that would need a full shuffle to compute exactly."""
