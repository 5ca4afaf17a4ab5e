"""Sketch and sample estimates with error bounds, for when exact results are too expensive."""
