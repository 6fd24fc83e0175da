"""Collect, store and analyse video view, comment and like counters with Spark."""

__version__ = "0.1.0"
