"""Spark jobs that convert, load, stream and analyse the activity log of a code-hosting site."""

__version__ = "0.1.0"
