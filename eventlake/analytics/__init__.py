"""Analytical queries over the push table and raw events."""
