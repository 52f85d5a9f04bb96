"""Reusable DataFrame operators of the sales model."""
