"""Deterministic synthetic library data at any scale. Every value is a function of the seed and the row's key."""
