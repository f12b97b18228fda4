"""Read-only reports. Each takes a ``Library`` and returns a DataFrame; ``queries`` runs them on a directory.

Where possible, fact tables are aggregated by key before being joined to a parent table, so the join
processes one row per book or reader regardless of how many loans that key has.
"""
