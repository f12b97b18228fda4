"""Batch jobs that write data: loads, merges, the period close and exports.

Every job takes a session and a ``source``, and writes to a ``store`` or ``output`` location, which defaults
to a new directory under ``spark.checkpoint.dir``. Jobs can be safely interrupted and rerun at any point.
"""
