"""Structured Streaming jobs that incrementally update tables as loan, fine and desk event files arrive.

Desks can be offline for weeks and late events must not be dropped, so no job sets a watermark. Each job
processes the available files and then returns its table; with a trigger interval in ``every``, such as
``"1 minute"``, it runs until stopped. Restarting a job with the same ``store`` resumes from its checkpoint.

Input files arrive in the ``NAME.parquet`` directories under ``source``. A job that also reads static tables can
read its streaming input from a separate ``feed``, which allows ``source`` to be a store.
"""
