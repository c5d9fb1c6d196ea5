"""Analyses over the stored tables, and the batch jobs that maintain them.

Each analysis is a ``DataFrame -> DataFrame`` function taking the stored tables it
reads.  Modules whose queries can be stated in SQL carry that SQL as a constant
beside the code (DuckDB dialect, over views named after the stored tables); the
tests run both and compare.
"""
