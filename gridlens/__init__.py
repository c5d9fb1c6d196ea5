"""gridlens: Spark-native analytics over daily capacity and outage records of a
power-generation fleet, at unit, plant and national grain.

The library is a set of ``DataFrame -> DataFrame`` functions plus a thin layer of
readers and writers:

* :mod:`gridlens.sources` reads stored tables, landed raw records and landed
  response pages, and writes month-partitioned tables.
* :mod:`gridlens.operators` holds reusable building blocks: validation, typing,
  de-duplication, name lookup, gaps-and-islands runs and browsing.
* :mod:`gridlens.plans` holds the analyses (plant, unit, share, national,
  quality, approximate and model-based) and the batch refresh jobs.
* :mod:`gridlens.streaming` holds the Structured Streaming ingest and monitors.
* :mod:`gridlens.jobs` binds every named job to a folder of tables.
"""

__version__ = "0.1.0"
