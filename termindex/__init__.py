"""termindex: inverted indexes and term statistics of text corpora on Spark.

Build per-word posting lists and statistics from landed text, write them as
ordered text records and reports, and keep a keyed term table that can be
upserted, rebuilt and exported, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
