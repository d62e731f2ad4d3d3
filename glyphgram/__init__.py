"""glyphgram: character n-gram language models trained with Spark.

The library cleans a GBK-encoded Chinese corpus, counts character n-grams
across line breaks, merges count shards, applies Good-Turing discounting,
computes Katz back-off weights and exports sorted model tables.  Every step
is a DataFrame -> DataFrame function built from Spark's own expressions, so
Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
