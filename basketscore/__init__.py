"""basketscore: recency, frequency and monetary (RFM) scoring of retail customers on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame steps),
``sources`` and ``sinks`` (topic, feed, files, result table), ``plans`` (scoring plans
and the daily run), ``streaming`` (micro-batch runs). ``jobs`` has one entry point per
job over a folder of tables.
"""

__version__ = "0.1.0"
