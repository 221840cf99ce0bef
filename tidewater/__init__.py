"""tidewater: Spark-native analytics over text, news-event, social-post, retail,
clinical, rating and status-stream data.

Layout
------
``sources``    readers with declared schemas (Parquet tables and the raw
               delimited / JSON formats the same data arrives in).
``functions``  column expressions: tokenising, number parsing, bigrams,
               labels, JSON encoding.
``operators``  ``DataFrame -> DataFrame`` building blocks (reports, joins,
               aggregations, mining, model fitting and scoring).
``plans``      whole jobs that read a data folder and return a result; each
               is a named report a data team runs.
``streaming``  Structured Streaming jobs: archive a feed, score it with a
               saved model, preview micro-batches.
"""

__version__ = "0.1.0"
