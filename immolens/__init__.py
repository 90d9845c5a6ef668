"""Property-listing analytics on Spark.

The package turns a raw log of scraped property adverts into clean listings and
serves the market analytics built on them: averages and shares, price trends and
distributions, dashboard filtering, comparable properties, listing
recommendations (ALS) and price estimates (segment forests and clustered
forests). Every operator is a DataFrame-in, DataFrame-out function, so one call
handles a whole table of requests.

Layout:

- ``sources``   reading the raw tables, CSV ingest, JSON and Parquet sinks
- ``functions`` column expressions: parsing, hashing, rounding and formatting
- ``operators`` cleaning, selection, market statistics, features and models
- ``streaming`` Structured Streaming jobs that keep listings and answers current
- ``plans``     ready-made jobs of ``(spark, tables_dir)`` and their SQL checks
"""

__version__ = "0.1.0"
