"""tablewise: Spark-native analyses over a sales star schema, multi-sport games
entries and a restaurant's loyalty purchases.

The package is organised by concern:

* ``sources``   declared schemas, typed readers, ingestion and keyed merges
* ``functions`` column expressions (fiscal calendar, exact rounding, rewards)
* ``operators`` schema-independent DataFrame operators (tie-aware ranks,
  relational division, period comparison, shares, pivoted counts, ...)
* ``plans``     the analyses themselves, one function per report
* ``streaming`` Structured Streaming jobs over the purchase, fact and entry feeds

Every function builds a lazy logical plan from built-in Spark expressions;
nothing collects data to the Spark driver.
"""

__version__ = "0.1.0"
