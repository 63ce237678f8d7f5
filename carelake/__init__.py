"""carelake: health-insurance data lake jobs on Apache Spark.

The package turns raw beneficiary, claim and prescription-drug deliveries into typed,
cleaned and checked tables, and profiles the delivered files themselves. Every job is a
function from DataFrames (or a lake folder) to a DataFrame, so Catalyst plans the whole
chain and the work spreads over the cluster.

Layout:

- ``functions``: column expressions (lenient typing, code cleaning, path parsing).
- ``sources``: readers for the raw tables and for the delivered files (ZIP and CSV).
- ``operators``: staging, silver, quality checks, analytics and profiling.
- ``plans``: multi-step jobs that write tables (conversion, catalog, refresh, loads).
- ``streaming``: Structured Streaming jobs over arriving deliveries.
"""

__version__ = "0.1.0"
