"""tallyroll: retail order analytics on Apache Spark.

The package turns a dirty order-line extract into a clean, audited sales
table and computes sales reports, rankings, cohorts, RFM and k-means
segments, anomaly flags, forecast-ready daily series and a star schema with
sliceable BI measures. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans it and the work
runs on the executors.

Subpackages:

* ``sources``   - table loaders, declared schemas, file readers and writers.
* ``functions`` - reusable ``Column`` builders: measures, bands, dates, text.
* ``operators`` - distributed building blocks: global numbering, exact
  quantiles, size-checked lookups, clustering, isolation forest.
* ``plans``     - the report, cleaning, customer, star-schema and dashboard
  jobs, each as a function of DataFrames plus a ``*_job(spark, folder)``
  runner that reads the tables from a folder.
* ``streaming`` - Structured Streaming versions of extract deduplication and
  the monthly trend.
"""

__version__ = "0.1.0"
