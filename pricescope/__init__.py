"""pricescope: price-history analytics and forecast evaluation on Spark.

Every job is a lazy DataFrame plan over raw market tables (catalog listings,
price pulls, model runs and model predictions).  Jobs cover every item in one
pass; nothing loops over items on the driver.

Layout:

* ``sources``   – declared-schema readers and idempotent table writers.
* ``functions`` – column expressions (keys, text, arithmetic, display text).
* ``operators`` – reusable DataFrame -> DataFrame building blocks.
* ``plans``     – the named jobs, each ``job(spark, base_dir, **params)``.
* ``streaming`` – Structured Streaming versions of the ingest jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
