"""starloom: weather-station ETL on Spark.

Turns raw station observations (delivered CSV lines and a JSON object lake
keyed by city and date) into an analysis-ready star schema: a date
dimension, a location dimension and a fact table with reproducible surrogate
keys. Every step is a DataFrame -> DataFrame or Column -> Column function so
that Catalyst plans the whole job and Spark runs it in parallel.

Layout:

* ``starloom.functions``  column expressions (dates, numbers, lake keys, JSON bodies)
* ``starloom.operators``  DataFrame operators (cleaning, keys, star building, checks)
* ``starloom.sources``    readers for the landed tables, CSV files and the object lake
* ``starloom.sinks``      warehouse and lake writers
* ``starloom.plans``      complete jobs and reports, each a function of ``(spark, data_dir)``
* ``starloom.streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
