"""Complete jobs and reports.

Each public job is a function of ``(spark, data_dir)`` that reads the landed
tables under ``data_dir`` (``weather_rows``, ``csv_deliveries``,
``lake_objects``, ``stations``, ``provinces``) and returns a DataFrame.
Where a job's result can be stated in plain SQL, the module also holds that
SQL (DuckDB dialect, over views named like the tables) as a constant ending
in ``_SQL``; the test-suite compares the two.
"""
