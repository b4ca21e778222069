"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a folder of Parquet tables or a store, and is treated as read-only. A query for a job that
modifies tables is a full dry run: it performs all of the job's writes on a sandbox store in the shared
folder and returns the job's results. To persist changes to a store, use ``jobflow.plans`` and
``jobflow.streaming``.
"""
