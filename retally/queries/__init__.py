"""Predefined reports and job runs, each a function of ``(spark, data_dir)``.

``data_dir`` contains one Parquet file or directory per dataset, named ``<dataset>.parquet``. Queries
that write output use a new scratch directory and return the data read back from it. The ``*_sql``
modules provide independent reference implementations in DuckDB SQL for the tests to compare against.
"""
