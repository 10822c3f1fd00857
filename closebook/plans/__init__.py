"""Batch jobs.

Each module has DataFrame transformations, which hold the logic, and job entry points that take
``(spark, data_dir)`` and apply them to the source tables. ``sql/<job>.sql`` is a job's reference
query in plain DuckDB SQL, and the tests compare the job's output against it.
"""
