"""Periodic payment and loss reporting on Spark: periods, SQL templates, Excel and notifications."""

__version__ = "0.1.0"
