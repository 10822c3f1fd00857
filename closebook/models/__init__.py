"""Spark ML models that predict expected values for comparison with the reported figures."""
