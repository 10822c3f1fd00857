"""Skew-tolerant DataFrame operators shared by the reports."""
