"""PySpark jobs that compute client analytics for a bank's dashboards."""

__version__ = "0.1.0"
