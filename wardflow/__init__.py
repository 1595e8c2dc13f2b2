"""Hospital operations analytics on PySpark: loading, integrity, reports, change feeds, models."""

__version__ = "0.1.0"
