"""Card-transaction warehousing and fraud analytics on PySpark."""

__version__ = "0.1.0"
