"""Loading, warehousing and analysis of money transfers on Apache Spark."""

__version__ = "0.3.0"
