"""A PySpark lakehouse for three feeds: daily share prices, hourly weather and yearly indicators."""

__version__ = "0.1.0"
