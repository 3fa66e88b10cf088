"""Clean, profile and forecast household electricity readings with PySpark."""

__version__ = "0.1.0"
