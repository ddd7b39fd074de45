"""Order analytics on Spark: from raw JSON shop events to tested tables, histories and reports."""

__version__ = "0.1.0"
