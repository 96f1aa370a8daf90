"""Product certification tracking on Spark: turns manually maintained spreadsheets into records, feeds and reports."""

__version__ = "0.1.0"
