"""ticketlake: help-desk ticket documents into a clean, incrementally merged
report table, with Spark DataFrames."""

__version__ = "0.1.0"
