"""A Spark data warehouse for taxi trips delivered as one Parquet file per month."""

__version__ = "0.1.0"
