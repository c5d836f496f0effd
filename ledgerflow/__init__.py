"""Load bank, broker and exchange data into a Parquet warehouse and analyse it on Spark."""

__version__ = "0.1.0"
