"""Loaders for the input tables in a data directory, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.cleaning import enrich
from roadmetrics.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema of the given input table."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an input table from the data directory."""
    return read_input(spark, table_path(data_dir, table), table)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw readings."""
    return load_table(spark, data_dir, "readings")


def load_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail rows with all calendar columns, cleaned on the fly for queries that need no materialized table."""
    return enrich(load_readings(spark, data_dir))
