"""Stored Parquet tables addressed by name under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingSourceError(LookupError):
    """A comparison names a table that does not exist."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``data_dir``."""
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise MissingSourceError(name) from err
        raise


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """True when ``name`` resolves to a readable table (only its schema is read)."""
    try:
        read_table(spark, data_dir, name)
    except MissingSourceError:
        return False
    return True


def stored_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder that a job fills step by step, or None while nothing is in it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
