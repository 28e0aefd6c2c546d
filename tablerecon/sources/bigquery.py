"""A BigQuery query result as a comparison side.

Reads through the open-source Spark BigQuery connector
(``format('bigquery')``), which must be on the classpath. Authentication is
either the user's application-default login or a service-account key file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablerecon.sources.jdbc import EmptyQueryError


def bigquery_options(
    sql: str,
    project: str | None = None,
    location: str = "US",
    credentials_file: str | None = None,
    row_limit: int | None = None,
    materialization_dataset: str | None = None,
) -> dict[str, str]:
    if not sql or not sql.strip():
        raise EmptyQueryError("SQL query is required")
    text = sql.strip().rstrip(";")
    if row_limit:
        text = f"SELECT * FROM ({text}) q LIMIT {int(row_limit)}"
    opts = {"query": text, "viewsEnabled": "true", "location": location}
    if project:
        opts["parentProject"] = project
    if credentials_file:
        opts["credentialsFile"] = credentials_file
    if materialization_dataset:
        opts["materializationDataset"] = materialization_dataset
    return opts


def bigquery_scan(spark: SparkSession, sql: str, **kwargs) -> DataFrame:
    """Read a BigQuery query result (see :func:`bigquery_options` for arguments)."""
    return spark.read.format("bigquery").options(**bigquery_options(sql, **kwargs)).load()
