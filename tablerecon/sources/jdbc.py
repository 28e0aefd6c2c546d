"""A user's SQL query on a relational database as a comparison side.

The query text goes to the database unchanged, wrapped as a subquery so that
Spark can partition the read and push a row count or a row limit. Each
dialect states its limit syntax and JDBC URL form. Credentials are passed as
reader options and never logged.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyQueryError(ValueError):
    """A database source needs SQL text."""


@dataclass(frozen=True)
class Dialect:
    name: str
    default_port: int | None
    url: Callable[[dict], str]
    limit: Callable[[str, int], str]
    driver: str


def _subquery(sql: str) -> str:
    return f"({sql.strip().rstrip(';')}) q"


def _limit_clause(sql: str, n: int) -> str:
    return f"SELECT * FROM {_subquery(sql)} LIMIT {int(n)}"


def _top_clause(sql: str, n: int) -> str:
    return f"SELECT TOP {int(n)} * FROM {_subquery(sql)}"


def _fetch_first(sql: str, n: int) -> str:
    return f"SELECT * FROM {_subquery(sql)} FETCH FIRST {int(n)} ROWS ONLY"


def _host_url(scheme: str, port: int) -> Callable[[dict], str]:
    return lambda p: f"jdbc:{scheme}://{p['host']}:{p.get('port') or port}/{p.get('database', '')}"


def _sqlserver_url(p: dict) -> str:
    parts = [f"jdbc:sqlserver://{p['host']}:{p.get('port') or 1433}", f"databaseName={p.get('database', '')}"]
    if p.get("integrated_security"):
        parts.append("integratedSecurity=true")
    parts.append(f"encrypt={'true' if p.get('encrypt', True) else 'false'}")
    parts.append(f"trustServerCertificate={'true' if p.get('trust_server_certificate') else 'false'}")
    return ";".join(parts)


def _oracle_url(p: dict) -> str:
    return f"jdbc:oracle:thin:@//{p['host']}:{p.get('port') or 1521}/{p.get('service', 'orclpdb1')}"


def _snowflake_url(p: dict) -> str:
    opts = {
        "db": p.get("database", ""),
        "schema": p.get("schema", "PUBLIC"),
        "warehouse": p.get("warehouse", ""),
        "role": p.get("role", ""),
    }
    query = "&".join(f"{k}={v}" for k, v in opts.items() if v)
    return f"jdbc:snowflake://{p['account']}.snowflakecomputing.com/?{query}"


# Supported databases: name, default port, URL form, row-limit syntax, driver class.
DIALECTS: dict[str, Dialect] = {
    "postgres": Dialect("postgres", 5432, _host_url("postgresql", 5432), _limit_clause, "org.postgresql.Driver"),
    "mysql": Dialect("mysql", 3306, _host_url("mysql", 3306), _limit_clause, "com.mysql.cj.jdbc.Driver"),
    "sqlserver": Dialect("sqlserver", 1433, _sqlserver_url, _top_clause, "com.microsoft.sqlserver.jdbc.SQLServerDriver"),
    "oracle": Dialect("oracle", 1521, _oracle_url, _fetch_first, "oracle.jdbc.OracleDriver"),
    "snowflake": Dialect("snowflake", None, _snowflake_url, _limit_clause, "net.snowflake.client.jdbc.SnowflakeDriver"),
    "redshift": Dialect("redshift", 5439, _host_url("redshift", 5439), _limit_clause, "com.amazon.redshift.jdbc42.Driver"),
}


def count_query(sql: str) -> str:
    """The row count of a query, computed by the database."""
    return f"SELECT COUNT(*) AS row_count FROM {_subquery(sql)}"


def jdbc_options(dialect: str, params: dict, sql: str, row_limit: int | None = None) -> dict[str, str]:
    """Reader options for ``spark.read.format('jdbc')`` (without credentials)."""
    if not sql or not sql.strip():
        raise EmptyQueryError("SQL query is required")
    d = DIALECTS[dialect]
    text = d.limit(sql, row_limit) if row_limit else sql.strip().rstrip(";")
    return {"url": params.get("url") or d.url(params), "dbtable": _subquery(text), "driver": params.get("driver", d.driver)}


def sql_query_scan(
    spark: SparkSession,
    dialect: str,
    params: dict,
    sql: str,
    row_limit: int | None = None,
    partitioning: dict | None = None,
    **options: str,
) -> tuple[DataFrame, DataFrame]:
    """Read a query result as a side, plus a one-row pushed count (``rows``).

    ``partitioning`` takes ``column``, ``lower``, ``upper`` and ``num`` to
    split the read into parallel range queries. Persist the result if several
    views read it, so that every view sees the same rows.
    """
    base = jdbc_options(dialect, params, sql, row_limit)
    reader = spark.read.format("jdbc").options(**base).options(**options)
    if partitioning:
        reader = reader.options(
            partitionColumn=partitioning["column"],
            lowerBound=str(partitioning["lower"]),
            upperBound=str(partitioning["upper"]),
            numPartitions=str(partitioning["num"]),
        )
    data = reader.load()
    counted = (
        spark.read.format("jdbc")
        .options(**{**base, "dbtable": _subquery(count_query(sql))})
        .options(**options)
        .load()
        .select(F.col("row_count").cast("long").alias("rows"))
    )
    if row_limit:
        counted = data.agg(F.count(F.lit(1)).alias("rows"))
    return data, counted
