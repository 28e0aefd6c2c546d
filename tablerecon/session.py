"""Where jobs keep intermediate and written results.

Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir`` (a path every executor can reach) or, where that is
unset, in the warehouse folder, each run in a fresh sub-folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The first one set: ``spark.checkpoint.dir``, the context's checkpoint folder, the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset.checkpoint() at the shared folder if the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tablerecon/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that it is computed once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
