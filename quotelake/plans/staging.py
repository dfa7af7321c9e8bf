"""Staging tables in fixed places, each replaced as a whole.

A table's folder holds its versions and numbered pointer files.  A reload writes a new
version and then points at it, so readers see the previous rows until the new ones are
complete, and an interrupted reload leaves them as they are.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.warehouse import publish, published_snapshot
from quotelake.session import checkpoint_root


def staging_folder(spark: SparkSession, base_dir: str, name: str) -> str:
    """Where the staging table ``name`` of the landing tables in ``base_dir`` always lies."""
    source = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/staging/{source}/{name}"


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Make ``df`` the content of the table in ``folder``; it may read the table's present rows."""
    version = f"{folder}/versions/{uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    publish(df.sparkSession, folder, version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of the last complete reload; None before the first one."""
    version = published_snapshot(spark, folder)
    return spark.read.parquet(version) if version else None
