"""Bulk export of staged and warehouse tables to an external relational database.

Each table is written with Spark's JDBC writer: every partition inserts in
batches of ``batch_size`` rows over its own connection, and ``truncate``
replaces earlier contents while keeping the target table definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 500, connections: int | None = None) -> None:
    """Replace the contents of ``table`` at ``url`` with ``df``."""
    out = df.coalesce(connections) if connections else df
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true")
        .options(**(properties or {}))
        .mode("overwrite")
        .save()
    )


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                  batch_size: int = 500) -> dict[str, int]:
    """Write several tables; returns the row count of each as written."""
    counts = {}
    for name, df in tables.items():
        write_table(df, url, name, properties, batch_size)
        counts[name] = df.count()
    return counts
