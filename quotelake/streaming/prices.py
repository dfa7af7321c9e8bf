"""Structured Streaming: keeping the staged price history current as lines arrive.

Each micro-batch is folded to its winning line per (symbol, trade_date), the one with
the smallest ranking (load_ts, delivery_id, line_no), and appended to a change log
folder named by the batch id.  A key's winner is the winner among those of its
batches, so the staged history is :func:`merge_price_history` applied to the change
log, and the stream needs no state in memory that grows with the history.

The change log is only ever added to.  The checkpoint folder holds the source offsets,
so a stopped stream restarts from its saved progress.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.history import HISTORY_COLUMNS, merge_price_history, winning_lines
from quotelake.plans import storage
from quotelake.schemas import PRICE_COLUMNS, PRICE_ROWS

_VALUES = [*PRICE_COLUMNS, "volume", "source_name"]
LOG_COLUMNS = ["delivery_id", "line_no", "symbol", "trade_date", *_VALUES, "load_ts"]


def _append_changes(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes another attempt folder; the log is read with a
        # min per key, so a repeated change is harmless.
        attempt = uuid.uuid4().hex[:12]
        winning_lines(batch).select(*LOG_COLUMNS).write.mode("errorifexists").parquet(f"{log_dir}/batch-{batch_id:012d}-{attempt}")

    return write


def read_landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed price lines as a stream from a folder (or glob pattern) of Parquet files.

    A single file is watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(PRICE_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "*" not in source and storage.exists(spark, source) and not storage.is_dir(spark, source):
        folder, _, name = source.rstrip("/").rpartition("/")
        reader, source = reader.option("pathGlobFilter", name), folder
    return reader.parquet(source)


def start_price_landings(spark: SparkSession, source: str, log_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from a folder of landed price lines (or a single file)."""
    lines = read_landing_stream(spark, source, max_files_per_trigger)
    writer = (
        lines.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_changes(log_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    if not storage.exists(spark, log_dir):
        return spark.createDataFrame([], PRICE_ROWS).select(*HISTORY_COLUMNS)
    changes = spark.read.schema(PRICE_ROWS).option("recursiveFileLookup", "true").parquet(log_dir)
    return merge_price_history(changes)


def staged_history_from_stream(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Run the stream over everything available at ``source`` and return the staged history."""
    log_dir, checkpoint = f"{work_dir}/changes", f"{work_dir}/checkpoint"
    query = start_price_landings(spark, source, log_dir, checkpoint)
    query.awaitTermination()
    return read_change_log(spark, log_dir)
