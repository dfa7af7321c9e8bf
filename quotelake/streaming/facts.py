"""Insert-only fact merge fed by the price stream.

Each micro-batch first records its winning lines (as in
:mod:`quotelake.streaming.prices`).  It then recomputes fact candidates for
the symbols the batch touched, over their whole staged history (a new day's
20-day measures need the days before it), and appends only the rows whose
(date_key, company_key) is not stored yet.  Stored rows are never corrected;
the exponential average is recomputed when the fact is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.facts import fact_candidates
from quotelake.operators.history import HISTORY_COLUMNS, winning_lines
from quotelake.operators.indicators import with_ema
from quotelake.plans import storage
from quotelake.schemas import FACT_COLUMNS, PRICE_ROWS
from quotelake.streaming.prices import LOG_COLUMNS, read_change_log, read_landing_stream

FACT_SCHEMA = (
    "date_key int, company_key bigint, symbol string, open_price decimal(12,4), high_price decimal(12,4), "
    "low_price decimal(12,4), close_price decimal(12,4), volume bigint, traded_value decimal(20,2), "
    "daily_return_pct decimal(10,4), intraday_range decimal(12,4), sma_20 decimal(12,4), ema_20 decimal(12,4), "
    "volatility_20 decimal(10,4)"
)


def read_stored_facts(spark: SparkSession, fact_dir: str) -> DataFrame:
    if not storage.exists(spark, fact_dir):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.schema(FACT_SCHEMA).option("recursiveFileLookup", "true").parquet(fact_dir)


def _merge_batch(spark: SparkSession, dim_company: DataFrame, log_dir: str, fact_dir: str, n: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        changes = f"{log_dir}/batch-{attempt}"
        is_first = not storage.list_names(spark, log_dir)
        winning_lines(batch).select(*LOG_COLUMNS).write.mode("errorifexists").parquet(changes)
        changed = spark.read.schema(PRICE_ROWS).parquet(changes)
        if is_first:
            # There is nothing yet to merge the winners or their facts with.
            new = fact_candidates(changed.select(*HISTORY_COLUMNS), dim_company, n)
        else:
            history = read_change_log(spark, log_dir).join(changed.select("symbol").distinct(), "symbol", "left_semi")
            stored = read_stored_facts(spark, fact_dir)
            new = fact_candidates(history, dim_company, n).join(
                stored.select("date_key", "company_key"), ["date_key", "company_key"], "left_anti"
            )
        new.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(f"{fact_dir}/batch-{attempt}")

    return merge


def start_fact_merge(spark: SparkSession, source: str, dim_company: DataFrame, work_dir: str, n: int = 20,
                     max_files_per_trigger: int | None = None):
    """Start the merge stream from a folder of landed price lines (or a single file)."""
    lines = read_landing_stream(spark, source, max_files_per_trigger)
    return (
        lines.writeStream
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(_merge_batch(spark, dim_company, f"{work_dir}/changes", f"{work_dir}/fact", n))
        .trigger(availableNow=True)
        .start()
    )


def merged_facts(spark: SparkSession, work_dir: str, n: int = 20) -> DataFrame:
    """The stored fact rows with the exponential average over each company version."""
    stored = read_stored_facts(spark, f"{work_dir}/fact")
    return with_ema(stored, n).select(*FACT_COLUMNS)
