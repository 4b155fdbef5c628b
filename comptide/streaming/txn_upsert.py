"""Streaming upsert of transaction deliveries into a table keyed by natural key.

Deliveries are read as a Parquet file stream with the declared transaction
schema.  Each micro-batch is merged into the keyed table: per natural key
(order, line, subline, event type) the row with the latest ``loaded_at``,
then highest ``txn_id``, wins, whatever order the deliveries arrive in.
Progress is checkpointed, and each micro-batch writes its own epoch folder
idempotently (folding them every few epochs), so a stopped stream resumes
without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptide import constants as K
from comptide.sources.schemas import SCHEMAS
from comptide.streaming.keyed_table import merge_epoch, read_table

KEY = list(K.LINE_KEY)
ORDER = ["loaded_at", "txn_id"]


def start_txn_upsert(spark: SparkSession, deliveries: str, target: str, checkpoint: str,
                     compact_every: int = 8, files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream from ``deliveries`` into ``target``; returns the StreamingQuery."""
    reader = spark.readStream.schema(SCHEMAS["txns"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(deliveries).select(*SCHEMAS["txns"].fieldNames())

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_epoch(batch, target, int(epoch_id), KEY, ORDER, compact_every)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def upserted_txns(spark: SparkSession, target: str) -> DataFrame:
    """Current contents of the upserted transaction table."""
    return read_table(spark, target, SCHEMAS["txns"], KEY, ORDER)
