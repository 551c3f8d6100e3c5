"""Clean ticket events as they land and append them once each to the cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from escalade.operators import cleaning
from escalade.sources.schemas import TICKET_EVENTS
from escalade.sources.tables import is_folder, table_path

#: Size of the files that one batch of a stream reads.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` in ``folder``: single files named for it, or its folder of parts.

    A batch takes files up to ``BATCH_BYTES``, or ``max_files`` of them where
    that is given.  Every batch has work of its own, so many small files
    shall not make many batches.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if is_folder(spark, table_path(folder, table)):
        return reader.parquet(table_path(folder, table))
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def clean_events_stream(events: DataFrame, aliases=cleaning.DEFAULT_EVENT_ALIASES,
                        types=cleaning.DEFAULT_EVENT_TYPES) -> DataFrame:
    """Cleaned events with replayed ``event_id`` values dropped.

    Cleaning is row by row; the replay check keeps each written
    ``event_id`` in the checkpointed state store (use the RocksDB provider
    for large key counts), so a replay arriving in any later batch is not
    written again.
    """
    return cleaning.clean_ticket_events(events, aliases, types).dropDuplicates(["event_id"])


def stream_clean_ticket_events(spark: SparkSession, source: str, target: str, checkpoint: str,
                               table: str = "ticket_events", max_files: int | None = None) -> DataFrame:
    """Run the cleaning stream over everything available, then return the cleaned table.

    Progress lives in ``checkpoint``; stopping and restarting resumes there
    with no row lost or repeated, as the file sink commits each batch once.
    """
    stream = clean_events_stream(read_stream(spark, source, table, TICKET_EVENTS, max_files))
    q = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(stream.schema).parquet(target)
