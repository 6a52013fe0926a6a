"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has consumed its input.

    Raises the query's error, if any. The checkpoint lets a later start resume
    where this one stopped.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait until all queries have ended; when one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    except Exception:
        for query in queries:
            query.stop()
        raise


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str, **options: str) -> DataStreamWriter:
    """Exactly-once file sink: rows are appended to Parquet files at ``path``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer


def read_sink(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of a file sink, honouring its commit log."""
    return spark.read.format(fmt).load(path)


def start(writer: DataStreamWriter, name: str | None = None,
          interval: str | None = None) -> StreamingQuery:
    """Start a continuous query; it resumes from its checkpoint's offsets and state if it has run before."""
    if name:
        writer = writer.queryName(name)
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def stop(query: StreamingQuery, timeout_seconds: float = 10.0) -> None:
    """Stop a query cleanly: the current micro-batch finishes or is abandoned before its commit."""
    query.stop()
    query.awaitTermination(timeout_seconds)


def interrupt(writer: DataStreamWriter) -> None:
    """Start ``writer`` and stop it as soon as it works on a micro-batch; a later start resumes from the checkpoint."""
    query = writer.start()
    while query.isActive and not (query.status["isTriggerActive"] and query.status["isDataAvailable"]) and not query.lastProgress:
        time.sleep(0.02)
    stop(query)


def print_stream(stream: DataFrame, rows: int = 20, truncate: bool = False,
                 checkpoint: str | None = None) -> DataStreamWriter:
    """A console writer that prints every micro-batch's records, as a monitor does."""
    writer = (stream.writeStream.format("console").outputMode("append")
              .option("numRows", rows).option("truncate", str(truncate).lower()))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer
