"""Continuous ingest of delivered behaviour-log files.

Files are picked up as they land, whole, oldest first.  Each micro-batch is
parsed with the batch ingest's rules and written with per-file partition
overwrite, so a micro-batch replayed after a stop rewrites the same
partitions instead of appending duplicates; the stream's checkpoint records
which files were taken, so none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import store
from ..sources import text_ingest

# Files that keep an old modification time, such as a backfill, are loaded too.
ANY_AGE = "36500d"


def delivered_lines_stream(spark: SparkSession, landing_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Files landing below ``landing_dir`` as a stream of
    ``(file, line_no, line)``, ``file`` being the path relative to it."""
    root = store.qualified(spark, landing_dir).rstrip("/") + "/"
    raw = (spark.readStream.format("text").option("wholetext", True)
           .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", True)
           .option("maxFileAge", ANY_AGE)
           .load(landing_dir))
    named = raw.select(
        text_ingest.relative_name(F.col("_metadata.file_path"), root).alias("file"), "value")
    return text_ingest.number_lines(named)


def start_ingest(lines: DataFrame, kind: str, target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append typed rows and quarantined lines of each micro-batch below
    ``target`` (same layout as the batch ingest)."""
    parse, _ = text_ingest.PARSERS[kind]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed, quarantine = parse(batch)
        text_ingest.write_by_file(typed, f"{target}/rows")
        text_ingest.write_by_file(quarantine, f"{target}/quarantine")
        batch.select("file").distinct().withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("append").parquet(f"{target}/loaded")
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_rows(spark: SparkSession, target: str, kind: str = "behavior") -> DataFrame:
    _, schema = text_ingest.PARSERS[kind]
    return text_ingest.read_table(spark, f"{target}/rows", schema)
