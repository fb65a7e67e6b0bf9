"""Ingest of delivered comma-separated text files: typed rows plus a quarantine.

Lines arrive as ``(file, line_no, line)`` rows, either from a table of lines
or read from the delivered files themselves (``read_text_lines``).  Parsing is
pure column expressions: one trailing carriage return and a leading byte-order
mark are removed, blank lines and header lines are dropped, and every other
line is either a typed row or a quarantined line with its origin.  A
malformed line never fails the job.

Loads are idempotent per file: the typed and quarantine tables are
partitioned by source file and written with dynamic partition overwrite, and a
load log records finished files with a checksum.  A rerun skips logged files
unless they were delivered anew with other content; a file whose load was
interrupted is simply rewritten, so no file is loaded twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import store

BEHAVIOR_FIELDS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category", "time"]
CATALOG_FIELDS = ["item_id", "item_geohash", "item_category"]

BEHAVIOR_SCHEMA = ("user_id bigint, item_id bigint, behavior int, geohash string, category bigint, "
                   "ts timestamp_ntz, file string, line_no bigint")
CATALOG_SCHEMA = "item_id bigint, geohash string, category bigint, file string, line_no bigint"

_INTEGER = r"^[0-9]+\z"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2})\z"


def number_lines(files: DataFrame) -> DataFrame:
    """Whole-file rows ``(file, value)`` to numbered ``(file, line_no, line)``.

    A line feed ends a line; text after the last one is a line only if
    non-empty.
    """
    parts = files.select("file", F.split("value", "\n", -1).alias("parts"))
    lines = parts.select("file", F.size("parts").alias("n"),
                         F.posexplode("parts").alias("i", "line"))
    keep = (F.col("i") < F.col("n") - 1) | (F.col("line") != "")
    return lines.filter(keep).select(
        "file", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files below ``path`` as ``(file, line_no, line)``, with
    ``file`` relative to ``path`` (``behavior/part-1.csv``).

    Each file is read whole so that its lines can be numbered; a delivered
    file must fit in one task's memory.  Files are still spread over tasks.
    """
    root = store.qualified(spark, path).rstrip("/") + "/"
    raw = (spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
           .select(relative_name(F.col("_metadata.file_path"), root).alias("file"), "value"))
    return number_lines(raw)


def relative_name(file_path: Column, root: str) -> Column:
    """A file's path below the qualified ``root``; the file's own path is URL-encoded."""
    decoded = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, len(root) + 1, 1 << 30)


def clean_text(line: Column) -> Column:
    """Remove one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^\ufeff", "")


def _is_integer(c: Column) -> Column:
    return c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull()


def _parse(lines: DataFrame, header_token: str, n_fields: int):
    """Split into (kept lines with fields, dropped-line count expression)."""
    text = clean_text(F.col("line"))
    staged = lines.select("file", "line_no", "line", text.alias("text"))
    dropped = (F.trim(F.col("text")) == "") | F.col("text").contains(header_token)
    kept = staged.filter(~dropped).withColumn("f", F.split("text", ",", -1))
    return kept.withColumn("n_fields", F.size("f"))


BEHAVIOR_COLUMNS = ["user_id", "item_id", "behavior", "geohash", "category", "ts"]


def mark_behavior_lines(lines: DataFrame) -> DataFrame:
    """Behaviour-log lines, headers and blank ones dropped, with ``good`` and, if it
    holds, the typed columns.

    A good line has six fields: integer user, item and category ids, a
    behavior of exactly 1-4, any geohash (empty means unknown) and a time
    ``yyyy-MM-dd H`` on a real date with hour 0-23.
    """
    kept = _parse(lines, "user_id", 6)
    f = [F.get("f", F.lit(i)) for i in range(6)]
    m = [F.regexp_extract(f[5], _TIME, i) for i in range(1, 5)]
    ts = F.try_make_timestamp_ntz(m[0].try_cast("int"), m[1].try_cast("int"),
                                  m[2].try_cast("int"), m[3].try_cast("int"), F.lit(0), F.lit(0))
    parsed = kept.select(
        "file", "line_no", "line", "n_fields",
        f[0].alias("u"), f[1].alias("i"), f[2].alias("b"), f[3].alias("g"), f[4].alias("c"),
        F.when(f[5].rlike(_TIME), ts).alias("ts"))
    good = ((F.col("n_fields") == 6) & _is_integer(F.col("u")) & _is_integer(F.col("i"))
            & F.col("b").isin("1", "2", "3", "4") & _is_integer(F.col("c"))
            & F.col("ts").isNotNull())
    return parsed.select(
        "file", "line_no", "line", F.coalesce(good, F.lit(False)).alias("good"),
        F.col("u").try_cast("bigint").alias("user_id"), F.col("i").try_cast("bigint").alias("item_id"),
        F.col("b").try_cast("int").alias("behavior"), F.nullif(F.col("g"), F.lit("")).alias("geohash"),
        F.col("c").try_cast("bigint").alias("category"), "ts")


def parse_behavior_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` from behaviour-log lines."""
    marked = mark_behavior_lines(lines)
    typed = marked.filter("good").select(*BEHAVIOR_COLUMNS, "file", "line_no")
    quarantine = marked.filter(~F.col("good")).select("file", "line_no", F.col("line").alias("text"))
    return typed, quarantine


def parse_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` from catalog lines: three fields, integer item
    and category ids, any geohash (empty means unknown)."""
    kept = _parse(lines, "item_id", 3)
    f = F.col("f")
    parsed = kept.select("file", "line_no", "line", "n_fields",
                         f[0].alias("i"), f[1].alias("g"), f[2].alias("c"))
    good = (F.col("n_fields") == 3) & _is_integer(F.col("i")) & _is_integer(F.col("c"))
    marked = parsed.withColumn("good", F.coalesce(good, F.lit(False)))
    typed = marked.filter("good").select(
        F.col("i").cast("bigint").alias("item_id"), F.nullif(F.col("g"), F.lit("")).alias("geohash"),
        F.col("c").cast("bigint").alias("category"), "file", "line_no")
    quarantine = marked.filter(~F.col("good")).select("file", "line_no", F.col("line").alias("text"))
    return typed, quarantine


PARSERS = {"behavior": (parse_behavior_lines, BEHAVIOR_SCHEMA),
           "catalog": (parse_catalog_lines, CATALOG_SCHEMA)}


def write_by_file(df: DataFrame, path: str) -> None:
    """Replace exactly the source-file partitions present in ``df``."""
    (df.withColumn("source_file", F.col("file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A loaded table; one that no good line has reached yet is empty."""
    return spark.read.schema(schema).parquet(path).drop("source_file")


def load_files(spark: SparkSession, lines: DataFrame, kind: str, target: str) -> DataFrame:
    """Load delivered lines of not-yet-loaded files into ``target``.

    ``target`` receives ``rows`` (typed), ``quarantine`` and ``loaded`` (the
    load log) folders.  Returns the typed table.
    """
    parse, schema = PARSERS[kind]
    log_path = f"{target}/loaded"
    # A file counts as loaded only as long as its content is the same.
    files = lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), F.bit_xor(
        F.xxhash64("line_no", "line")).alias("content"))
    pending = lines
    if store.finished(spark, log_path):
        last = F.max_by(F.struct("lines", "content"), F.col("loaded_at"))
        done = spark.read.parquet(log_path).groupBy("file").agg(last.alias("f")).select("file", "f.*")
        files = files.join(done, ["file", "lines", "content"], "left_anti")
        pending = lines.join(files.select("file"), "file", "left_semi")
    files = files.withColumn("loaded_at", F.current_timestamp()).persist()
    pending = pending.persist()
    if files.limit(1).count():
        typed, quarantine = parse(pending)
        write_by_file(typed, f"{target}/rows")
        write_by_file(quarantine, f"{target}/quarantine")
        files.write.mode("append").parquet(log_path)
    pending.unpersist()
    files.unpersist()
    # Partition-overwrite writes leave no _SUCCESS marker at the table root;
    # the load log is the record of finished files.
    if not store.exists(spark, f"{target}/rows"):
        return spark.createDataFrame([], schema)
    return read_table(spark, f"{target}/rows", schema)
