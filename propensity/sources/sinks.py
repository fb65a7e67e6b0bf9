"""Text delivery of result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_lines(lines: DataFrame, path: str, column: str = "line",
                     order_by: str | None = None) -> None:
    """Write one text line per row.

    Without ``order_by`` the write is fully distributed (one file per
    partition).  With ``order_by`` the lines go to a single file in that
    order; use it only for bounded outputs such as a top-k list, since one
    task writes them all.
    """
    out = lines
    if order_by is not None:
        out = lines.repartition(1).sortWithinPartitions(order_by)
    out.select(column).write.mode("overwrite").text(path)


def read_text_lines(spark, path: str) -> list[str]:
    """The lines of a delivered single-file folder, in file order (a bounded
    read-back check)."""
    return [r.value for r in spark.read.text(path).collect()]
