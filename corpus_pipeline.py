"""Cleans a corpus of documents and packs it into training sequences.

Each stage works on what the one before it kept, stored as Parquet, and applies
its decision: toxic documents go, one document of each group of near copies
stays, documents that repeat test items go, personal data are replaced, and the
rest is cut and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm.decontamination import with_overlap
from propensity.llm.packing import pack_pieces
from propensity.llm.personal_data import personal_data_finder
from propensity.llm.queries import TOXIC_FROM, table, tokenizer_file
from propensity.llm.shingle_join import similar_groups
from propensity.llm.tokens import cut_pieces
from propensity.llm.toxicity import toxicity_scorer
from propensity.plans import store


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored as toxic go.  The scorer learns from all labelled ones."""
    score = toxicity_scorer(docs, table(spark, folder, "labels"))
    return docs.where(score("text") < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays.
    Documents without words, or without an id, are nobody's copy.  Rows that
    repeat an id are one document and stay or go together."""
    groups = similar_groups(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat a passage of a test item go."""
    found = with_overlap(docs, table(spark, folder, "benchmark"))
    return found.where("overlap.n_hit = 0").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data are replaced by their kind; ``n_chars`` follows the text."""
    find = personal_data_finder(docs)
    text = F.coalesce(find("text")["redacted"], F.col("text"))
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, placed in training sequences.  Only the pieces'
    lengths are sorted and ranked; their ids are joined to the places at the end."""
    pieces = store.materialize(cut_pieces(docs, tokenizer_file()).withColumn(
        "piece_id", F.monotonically_increasing_id()), "pieces")
    places = pack_pieces(pieces.select("piece_id", "doc_id", "start", "length"))
    return pieces.join(places.select("piece_id", "sequence_id", "offset"), "piece_id").drop("piece_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("test items", drop_test_items),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the stages to the folder's ``documents``."""
    docs, scratch = table(spark, folder, "documents"), store.new_scratch(spark)
    for number, (_, stage) in enumerate(STAGES):
        docs = store.materialize(stage(spark, docs, folder), f"stage{number}", scratch)
    return docs
