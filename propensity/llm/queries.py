"""The text and vector jobs over a folder of Parquet tables, each as a function
of session and folder that returns one digest row per result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import store
from ..session import STATE_VERSION, work_root
from . import chat, credentials
from .conversation_repair import apply_repairs, conversation_digests, find_faults, plan_repairs
from .decontamination import with_overlap
from .importance_resampling import resample
from .language import language_classifier
from .neighbours import nearest_neighbours
from .packing import pack_pieces
from .personal_data import KINDS, personal_data_finder
from .residual_packing import pack_residually
from .sharding import assign_shards, rebalance_stored, slot_bytes, slot_of
from .shingle_join import similar_groups
from .tokens import SEQUENCE, cut_pieces
from .toxicity import toxicity_scorer

SHARDS = 40
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """The fold of a document, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = cut_pieces(table(spark, folder, "documents"), tokenizer_file())
    digest = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(store.materialize(digest, "pieces"))


def tree_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies; only long documents are cut."""
    pieces = cut_pieces(table(spark, folder, "documents"), tokenizer_file(), end_id=2, rest_first=True)
    digest = pieces.select("doc_id", F.ceil(F.col("start") / SEQUENCE).cast("int").alias("piece"), "start", "length",
                           F.crc32("ids").alias("ids_crc32"))
    return pack_residually(store.materialize(digest, "pieces"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of test items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = with_overlap(documents, table(spark, folder, "benchmark")).select("doc_id", F.col("overlap").alias("o"))
    return found.select(
        "doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("o.items", ","), 256).alias("items_sha256"),
        (F.col("o.n_hit") > 0).alias("contaminated"))


def _toxicity(spark: SparkSession, folder: str, documents: DataFrame):
    return toxicity_scorer(documents.where(_fold(4) != 2), table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from three of four folds."""
    documents = table(spark, folder, "documents")
    score = _toxicity(spark, folder, documents)
    return (documents.select("doc_id", (_fold(4) == 2).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of nearly equal bytes, by way of virtual slots.  The
    folder's slot map is kept, so that new documents move few of the old ones."""
    text = F.coalesce(F.col("text"), F.lit(""))
    records = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), slot_of(F.col("doc_id")).alias("virtual_slot"))
    # Named by the folder's path alone: the map outlives changes of its content.
    name = hashlib.sha256(store.qualified(spark, folder).encode()).hexdigest()[:16]
    slots = rebalance_stored(spark, f"{work_root(spark)}/{STATE_VERSION}/slot_maps/{name}",
                             slot_bytes(records, "virtual_slot", "size"), SHARDS)
    return assign_shards(records, "size", slots).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, as counts and spans."""
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return (documents.withColumn("known", credentials.known_credentials(F.col("text")))
            .withColumn("added", credentials.random_strings(F.col("text"), F.col("known")))
            .select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                    F.sha2(credentials.spans_text(F.col("known")), 256).alias("base_sha256"),
                    credentials.spans_text(F.array_sort(F.concat("known", "added"))).alias("spans")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, as counts and spans."""
    documents = table(spark, folder, "documents")
    find = personal_data_finder(documents)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("f.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return documents.select("doc_id", find("text").alias("f")).select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined("f.base"), 256).alias("base_sha256"), joined("f.spans").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four of five folds."""
    documents = table(spark, folder, "documents")
    classify = language_classifier(documents.where(_fold(5) != 0))
    return documents.select("doc_id", (_fold(5) == 0).alias("held_out"), classify("text").alias("c")).select(
        "doc_id", "held_out", F.col("c.lang").alias("lang_pred"), "c.score")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Formats text conversations and reads turns and loss text back from the
    result: ``conversations`` has ``conv_id, turn, role, text``."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("parts"))
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss")).alias("loss"))
    joined = F.concat_ws("", F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns of each
    conversation: ``turns`` has ``conv_id, turn, role, text``."""
    faults = store.materialize(find_faults(turns), "faults")
    plans = store.materialize(plan_repairs(faults), "plans")
    digests = conversation_digests(apply_repairs(faults, plans)).withColumnRenamed("conv_id", "id")
    return plans.join(digests, F.equal_null("conv_id", "id"), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the test items."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
