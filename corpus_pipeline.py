"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before it wrote. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import decontaminate, packing, quality, secrets, simhash
from rollcall.llm.annotate import row_key
from rollcall.llm.queries import dictionary, read
from rollcall.session import fresh_folder


#: Ordinary texts hold shorter benchmark items by chance. They are no reason to drop a document.
SHORTEST_ITEM = 8


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the current quality policy rejects."""
    found = quality.ledger(docs, into="_ledger")
    return found.where(quality.passes(quality.PROSE, F.col("_ledger.failures"))).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.first_of_each(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item of at least ``SHORTEST_ITEM`` words."""
    items = read(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= SHORTEST_ITEM)
    found = decontaminate.leaks(docs, items)
    found = found.select(F.struct(F.col("doc_id").alias("id"), "row").alias("_row")).distinct()
    return docs.withColumn("_row", row_key("doc_id")).join(found, "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in place of each secret and counts the characters anew."""
    clean = secrets.redact(docs, secrets.secrets(docs, dictionary()))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every piece of every document to a training sequence."""
    return packing.pack(packing.measured(docs, "doc_id", "source"), capacity=2048)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the ``documents`` table of a folder and returns the last result."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
