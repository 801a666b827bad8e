"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, passages that repeat
across documents are cut, personal data is replaced by pseudonyms, and what is left is packed.
Each stage takes (spark, docs, data_dir) and all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import packing, pii, queries, simhash, substring, toxicity
from cartflow.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    chain = toxicity.train(docs, queries.read(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity("text", chain)["toxic"] < toxicity.THRESHOLD)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long word sequences that an earlier one has too."""
    cut = substring.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pii.pseudonymise(docs, queries.pseudonym_key())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids and their place in the training sequences.

    A sequence is the ``ids`` of its rows joined in order of ``offset``; see ``packing.pieces``.
    """
    return packing.pack(packing.pieces(docs, queries.vocabulary_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeats),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each stored before the next begins."""
    docs = queries.read(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
