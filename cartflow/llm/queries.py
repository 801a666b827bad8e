"""The text and vector operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns one small row for each document, vector or
piece: digests and counts instead of the long values the operators produce.
"""

from __future__ import annotations

import os
from functools import cache
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import audit, bpe, licenses, packing, pii, search, sharding, simhash, substring, toxicity, urls, vectors
from cartflow.llm.common import finite_vector

SHARDS = 40
NEIGHBOURS = 5
QUERY_EVERY = 50
#: (host, path, verdict) of the rules for web pages.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def pseudonym_key() -> str:
    """The secret key of pseudonyms, from the environment variable PSEUDONYM_KEY.

    Without one, a random key is drawn for this process and forgotten with it: its pseudonyms
    can't be traced back, nor linked to those of another run.
    """
    return os.environ.get("PSEUDONYM_KEY") or token_hex(32)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text by byte-level BPE, decode it again, and digest both."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    both = bpe.decode(bpe.encode(read(spark, data_dir, "documents"), ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut word sequences that an earlier document has too, and digest what each text keeps."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cut = substring.without_repeats(docs, keep_layout=False, counts="counts")
    return cut.select("doc_id", "counts.n_words", "counts.n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pii.pseudonymise(read(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key())


def packed(docs: DataFrame) -> DataFrame:
    """Place every document's tokens in sequences of 2048; one row for each piece."""
    pieces = packing.pieces(docs, vocabulary_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packed(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector by inner product of its quantised components."""
    rows = read(spark, data_dir, "embeddings").where("vec_id is not null").where(finite_vector("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    quantised = rows.select("vec_id", whole.alias("vector"))
    found = search.top_k(quantised, quantised.where(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS)
    return found.withColumn("score", F.col("score").cast("long"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names, and where."""
    return licenses.license_scan(read(spark, data_dir, "documents"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors; the smallest vec_id of each group is kept."""
    return vectors.near_duplicates(read(spark, data_dir, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equal counts with copies together."""
    placed = sharding.shard_documents(read(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each label of the chain for every document, and whether it is rejected."""
    docs = read(spark, data_dir, "documents")
    chain = toxicity.train(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity("text", chain).alias("scores")).select("doc_id", "scores.*")
    return scored.withColumn("rejected", F.col("toxic") >= toxicity.THRESHOLD)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes, in every order, for each language."""
    return audit.audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every web page by its URL."""
    pages = read(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(pages, rules, urls.listed_domains(pages))
