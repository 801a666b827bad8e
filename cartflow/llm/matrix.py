"""Sparse document-term matrix of a corpus, in shards of compressed sparse rows.

1. Each task cuts its texts into shards, numbers the words of a shard and counts them.
2. The shards' words meet in one dictionary that numbers every different word of the corpus.
   A word travels once for each shard that has it, not once for each time it is used.
3. Each shard looks up the corpus numbers of its own words and takes them over.

A word is a run of characters other than space and the ASCII controls from tab to carriage
return, taken as it stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.common import by_bytes
from cartflow.session import new_work_dir

SHARD_BYTES = 8 << 20
SHARDS_PER_FILE = 1  # Spark reads the nested rows of a file into memory together, up to thousands
NUMBERED_AT_ONCE = 1 << 20


class TermMatrix(NamedTuple):
    """``shards`` has one row for each shard: ``rows`` (the documents' columns but the text),
    ``sizes`` (different words of each row), and for all rows end to end ``terms`` (numbers of
    the words, ascending in a row of the shard's own numbering) and ``counts`` (how often each
    occurs). ``dictionary`` has each ``word`` with its number, ``term``, from 0 without gaps."""

    shards: DataFrame
    dictionary: DataFrame


def shard_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(sizes, terms, counts, words) of one shard, numbering words as they come."""
    trimmed = pc.ascii_trim_whitespace(texts)
    split = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    lengths = pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False)
    coded = split.flatten().dictionary_encode()
    width = max(1, len(coded.dictionary))
    cell = np.repeat(np.arange(len(texts), dtype=np.int64), lengths) * width + coded.indices.to_numpy(zero_copy_only=False)
    cells, counts = np.unique(cell, return_counts=True)
    row, term = np.divmod(cells, width)
    return np.bincount(row, minlength=len(texts)), term, counts, coded.dictionary


def one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def number_words(counted: DataFrame) -> DataFrame:
    """The different words of all shards, numbered from 0 in each partition (``part``).

    Rows without a shard hold ``words`` in order, the number of the first being ``first``. The
    others tell a shard that its words at ``places`` have the numbers ``ranks``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, last, waiting = TaskContext.get().partitionId(), 0, None, []

        def for_shards() -> pa.RecordBatch:
            shard, place, rank = map(np.concatenate, zip(*waiting))
            order = np.argsort(shard, kind="stable")
            heads = np.flatnonzero(np.diff(shard[order], prepend=-1))
            offsets = pa.array(np.append(heads, len(order)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order].astype(np.int32))) for x in (place, rank)]
            n = len(heads)
            return pa.record_batch([pa.array(np.full(n, part)), pa.array(shard[order][heads]), *lists, pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.string()))], names)

        for batch in batches:
            words = batch.column("word")
            new = np.ones(len(words), bool)
            new[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
            new[:1] = [w.as_py() != last for w in words[:1]]
            waiting.append((batch.column("shard").to_numpy(), batch.column("place").to_numpy(), seen - 1 + np.cumsum(new)))
            found = words.filter(pa.array(new))
            yield pa.record_batch([pa.array([part]), *(pa.nulls(1, t) for t in (pa.int64(), *[pa.list_(pa.int32())] * 2)), pa.array([seen]), one_list(found)], names)
            seen += len(found)
            last = words[-1].as_py() if len(words) else last
            if sum(len(w[0]) for w in waiting) >= NUMBERED_AT_ONCE:
                yield for_shards()
                waiting = []
        if waiting:
            yield for_shards()

    names = ["part", "shard", "places", "ranks", "first", "words"]
    words = counted.select("shard", F.posexplode("words").alias("place", "word"))
    ordered = words.repartition("word").sortWithinPartitions("word")
    return ordered.mapInArrow(run, "part long, shard long, places array<int>, ranks array<int>, first long, words array<string>")


def term_matrix(docs: DataFrame, text: str = "text") -> TermMatrix:
    """The word counts of ``docs``; all its other columns stay with their row.

    A null or empty text is a row without words. Repeated rows stay apart. An empty table has
    no shards and no words. What shards and words are made from is stored under the session's
    checkpoint folder.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "term-matrix")
    others = [c for c in docs.columns if c != text]
    row_type = docs.select(*others).schema

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in by_bytes(batches, text, SHARD_BYTES):
            sizes, terms, counts, words = shard_counts(batch.column(text))
            rows = pa.StructArray.from_arrays([batch.column(c) for c in others], others)
            lists = [rows, *(pa.array(x.astype(np.int32)) for x in (sizes, terms, counts)), words]
            yield pa.record_batch([pa.array([shard]), *map(one_list, lists)], ["shard", "rows", "sizes", "terms", "counts", "words"])
            shard += 1

    fields = [("rows", row_type), ("sizes", T.IntegerType()), ("terms", T.IntegerType()), ("counts", T.IntegerType()), ("words", T.StringType())]
    schema = T.StructType([T.StructField("shard", T.LongType()), *(T.StructField(n, T.ArrayType(t)) for n, t in fields)])
    docs.select(*others, F.col(text).cast("string").alias(text)).mapInArrow(count, schema).write.option("compression", "zstd").option("maxRecordsPerFile", SHARDS_PER_FILE).parquet(f"{folder}/counted")
    counted = spark.read.parquet(f"{folder}/counted")

    number_words(counted).write.option("compression", "zstd").parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")
    # One row for each partition that numbered words.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbers.where("shard is null").groupBy("part").agg(F.sum(F.size("words")).alias("n"))
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbers = numbers.join(F.broadcast(starts), "part")

    def renumber(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                terms = row.column("terms").flatten().to_numpy()
                term_of = np.zeros(int(terms.max(initial=-1)) + 1, np.int64)
                for known in row.column("known").flatten():
                    term_of[known["places"].values.to_numpy()] = known["start"].as_py() + known["ranks"].values.to_numpy()
                columns = [row.column(c) for c in ("shard", "rows", "sizes")]
                yield pa.record_batch([*columns, one_list(pa.array(term_of[terms])), row.column("counts")], ["shard", "rows", "sizes", "terms", "counts"])

    known = numbers.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("start", "places", "ranks")).alias("known"))
    no_words = F.array().cast(known.schema["known"].dataType)
    joined = counted.drop("words").join(known, "shard", "left").withColumn("known", F.coalesce("known", no_words))
    final = T.StructType([*schema.fields[:3], T.StructField("terms", T.ArrayType(T.LongType())), schema["counts"]])
    words = numbers.where("shard is null").select(F.posexplode("words").alias("place", "word"), (F.col("start") + F.col("first")).alias("at"))
    return TermMatrix(joined.mapInArrow(renumber, final), words.select("word", (F.col("at") + F.col("place")).alias("term")))


def row_totals(matrix: TermMatrix) -> DataFrame:
    """Every row's own columns with ``n_words``, the sum of its counts, and ``n_distinct``, how
    many of them are not zero."""
    row_type = matrix.shards.schema["rows"].dataType.elementType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, sizes, counts = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "sizes", "counts"))
                ends = np.cumsum(sizes.to_numpy())
                sums = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])
                words = np.diff(sums[ends], prepend=0)
                columns = [*rows.flatten(), pa.array(words), sizes.cast(pa.int64())]
                yield pa.record_batch(columns, [*row_type.names, "n_words", "n_distinct"])

    numbers = [T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())]
    return matrix.shards.select("rows", "sizes", "counts").mapInArrow(run, T.StructType([*row_type.fields, *numbers]))
