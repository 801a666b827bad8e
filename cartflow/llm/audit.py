"""How quality filters interact: what each one removes, in every order they can be applied.

Filters are letters; a document fails some of them:

* A: it has too few words;
* B: too few of its words are different;
* C: too many of its characters are capital letters;
* D: it holds a symbol that prose doesn't need;
* E: a document with a smaller doc_id has the same text.

A and B are read off the rows of a sparse document-term matrix. Documents that fail the same
filters are counted together first, so the orders are played through on a table of at most
32 rows for each part of the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.common import stored
from cartflow.llm.matrix import row_totals, term_matrix

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
CAPITALS = "[A-Z]"


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, part, fails) of every document; ``fails`` holds the letters of the filters it fails.

    A null text is empty, a null part is the empty string. Repeated rows are judged one by one;
    rows with the same doc_id aren't copies of each other, and a row without one fails E never.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    capitals = F.regexp_count(text, F.lit(CAPITALS))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        (100 * capitals > MOST_CAPITALS_PERCENT * F.length(text)).alias("loud"),
        text.rlike(SYMBOLS).alias("symbols"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = stored(row_totals(term_matrix(rows)))
    # The first document of each text is found by text and id together, so that a text on a large
    # share of all rows is looked up in many places.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    rows = rows.join(first, ["digest", "doc_id"], "left")
    failed = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("loud"),
        "D": F.col("symbols"),
        "E": F.col("first").isNull() & F.col("doc_id").isNotNull(),
    }
    return rows.select("doc_id", "part", F.concat(*(F.when(f, x).otherwise("") for x, f in failed.items())).alias("fails"))


def interactions(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every order of ``filters`` played through, for each part: one row for each step.

    ``judged`` has a row for each document: ``part``, ``fails``, and ``good`` and ``toxic``, true
    where a label says so. ``removed`` are the documents this step removes and ``kept`` those left
    after it, ``redundant`` fail its filter but are gone already, ``unique_fails`` fail no other
    filter. ``shapley`` sums what the step's filter removes over all orders; divided by their
    number it is the filter's fair share. No documents give no rows.
    """

    def labelled(column: str) -> Column:
        return F.count_if(F.coalesce(column, F.lit(False)))

    alike = judged.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), labelled("good").alias("good"), labelled("toxic").alias("toxic"))
    orders = F.explode(F.lit(["".join(p) for p in permutations(filters)])).alias("filter_order")
    played = alike.select("*", orders)
    places = F.filter(F.array(*(F.when(F.contains("fails", F.lit(x)), F.instr("filter_order", x)) for x in filters)), lambda p: p.isNotNull())
    played = played.withColumn("gone_at", F.array_min(places)).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    played = played.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    here, fails = F.col("gone_at") == F.col("step"), F.contains("fails", "filter")

    def total(rows: Column, column: str = "n") -> Column:
        return F.sum(F.when(rows, F.col(column)).otherwise(0)).cast("long")

    steps = played.groupBy("part", "filter_order", "step", "filter").agg(
        total(F.col("gone_at").isNull() | (F.col("gone_at") > F.col("step"))).alias("kept"),
        total(here).alias("removed"),
        total(fails & (F.col("gone_at") < F.col("step"))).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
    )
    shares = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`interactions` of the five filters over ``docs``, in parts by language.

    ``labels`` has ``quality`` and ``toxic``, each 0 or 1, for some doc_ids; of repeated labels the
    higher counts.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return interactions(failed_filters(docs).join(marks, "doc_id", "left"))
