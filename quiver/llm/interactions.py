"""Audit how document filters interact: what each removes, alone, after others and in every order.

Filters judge a whole text (NULL: empty) by its words, runs of characters
other than the space and the controls 9 to 13:

* A: fewer than 200 words
* B: fewer than half of its words are distinct
* C: more than 2% of its characters are capital letters A to Z
* D: it holds one of ``# $ % & * |``
* E: a document with a smaller doc_id has the same text
"""

from __future__ import annotations

import json
from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
#: Texts that more than one in so many documents have are compared in several tasks.
SPREAD = 1000
_KEY = ["doc_id", "part", "digest"]


def _texts(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.xxhash64(text).alias("digest"), text.alias("text"))


def _bits(failed: str) -> int:
    return sum(1 << FILTERS.index(f) for f in failed)


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, failed``: the filters A to D that each document fails, one bit each."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    fails = {"A": n < 200, "B": 100 * distinct < 50 * n,
             "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 2 * F.length("text"), "D": F.rlike("text", F.lit("[#$%&*|]"))}
    failed = sum((F.when(test, _bits(name)).otherwise(0) for name, test in fails.items()), F.lit(0))
    return _texts(docs).withColumn("words", words).select(*_KEY, failed.alias("failed"))


def later_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest`` of documents whose exact text a smaller doc_id has; equal or missing ids are not smaller.

    Each text is looked up among the texts that several documents have, kept
    once with their smallest id. Documents of very common texts, fewer than
    ``SPREAD``, are dealt over several tasks, each with a copy of that text.
    """
    texts, n = _texts(docs), docs.count()
    sizes = texts.groupBy("digest").agg(F.count(F.lit(1)).alias("size"))
    common = sizes.filter(F.col("size") * SPREAD > n).select("digest", F.ceil(F.col("size") * SPREAD / n).alias("tasks"))

    def dealt(df: DataFrame, task: Column) -> DataFrame:
        return df.join(F.broadcast(common), "digest", "left").withColumn("tasks", F.coalesce("tasks", F.lit(1))).withColumn("task", task)

    first = texts.groupBy("digest", "text").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    first = dealt(first, F.explode(F.expr("sequence(0L, tasks - 1)"))).select("digest", "text", "task", "first")
    texts = dealt(texts, F.pmod(F.xxhash64("doc_id"), F.col("tasks")))
    return texts.alias("a").join(first.alias("b"), F.expr("a.digest = b.digest and a.text = b.text and a.task = b.task and a.doc_id > b.first"),
                                 "left_semi").select(*_KEY)


def failure_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each source by the exact set of filters they fail.

    ``good`` and ``toxic`` count those that ``labels`` marks so. Rows without
    a source belong to the part ``''``; repeated rows count each.
    """
    own = text_failures(docs).withColumn("n", F.lit(1))
    copies = later_copies(docs).select(*_KEY, F.lit(_bits("E")).alias("failed"), F.lit(0).alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = own.unionByName(copies).join(marks, "doc_id", "left")
    per_doc = failures.groupBy(*_KEY).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    counts = [F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    return per_doc.groupBy("part", "failed").agg(F.sum("n").alias("n"), *counts)


def filter_orders(combinations: DataFrame) -> DataFrame:
    """What each filter does at each place of each order, per part.

    Returns ``part, filter_order, step, kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley``; an empty table gives none.
    A part has at most 32 combinations, so each is counted from one row.
    """
    sets = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"))
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": _bits(order[i]), "before": _bits(order[:i])}
             for order in permutations(FILTERS) for i in range(len(order))]
    kind = "array<struct<filter_order string, step int, own int, before int>>"
    rows = sets.select("part", "sets", F.inline(F.from_json(F.lit(json.dumps(steps)), kind)))

    def fails(s: Column, bits: str) -> Column:
        return s["failed"].bitwiseAND(F.col(bits)) != 0

    def total(of: Callable[[Column], Column], where: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("sets", where), F.lit(0).cast("long"), lambda sum_, s: sum_ + of(s))

    documents = lambda s: s["n"]
    removed = lambda s: fails(s, "own") & ~fails(s, "before")
    # Of the filters that a document fails, each comes first in equally many orders.
    first_in = lambda s: s["n"] * (factorial(len(FILTERS)) / F.bit_count(s["failed"])).cast("long")
    return rows.select(
        "part", "filter_order", "step",
        total(documents, lambda s: ~fails(s, "own") & ~fails(s, "before")).alias("kept"),
        total(documents, removed).alias("removed"),
        total(documents, lambda s: fails(s, "own") & fails(s, "before")).alias("redundant"),
        total(documents, lambda s: s["failed"] == F.col("own")).alias("unique_fails"),
        total(lambda s: s["good"], removed).alias("good_lost"),
        total(lambda s: s["toxic"], removed).alias("toxic_lost"),
        total(first_in, lambda s: fails(s, "own")).alias("shapley"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents per source, in every order of the filters."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return filter_orders(failure_combinations(docs, labels))
