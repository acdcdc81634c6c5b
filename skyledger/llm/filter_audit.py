"""How text filters interact: what each removes, in every order they could be applied.

Each document is reduced to a mask of the filters it fails. Documents are counted by mask
first, so an order is never applied to documents, only to the few cells of a mask table.
Every cell is folded across all orders into one array of weighted structs, one per order
and step, and the arrays of a part are added element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_SPACE = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_filters(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter; true means that it fails."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and ``mask`` of failed filters: ``n``, and how many of
    them are labelled ``good`` and ``toxic``. Bit i of the mask stands for letter i.

    The last bit, E, marks texts that a smaller doc_id also has. Copies are never joined
    with each other: of each text the first document is counted apart, and all others
    fail, so a text that fills a third of the table costs one row per task.
    """
    text = F.coalesce("text", F.lit(""))
    alone = sum(
        (F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())), F.lit(0)
    )
    marked = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.md5(text)).alias("digest"), alone.alias("mask"),
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("long")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("toxic"),
    )
    weights = {"n": F.lit(1), "good": F.coalesce("good", F.lit(0)), "toxic": F.coalesce("toxic", F.lit(0))}
    rows = marked.join(known, "doc_id", "left").groupBy("doc_id", "digest", "mask", "part").agg(
        *(F.sum(value).alias(name) for name, value in weights.items())
    )
    # Rows that repeat a doc_id stay together: none of them has a smaller doc_id.
    held = rows.groupBy("doc_id", "digest", "mask").agg(F.collect_list(F.struct("part", *weights)).alias("rows"))
    texts = held.groupBy("digest", "mask").agg(F.min(F.struct("doc_id", "rows")).alias("first"))
    first = texts.select("mask", F.explode("first.rows").alias("row")).select("mask", "row.*")
    copies = rows.select("part", F.col("mask") + 16, *weights).unionByName(
        first.select("part", (F.col("mask") + 16).alias("(mask + 16)"), *((-F.col(w)).alias(w) for w in weights))
    ).toDF("part", "mask", *weights)
    return (
        first.select("part", "mask", *weights).unionByName(copies)
        .groupBy("part", "mask").agg(*(F.sum(w).alias(w) for w in weights))
    )


def _steps(order: Column) -> Column:
    """One cell carried through one order: a struct of counts per step."""
    none = F.lit(0).cast("long")

    def step(state: Column, bit: Column) -> Column:
        fails = F.col("mask").bitwiseAND(bit) != 0
        here, gone = fails & ~state["gone"], state["gone"]
        counts = {
            "kept": F.when(~gone & ~fails, F.col("n")), "removed": F.when(here, F.col("n")),
            "redundant": F.when(fails & gone, F.col("n")), "unique_fails": F.when(F.col("mask") == bit, F.col("n")),
            "good_lost": F.when(here, F.col("good")), "toxic_lost": F.when(here, F.col("toxic")),
        }
        row = F.struct(*(F.coalesce(value, none).alias(name) for name, value in counts.items()))
        return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(row)).alias("steps"))

    empty = F.array().cast("array<struct<" + ",".join(f"{c}:bigint" for c in _COUNTS) + ">>")
    start = F.struct(F.lit(False).alias("gone"), empty.alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part`` (language; null counts as empty), ``filter_order`` (all 120) and
    ``step`` (1 to 5), zeros included.

    The filters: A, under 200 words; B, under half of the words distinct; C, over 3% of
    the characters capitals A-Z; D, any of ``# $ % & * |``; E, a smaller doc_id has the
    same text. At each step the filter of that letter meets what the steps before left:
    ``kept`` after it, ``removed`` by it, ``redundant`` (fails it, but was gone already),
    ``unique_fails`` (fails nothing else), ``good_lost`` and ``toxic_lost`` (removed here
    though labelled good, or rightly as toxic). ``shapley`` is what the filter removes in
    all orders together: divided by 120, its fair share of the removals.

    Null texts are empty. Rows that repeat a doc_id count each. Without documents there
    are no rows.
    """
    orders = ["".join(p) for p in permutations("ABCDE")]
    order_bits = F.lit([[1 << "ABCDE".index(letter) for letter in order] for order in orders])
    folded = failure_cells(docs, labels).select("part", F.flatten(F.transform(order_bits, _steps)).alias("steps"))

    def added(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in _COUNTS)))

    # A part has at most 32 masks, so its arrays fit in one row.
    cells = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    total = F.aggregate(F.slice("cells", 2, 31), F.get("cells", F.lit(0)), added)
    steps = cells.select("part", F.posexplode(total).alias("at", "counts"))
    order = F.get(F.lit(orders), F.floor(F.col("at") / 5).cast("int"))
    named = steps.select("part", order.alias("filter_order"), (F.col("at") % 5 + 1).alias("step"), "counts.*")
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
