"""Bounded training samples of labelled documents, and how a fold is told apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its doc_id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[bytes, object]]:
    """``(text, label)`` of at most ``most`` documents per label, always the same ones for
    the same tables: those whose hashed doc_id is smallest. ``labels`` has ``doc_id`` and
    the label; nulls are left out. Only this sample reaches the driver."""
    known = labels.select("doc_id", F.col(label).alias("label")).dropna()
    names = sorted(r["label"] for r in known.select("label").distinct().collect())
    chosen = [known.where(F.col("label") == n).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for n in names]
    if not chosen:
        return []
    rows = (
        docs.where("text is not null")
        .select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(reduce(DataFrame.union, chosen)), "doc_id")  # at most ``most`` ids per label
        .collect()
    )
    rows.sort(key=lambda r: (r["label"], r["doc_id"], r["text"]))
    return [(bytes(r["text"]), r["label"]) for r in rows]


def sample_weights(labels: DataFrame, label: str, most: int) -> dict[object, float]:
    """How many labelled documents each one of a ``labelled_sample`` with the same
    arguments stands for, by label."""
    counts = labels.select("doc_id", F.col(label).alias("label")).dropna().groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return {r["label"]: r["n"] / min(r["n"], most) for r in counts.collect()}  # one row per label
