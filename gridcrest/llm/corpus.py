"""Shared helpers for corpus operators: deduplication, filtering by id and span merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    length,
    make_valid_utf8,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
)

from gridcrest.session import broadcast_if_small, checkpoint


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row with the longest text is kept; ties are broken by
    the greatest text, then the greatest JSON-encoded row. Only ids are shuffled unless there are duplicates.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    dup_ids = valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if not dup_ids.count():
        return valid_docs
    dup_ids = broadcast_if_small(dup_ids)
    rows = valid_docs.select("doc_id", struct("*").alias("row"))
    sort_key = struct(length("row.text"), col("row.text"), to_json("row"))
    deduped = (
        rows.join(dup_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
    )
    return (
        rows.join(dup_ids, "doc_id", "left_anti")
        .unionByName(checkpoint(deduped))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with invalid UTF-8 replaced by U+FFFD."""
    return docs.select(col("doc_id").cast("long"), valid_utf8_text())


def valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string")).alias("text")


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Apply `select_texts`, then deduplicate by `doc_id`."""
    return deduplicate_documents(select_texts(docs))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on `doc_id`, preserving column order."""
    excluded_ids = broadcast_if_small(
        excluded_docs.select(col("doc_id").alias("unwanted_id"))
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["unwanted_id"], "left_anti"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping half-open spans (`doc_id`, `start`, `end`).

    Returns one row per document with its sorted `spans` and their total length, `covered`.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening",
            when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
        )
        .select("doc_id", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("covered"),
        )
    )
