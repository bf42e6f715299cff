"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data folder, and processes the full output of the
previous stage. All but the last preserve the columns of `docs`, including extra columns of any name. Every stage drops
rows with a null `doc_id` and deduplicates on it (see `deduplicate_documents`). Null text is treated as empty, nulls in
other columns pass through, texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, length, xxhash64

from gridcrest.llm.decontamination import Decontaminator
from gridcrest.llm.jaccard_join import JaccardJoin
from gridcrest.llm.line_dedup import LineDeduplicator
from gridcrest.llm.packing import HarmonicPacker, explode_chunks
from gridcrest.llm.quality_rules import filter_by_quality
from gridcrest.llm.queries import read_table
from gridcrest.llm.tokenization import default_tokenizer_file
from gridcrest.session import resolve_job_folder
from gridcrest.sources.folders import Folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later copies of repeated line runs, drop documents left empty, and update `n_chars` if present."""
    cleaned = LineDeduplicator().clean(docs)
    return (
        cleaned.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 over word 5-grams)."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the `benchmark` table."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of length 1024 and return each chunk with its position and token `ids`."""
    return explode_chunks(HarmonicPacker(default_tokenizer_file()).pack(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each writes Parquet under its own name for the next stage to read.

    Output is staged and only moved into place once complete. A rerun with the same `output_dir` resumes after the
    last completed stage, or raises ValueError if the documents or the benchmark have changed.
    """
    folder = Folder(spark, resolve_job_folder(spark, "corpus_pipeline", output_dir))
    if output_dir:
        _check_input_fingerprint(
            folder,
            {
                name: read_table(spark, sf_dir, name)
                for name in ("documents", "benchmark")
            },
        )
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not folder.exists(name):
            staging_dir = f"drafts/{uuid.uuid4().hex}"
            stage(spark, df, sf_dir).write.parquet(f"{folder.path}/{staging_dir}")
            folder.move(staging_dir, name)
        df = spark.read.parquet(f"{folder.path}/{name}")
    return df


def _check_input_fingerprint(folder: Folder, inputs: dict[str, DataFrame]) -> None:
    """Record each input's row count and checksum on the first run, and validate against them on later runs."""
    fingerprints = {
        name: df.agg(count("*"), bit_xor(xxhash64("*"))).first()
        for name, df in inputs.items()
    }
    if not folder.exists("inputs.json"):
        folder.create_text("inputs.json", json.dumps(fingerprints))
    if folder.read_text("inputs.json") != json.dumps(fingerprints):
        raise ValueError(
            f"{folder.path} holds the results of other documents or another benchmark."
        )
