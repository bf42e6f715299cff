"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from gridcrest.llm.decontamination import Decontaminator
from gridcrest.llm.jaccard_join import JaccardJoin
from gridcrest.llm.language_id import LanguageProfiles
from gridcrest.llm.license_notices import BASE_NOTICES
from gridcrest.llm.license_scan import LicenseScanner
from gridcrest.llm.line_dedup import LineDeduplicator
from gridcrest.llm.packing import HarmonicPacker, explode_chunks
from gridcrest.llm.personal_data import STANDARD_KINDS
from gridcrest.llm.quality_rules import BASE_POLICY, QualityLedger
from gridcrest.llm.sanitisation import TERM_KIND, Sanitiser
from gridcrest.llm.source_divergence import DivergenceAudit
from gridcrest.llm.token_alignment import TokenAligner, score_links
from gridcrest.llm.token_files import read_token_files, write_token_files
from gridcrest.llm.tokenization import TOKEN_ID_DTYPE, default_tokenizer_file
from gridcrest.llm.toxicity import ToxicityTrainer
from gridcrest.llm.url_filter import (
    PathTemplateTree,
    UrlRule,
    filter_urls,
    label_by_content,
)
from gridcrest.session import resolve_job_folder

SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and the benchmark items they match.

    `n_near` and `n_near_items` also include near matches, where words are displaced by up to two positions.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontaminator(near_slop=2).report(docs, benchmark)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a `held_out` quarter of the documents when fitting the profiles."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _hash_fold(4) == 2
    predictions = LanguageProfiles.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `SITE_RULES`, falling back to path templates learned from page content."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages, PathTemplateTree.fit(label_by_content(pages)), SITE_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report where each removed run first occurred."""
    return LineDeduplicator().report(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its first and last base notice matches."""
    scanned = LicenseScanner().scan(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["notice"] < len(BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger and return each document's metrics and verdicts under the base and standard policies."""
    path = f"{resolve_job_folder(spark, 'quality', output_dir)}/quality_ledger"
    verdicts = QualityLedger.record(
        read_table(spark, data_dir, "documents"), path
    ).apply()
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the location of each chunk."""
    sequences = HarmonicPacker(default_tokenizer_file()).pack(
        read_table(spark, data_dir, "documents")
    )
    return explode_chunks(sequences).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of a `held_out` fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _hash_fold(5) == 0
    model = ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8 over word 5-grams."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    folder = f"{resolve_job_folder(spark, 'tokens', output_dir)}/token_files"
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        default_tokenizer_file(),
        end_id=2,
    )
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and score the links by frequency."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligner = TokenAligner(
        f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = aligner.align(read_table(spark, data_dir, "documents")).withColumn(
        "groups_sha256", digest
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return score_links(aligned.drop("groups")).select(
        "doc_id", *count_columns, "groups_sha256"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans in each document that contain PII or terms that could reveal it."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [kind.name for kind in STANDARD_KINDS]
    return (
        Sanitiser()
        .report(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(
                size(filter_spans(name)).cast("long").alias(f"n_{name}")
                for name in base_kinds
            ),
            sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
            serialize_spans(filter_spans(*base_kinds, TERM_KIND)).alias("spans"),
        )
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in the same language and its 200 most distinctive terms."""
    return DivergenceAudit().report(read_table(spark, data_dir, "documents"))


def _hash_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
