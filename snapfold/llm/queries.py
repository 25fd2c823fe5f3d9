"""Queries that run the corpus operators on full tables with production settings."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import warc
from snapfold.llm.decontamination import find_leaks
from snapfold.llm.embedding_dedup import embedding_groups
from snapfold.llm.labelled import QUALITY_FOLD, TOXICITY_FOLD, Fold
from snapfold.llm.line_dedup import dedup_lines
from snapfold.llm.mixing import mix_sources
from snapfold.llm.quality import MIN_QUALITY, fit_quality_model, quality_score
from snapfold.llm.secret_scan import BASE_PATTERNS, scan_secrets
from snapfold.llm.sharding import assign_shards, repartition_by_shard
from snapfold.llm.simhash_dedup import simhash_groups
from snapfold.llm.toxicity import fit_on_documents, tag_toxicity
from snapfold.llm.warc_files import CorruptArchiveError
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import ScratchSpace


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link and group embeddings that share a label and have cosine similarity of at least 0.98."""
    return embedding_groups(Tables(spark, sf_dir).read("embeddings"))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint documents over four-word shingles and group them within Hamming distance 4."""
    return simhash_groups(Tables(spark, sf_dir).read("documents"))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC, make the archives seekable, and digest each page read back by offset."""
    with ScratchSpace(spark, "archives") as scratch:
        seekable_dir = scratch.folder()
        with ScratchSpace(spark, "archives") as staging:
            monolithic_dir = f"{staging.folder()}/monolithic"
            warc.write_pages(
                Tables(spark, sf_dir).read("pages"), monolithic_dir, datetime.now(UTC)
            )
            reports = warc.normalise_archives(spark, monolithic_dir, seekable_dir)
        if corrupt_archive := reports.filter(F.col("damage").isNotNull()).first():
            raise CorruptArchiveError(
                f"{corrupt_archive.file}: {corrupt_archive.damage}"
            )
        return warc.compute_page_digests(
            warc.fetch_records(warc.read_index(spark, seekable_dir), seekable_dir)
        )


def hashed_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition all documents into shards of at most 64 MiB of text."""
    return repartition_by_shard(assign_shards(Tables(spark, sf_dir).read("documents")))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan for secrets, using each document's source as the owner and its id as the repository."""
    scanned_df = scan_secrets(Tables(spark, sf_dir).read("documents"))
    base_kinds = [rule.name for rule in BASE_PATTERNS]

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("spans", lambda span: span[field].isin(*values))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_spans("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        format_spans(filter_spans("verdict", "live")).alias("live_spans"),
        format_spans(filter_spans("verdict", "example")).alias("example_spans"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return dedup_lines(Tables(spark, sf_dir).read("documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(Tables(spark, sf_dir).read("documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    tables = Tables(spark, sf_dir)
    docs = tables.read("documents")
    tagged_df = tag_toxicity(
        docs, fit_on_documents(docs, TOXICITY_FOLD.rest(tables.read("labels")))
    )
    return tagged_df.select(*_prediction_columns(TOXICITY_FOLD, 0.5), "spans")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, training on 75% of the labels."""
    tables = Tables(spark, sf_dir)
    docs = tables.read("documents")
    model = fit_quality_model(docs, QUALITY_FOLD.rest(tables.read("labels")))
    scored_df = docs.select("doc_id", quality_score(model).alias("score"))
    return scored_df.select(*_prediction_columns(QUALITY_FOLD, MIN_QUALITY))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their positions."""
    tables = Tables(spark, sf_dir)
    return find_leaks(tables.read("documents"), tables.read("benchmark"))


def _prediction_columns(fold: Fold, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return ["doc_id", fold.holds().alias("held_out"), "score", predicted]
