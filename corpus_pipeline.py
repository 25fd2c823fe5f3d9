"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage drops input columns outside ``DOCUMENT_COLUMNS``,
regardless of their names, and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm.decontamination import drop_contaminated
from snapfold.llm.labelled import QUALITY_FOLD
from snapfold.llm.mixing import mix_sources
from snapfold.llm.quality import drop_low_quality, fit_quality_model
from snapfold.llm.sharding import (
    SHARD_COLUMNS,
    assign_shards,
    repartition_by_shard,
    write_shards,
)
from snapfold.llm.simhash_dedup import drop_near_duplicates
from snapfold.operators.ordering import file_row_index
from snapfold.sources.tables import Tables
from snapfold.sources.workspace import ScratchSpace, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop documents scoring below 0.7.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no negative labels, all documents are kept.
    """
    model = fit_quality_model(
        docs, QUALITY_FOLD.rest(Tables(spark, sf_dir).read("labels"))
    )
    return drop_low_quality(docs, model).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null and blank texts form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null texts and clean duplicates are kept."""
    benchmark = Tables(spark, sf_dir).read("benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to balance the sources, then randomize their order.

    Null is treated as its own source, and duplicate rows are sampled the same number of times.
    """
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Partition all rows, including those with a null text or id, into shards of bounded size.

    The shard key includes the row's index within its file, so copies of a document are spread
    across shards.
    """
    sharded_docs = assign_shards(
        docs, keys=("doc_id", file_row_index(docs, otherwise=F.lit(0)))
    )
    return repartition_by_shard(sharded_docs.select(*DOCUMENT_COLUMNS, *SHARD_COLUMNS))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output."""
    docs = raw_docs = Tables(spark, sf_dir).read("documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in upstream_stages:
            stage_input, docs = docs, scratch.table(stage(spark, docs, sf_dir))
            if stage_input is not raw_docs:
                scratch.release(stage_input)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its shards. Master and resources come from ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    write_shards(run(spark, options.tables), options.output)


if __name__ == "__main__":
    main()
