"""Tests for each stage of the corpus pipeline. All documents are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from snapfold.llm.sharding import SHARD_COLUMNS
from snapfold.sources.workspace import materialize
from tests.helpers import bag, table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    with_clashing_columns,
)

LEAKED_TEXT = make_prose(7000, 30)
CLEAN_ROWS = [
    (i, make_prose(i, 40 + 3 * i), "web" if i % 5 else "books") for i in range(200)
]
JUNK_ROWS = [(i, f"BUY{i}!! " * 50, "web") for i in range(200, 260)]
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[1][1], "web"),
    (301, CLEAN_ROWS[199][1] + " Coda.", "web"),
]
CONTAMINATED_ROWS = [(400, f"{make_prose(400)} {LEAKED_TEXT} {make_prose(401)}", "web")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], int(row in CLEAN_ROWS)) for row in (CLEAN_ROWS + JUNK_ROWS)[::2]]
    documents(
        spark, CLEAN_ROWS + JUNK_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, LEAKED_TEXT)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        outputs[name] = bag(docs.select("doc_id", "text", "source"))

    assert outputs["quality"] == bag(CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS)
    assert outputs["near_duplicates"] == bag(CLEAN_ROWS + CONTAMINATED_ROWS)
    assert outputs["decontamination"] == bag(CLEAN_ROWS)
    assert (
        set(outputs["mixing"]) < set(CLEAN_ROWS) and max(outputs["mixing"].values()) > 1
    )
    assert outputs["sharding"] == outputs["mixing"]

    corpus_pipeline.main([folder, f"{tmp_path}/shards"])
    assert bag(spark.read.parquet(f"{tmp_path}/shards").select(*docs.columns)) == bag(
        docs
    )
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("snapfold-corpus-*")
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_handles_edge_case_rows_clashing_columns_and_empty_input(
    spark, folder, name, rows
):
    result_df = dict(STAGES)[name](
        spark, with_clashing_columns(documents(spark, rows)), folder
    )
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS + (
        SHARD_COLUMNS if name == "sharding" else ()
    )
    actual = bag(result_df.select("doc_id", "text", "source"))
    if name in ("near_duplicates", "mixing"):
        assert set(actual) <= set(rows) and bool(actual) == bool(rows)
    else:
        assert actual == bag(rows)
