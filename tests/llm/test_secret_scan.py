"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re
from operator import attrgetter

from snapfold.llm.queries import secret_spans
from snapfold.llm.secret_scan import scan_secrets
from tests.helpers import bag
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ),
    *(
        "token=",
        "secret: ",
        "AKIA",
        "AKIA" + "Q7" * 8,
        "Z9" * 4,
        "0a1b2c3d4e5f",
        "abc",
        "😀",
        "é",
    ),
]


def made_up_token(seed: int) -> str:
    return "k9" + "".join(
        random.Random(seed).choices("GHJKLMNPQRSTmnpqrstuvw23456789", k=26)
    )


def reference_scan_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def without_added_spans(row):
    spans = [span for span in row.spans.split(",") if not span.startswith("owned")]
    return *row[:5], ",".join(spans)


def test_base_spans_match_reference_on_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)]
    texts += ["token:token:abcdefgh", "a" * 23, "a" * 24]
    texts += ["token=abcdef 😀 " * 20_000, "f" * 300_000]
    rows = [
        *enumerate(texts),
        (0, texts[0], "books"),
        (1, texts[2]),
        (None, texts[3]),
        *EDGE_CASE_ROWS,
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = secret_spans(spark, str(tmp_path)).collect()
    assert bag(map(without_added_spans, actual)) == bag(
        reference_scan_row(*row[:2]) for row in rows
    )


def test_ownership_separates_examples_from_live_credentials(spark):
    shared_token, private_token, forked_token = map(made_up_token, range(3))
    rows = [(doc_id, f"token={shared_token}", f"owner {doc_id}") for doc_id in range(3)]
    rows += [(3, f"see {shared_token}", None)]
    rows += [(doc_id, f"é {private_token}", "owner 0") for doc_id in range(10, 30)] * 2
    rows += [
        (doc_id, f"token={forked_token}", f"owner {doc_id % 2}")
        for doc_id in range(30, 40)
    ]
    rows += [(40, "password=changeme", "owner 0"), (41, "z1" * 20, "owner 0")]
    get_span_fields = attrgetter(
        "kind", "start", "end", "owners", "repositories", "verdict"
    )
    scanned_rows = scan_secrets(documents(spark, rows)).collect()
    spans_by_doc = {
        row.doc_id: list(map(get_span_fields, row.spans)) for row in scanned_rows
    }
    assert spans_by_doc[0] == [("assign", 0, 34, 4, 4, "example")]
    assert spans_by_doc[10] == [("owned", 2, 30, 1, 20, "live")]
    assert spans_by_doc[30] == [("assign", 0, 34, 2, 10, "example")]
    assert spans_by_doc[40] == [("assign", 0, 17, 1, 1, "placeholder")]
    assert spans_by_doc[3] == spans_by_doc[41] == []
    assert {row.spans[0].secret_start for row in scanned_rows if row.doc_id < 3} == {
        len("token=")
    }


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    actual = secret_spans(spark, sample_dir).collect()
    assert any(row.spans for row in actual)
    assert bag(map(without_added_spans, actual)) == bag(
        reference_scan_row(*row[:2]) for row in rows
    )
