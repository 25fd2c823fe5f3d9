"""Tag toxic spans with a conditional random field, and score documents by its marginals."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from snapfold.llm.crf import Crf, fit_crf
from snapfold.llm.labelled import sample_by_label
from snapfold.llm.rows import decode_utf8, sample_by_hash, quoted_col, encode_utf8
from snapfold.llm.token_labels import (
    WORD_CACHE_SIZE,
    WORD,
    cues_of,
    build_tagged_passages,
)
from snapfold.sources.workspace import ScratchSpace

MAX_PASSAGES = 30_000

_TOKENS_PER_BATCH = 50_000

# Using all tokens would let many low probabilities in a long clean text add up to a high score.
_TOP_K_TOKENS = 3
_PROBABILITY_EPSILON = 1e-5

_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)
_PREDICTION_TYPE = pa.struct({"evidence": pa.float64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and the evidence threshold at which a document scores 0.5."""

    crf: Crf
    even_evidence: float = math.log(2)


def fit_on_tokens(
    passages: DataFrame, max_passages: int = MAX_PASSAGES
) -> ToxicityModel:
    """Fit the tagger on at most ``max_passages`` rows of ``tokens`` and their 0 or 1 ``tags``.

    Rows are deduplicated. Rows with nulls, non-binary tags or mismatched array lengths are ignored.
    """
    valid_passages = passages.select("tokens", "tags").where(
        (F.size("tokens") == F.size("tags"))
        & F.forall("tokens", lambda token: token.isNotNull())
        & F.forall("tags", lambda tag: tag.isin(0, 1))
    )
    with ScratchSpace(passages.sparkSession, "passages") as scratch:
        deduplicated, row_count = scratch.counted(valid_passages.distinct())
        sample = sample_by_hash(
            deduplicated, deduplicated.columns, max_passages, row_count
        ).toArrow()
    tokens = sample["tokens"].to_pylist()
    tags = sample["tags"].to_pylist()
    return ToxicityModel(fit_crf(tokens, tags, cues_of))


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    rows_per_class: int = 10_000,
    max_passages: int = MAX_PASSAGES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the tagger on token labels derived from at most ``rows_per_class`` texts per class.

    The evidence threshold is then tuned on the same texts, so a single borderline word makes a
    document toxic only if the labels support it.

    Null labels and ids are ignored, and duplicate ids count once. If no word is discriminative,
    as with single-class or empty input, the tagger flags nothing as toxic.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample = sample_by_label(
            docs,
            labels,
            label_col,
            rows_per_class,
            scratch,
            id_col=id_col,
            text_col=text_col,
        )
        sample = scratch.table(sample)
        crf = fit_on_tokens(build_tagged_passages(sample, scratch), max_passages).crf
        scored = sample.select(
            _make_tagger_udf(crf)("text")["evidence"], "label", "weight"
        ).toArrow()
    evidence, is_toxic, weights = (column.to_numpy() for column in scored.columns)
    thresholds = np.geomspace(ToxicityModel.even_evidence, 20, 30).tolist()
    return ToxicityModel(
        crf, min(thresholds, key=lambda t: weights @ ((evidence >= t) != is_toxic))
    )


def tag_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, document-level ``score`` and toxic ``spans`` for each input row.

    Forward-backward gives each token's probability of being toxic. A text's evidence is the sum of
    ``-log(1 - p)`` over its three highest probabilities, and its score rises from 0 to 1 with that
    evidence. A span is a run of tokens with probability 0.5 or more, reported with its ``start``
    and exclusive ``end`` in code points and its maximum ``probability``.

    Null text or text without words scores 0 and has no spans. Duplicate rows get identical results,
    and null ids pass through. Other columns are ignored, and empty input gives an empty result.
    """
    tagged = docs.select(
        quoted_col(id_col), _make_tagger_udf(model.crf)(encode_utf8(text_col))
    ).toDF("id", "verdict")
    score = 1 - F.pow(0.5, F.col("verdict.evidence") / model.even_evidence)
    return tagged.select("id", score, "verdict.spans").toDF(id_col, "score", "spans")


def _make_tagger_udf(crf: Crf) -> Callable[[Column | str], Column]:
    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def tag_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        emission_fn = lru_cache(WORD_CACHE_SIZE)(
            lambda token: crf.emission(cues_of(token))
        )
        for texts in batches:
            yield pa.array(
                list(_predict_texts(decode_utf8(texts), crf, emission_fn)),
                _PREDICTION_TYPE,
            )

    return tag_batches


def _predict_texts(
    texts: Iterable[str], crf: Crf, emission_fn: Callable[[str], float]
) -> Iterator[dict]:
    for batch in _batch_texts(texts, emission_fn):
        lengths = [len(emissions) for _, emissions in batch]
        marginals = crf.marginals(
            np.concatenate([emissions for _, emissions in batch]), lengths
        )
        for (text, _), toxic_probs in zip(
            batch, np.split(marginals, np.cumsum(lengths)[:-1]), strict=True
        ):
            clean_probs = np.maximum(
                1 - np.sort(toxic_probs)[-_TOP_K_TOKENS:], _PROBABILITY_EPSILON
            )
            yield {
                "evidence": np.log(1 / clean_probs).sum(),
                "spans": _extract_spans(text, toxic_probs),
            }


def _batch_texts(
    texts: Iterable[str], emission_fn: Callable[[str], float]
) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Yield whole texts and their emission scores in batches of about ``_TOKENS_PER_BATCH`` tokens."""
    batch, token_count = [], 0
    for text in texts:
        emissions = np.fromiter(map(emission_fn, WORD.findall(text)), np.float64)
        batch.append((text, emissions))
        token_count += len(emissions)
        if token_count >= _TOKENS_PER_BATCH:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch


def _extract_spans(text: str, marginals: np.ndarray) -> list[dict]:
    is_toxic = marginals >= 0.5
    spans = []
    for index, token in zip(
        np.flatnonzero(is_toxic), compress(WORD.finditer(text), is_toxic)
    ):
        if index == 0 or not is_toxic[index - 1]:
            spans.append({"start": token.start(), "probability": 0.0})
        spans[-1]["end"] = token.end()
        spans[-1]["probability"] = max(spans[-1]["probability"], marginals[index])
    return spans
