"""Derive token-level labels from document-level labels.

A cue is a whole word or a word prefix. It is discriminative if it is significantly overrepresented
in toxic documents. A token in a toxic document is labelled toxic if it has a discriminative cue.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm.rows import decode_utf8
from snapfold.sources.workspace import ScratchSpace

WORD = re.compile(r"\w+")
WORD_CACHE_SIZE = 1 << 17

_STEM_LENGTHS = range(4, 9)
_MIN_PURITY = 0.7
_MIN_EVIDENCE = 12.0
_CONTEXT_TOKENS = 3

_COUNTS_SCHEMA = pa.schema(
    {"word": pa.string(), "context": pa.string(), "clean": pa.int64()}
)
_PASSAGES_SCHEMA = pa.schema(
    {"tokens": pa.list_(pa.string()), "tags": pa.list_(pa.int32())}
)


def cues_of(token: str) -> list[str]:
    """Return the lowercased token with an end-of-word marker, followed by its prefixes."""
    word = token.lower()
    return [
        f"{word}$",
        *(word[:length] for length in _STEM_LENGTHS if length < len(word)),
    ]


def build_tagged_passages(sample: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build short passages of ``tokens`` and ``tags`` from rows of ``text`` and ``label``.

    A passage is extracted around every token that shares a cue with a toxic word. Clean documents
    are included so that the tagger also learns harmless words that resemble toxic ones.
    """
    discriminative_cues, related_cues = _find_cues(sample, scratch)
    extract = partial(
        _extract_passages, telling=discriminative_cues, similar=related_cues
    )
    return sample.mapInArrow(extract, "tokens array<string>, tags array<int>")


def _find_cues(sample: DataFrame, scratch: ScratchSpace) -> tuple[set[str], set[str]]:
    """Return the discriminative cues, and all cues of the words they match in toxic documents."""
    cues_udf = F.arrow_udf(_cue_lists, "array<string>")
    word_counts = scratch.table(
        sample.mapInArrow(_count_words, "word string, context string, clean long")
        .groupBy("word")
        .agg(F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return set(), set()

    toxic_count = F.sum("toxic")
    clean_count = F.sum("clean")
    purity = toxic_count / (toxic_count + clean_count)
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic_llr = toxic_count * F.log(purity / base_rate)
    clean_llr = F.coalesce(
        clean_count * F.log((1 - purity) / (1 - base_rate)), F.lit(0.0)
    )
    is_discriminative = (purity >= max(_MIN_PURITY, base_rate)) & (
        toxic_llr + clean_llr >= _MIN_EVIDENCE
    )
    word_cues = scratch.table(
        word_counts.withColumn("cue", F.explode(cues_udf("word")))
    )
    discriminative_cues = (
        word_cues.groupBy("cue")
        .agg(is_discriminative.alias("telling"))
        .filter("telling")
    )
    matches = (
        word_cues.filter(F.col("toxic") > 0)
        .join(discriminative_cues, "cue")
        .select("cue", "word")
        .collect()
    )
    return {row.cue for row in matches}, {
        cue for row in matches for cue in cues_of(row.word)
    }


def _cue_lists(words: pa.Array) -> pa.Array:
    return pa.array(
        [cues_of(word) for word in words.to_pylist()], pa.list_(pa.string())
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean document frequency and its context in each toxic document.

    Distinct contexts (the adjacent words) are a proxy for toxic document frequency, so that
    duplicate documents count once.
    """
    clean_counts = Counter()
    for text, is_toxic in _iter_labelled_texts(batches):
        words = [token.lower() for token in WORD.findall(text)]
        if is_toxic:
            contexts = dict(
                zip(words, map(" ".join, zip(["", *words], [*words[1:], ""])))
            )
            columns = [list(contexts), list(contexts.values()), [0] * len(contexts)]
            yield pa.record_batch(columns, _COUNTS_SCHEMA)
        else:
            clean_counts.update(set(words))
        if len(clean_counts) > WORD_CACHE_SIZE:
            yield _flush_counts(clean_counts)
    yield _flush_counts(clean_counts)


def _flush_counts(counts: Counter) -> pa.RecordBatch:
    batch = pa.record_batch(
        [list(counts), [None] * len(counts), list(counts.values())], _COUNTS_SCHEMA
    )
    counts.clear()
    return batch


def _extract_passages(
    batches: Iterator[pa.RecordBatch], telling: set[str], similar: set[str]
) -> Iterator[pa.RecordBatch]:
    is_similar = lru_cache(WORD_CACHE_SIZE)(
        lambda token: not similar.isdisjoint(cues_of(token))
    )
    for text, is_toxic in _iter_labelled_texts(batches):
        tokens = WORD.findall(text)
        passages = [
            tokens[max(0, index - _CONTEXT_TOKENS) : index + _CONTEXT_TOKENS + 1]
            for index, is_match in enumerate(map(is_similar, tokens))
            if is_match
        ]
        tags = [
            [
                int(is_toxic and not telling.isdisjoint(cues_of(token)))
                for token in passage
            ]
            for passage in passages
        ]
        if passages:
            yield pa.record_batch([passages, tags], _PASSAGES_SCHEMA)


def _iter_labelled_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int]]:
    for batch in batches:
        yield from zip(
            decode_utf8(batch["text"]), batch["label"].to_pylist(), strict=True
        )
