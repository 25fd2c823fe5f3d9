"""Detect credentials and distinguish widely copied examples from owner-specific secrets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.llm.lookups import join_lookup
from snapfold.llm.rows import document_key, quoted_col, text_or_empty
from snapfold.operators.joins import broadcast_if_small
from snapfold.sources.workspace import ScratchSpace, materialize


class SecretPattern(NamedTuple):
    """A named regex, the capture group holding the secret, and the secret's minimum length."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Matches of these patterns are reported regardless of their verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Long alphanumeric tokens have no distinctive format, so report them only if classified as live.
OWNED_PATTERN = SecretPattern(
    "owned",
    r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*[0-9])(?=[\w+-]*[A-Za-z])[\w+-]+={0,2}",
)

_ALL_PATTERNS = (*BASE_PATTERNS, OWNED_PATTERN)
_PLACEHOLDER = "(?i)example|sample|dummy|placeholder|change_?me|redacted|your_|x{5}"
_MIN_VARIETY = 10


def scan_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each input row's id and detected secret ``spans``, ordered by start and kind.

    Each span has its ``kind`` and the ``start`` and exclusive ``end`` of the full match, in code
    points. The secret value begins at ``secret_start``, and ``candidate`` is its SHA-256 hash.
    ``owners`` and ``repositories`` are its corpus-wide distinct counts. The ``verdict`` is:

    - ``example`` if it has at least ``example_owners`` owners, or has multiple owners and appears
      in at least ``example_repositories`` repositories;
    - ``placeholder`` if it contains a placeholder keyword or has too few distinct characters;
    - ``live`` otherwise, no matter how often its owner repeats it.

    Base pattern matches are reported regardless of verdict. They are leftmost and non-overlapping
    within each kind. Other live tokens are reported with kind ``owned``. Secrets are hashed before
    any shuffle, so plaintext values never reach an intermediate table or the result.

    Null and empty texts have no spans, and long texts are scanned in full. Null counts as a single
    owner, or as a single repository per owner; null ids are preserved. Duplicate rows get identical
    spans and don't inflate counts. Other columns are ignored. Empty input produces empty output.
    """
    keyed_df = docs.select(
        document_key(id_col, text_col),
        quoted_col(owner_col).alias("owner"),
        quoted_col(repository_col).alias("repository"),
        text_or_empty(text_col).alias("text"),
    )
    is_example = (F.col("owners") >= example_owners) | (
        (F.col("owners") > 1) & (F.col("repositories") >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("random"), "live")
        .otherwise("placeholder")
    )
    kind = F.lit([rule.name for rule in _ALL_PATTERNS])[F.col("rank")].alias("kind")
    secret_cols = "secret_start", "candidate", "owners", "repositories", "verdict"
    span = F.struct("start", "rank", "end", kind, *secret_cols)
    sorted_spans = F.transform(
        F.sort_array(F.collect_set(span)), lambda x: x.dropFields("rank")
    )

    with ScratchSpace(docs.sparkSession, "secret-scan") as scratch:
        candidates = scratch.table(_find_candidates(keyed_df))
        classified_df = (
            join_lookup(
                candidates,
                scratch.table(_count_owners_and_repos(candidates)),
                ["candidate"],
            )
            .withColumn("verdict", verdict)
            .filter((F.col("rank") < len(BASE_PATTERNS)) | (F.col("verdict") == "live"))
        )
        spans = materialize(
            classified_df.groupBy("doc").agg(sorted_spans.alias("spans")),
            "secret-spans",
        )
    joined_df = keyed_df.select("doc").join(broadcast_if_small(spans), "doc", "left")
    return joined_df.select("doc.id", F.coalesce("spans", F.array())).toDF(
        id_col, "spans"
    )


def _find_candidates(df: DataFrame) -> DataFrame:
    """Find candidate secrets, computing offsets as running sums of match and gap lengths."""
    extracted_df = df.withColumns(
        {
            rule.name: F.regexp_extract_all("text", F.lit(rule.pattern), 0)
            for rule in _ALL_PATTERNS
        }
    )
    match_structs = F.concat(
        *(_extract_matches(rule, rank) for rank, rule in enumerate(_ALL_PATTERNS))
    )
    key_cols = ("doc", "owner", "repository")
    matches = extracted_df.select(*key_cols, F.inline(match_structs)).withColumns(
        {"candidate": F.sha2("value", 256), "random": _looks_random(F.col("value"))}
    )
    offset_window = Window.partitionBy(*key_cols, "rank").orderBy("number")
    candidate_window = Window.partitionBy(*key_cols, "candidate")
    return (
        matches.drop("value")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(offset_window))
        .filter("long_enough")
        .withColumn(
            "has_shape", F.min("rank").over(candidate_window) < len(BASE_PATTERNS)
        )
        .filter((F.col("rank") < len(BASE_PATTERNS)) | ~F.col("has_shape"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("secret_start", F.col("end") - F.col("secret_length"))
        .select(
            *key_cols, "rank", "start", "secret_start", "end", "candidate", "random"
        )
    )


def _extract_matches(rule: SecretPattern, rank: int) -> Column:
    """Return one pattern's matches, each with the length of the gap since the previous match."""
    matches = F.col(rule.name)
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))

    def build_match_struct(pair: Column, index: Column) -> Column:
        match = pair["match"]
        value = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            F.length(pair["gap"]).alias("gap"),
            F.length(match).alias("length"),
            value.alias("value"),
            F.length(value).alias("secret_length"),
            (F.length(value) >= rule.min_length).alias("long_enough"),
        )

    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    return F.when(
        F.size(matches) > 0, F.transform(pairs, build_match_struct)
    ).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    distinct_chars = F.size(F.array_distinct(F.split(value, "")))
    min_distinct_chars = F.least(F.length(value) / 3, F.lit(_MIN_VARIETY))
    return (distinct_chars >= min_distinct_chars) & ~value.rlike(_PLACEHOLDER)


def _count_owners_and_repos(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per candidate, in stages to avoid hot-key skew."""
    repositories = candidates.select("candidate", "owner", "repository").distinct()
    repos_per_owner = repositories.groupBy("candidate", "owner").count()
    return repos_per_owner.groupBy("candidate").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
