"""Remove exact and near-duplicate lines across a corpus, keeping one per connected component."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.barriers import evaluate_once
from snapfold.llm.findings import join_findings
from snapfold.llm.lookups import ROW_BYTES, SkewHint, join_lookup
from snapfold.llm.minhash import (
    MinHash,
    meets_jaccard_threshold,
    compute_parity_sketches,
    passes_parity_filter,
)
from snapfold.llm.rows import document_key, quoted_col, pack_row
from snapfold.llm.union_find import find_roots, merge_roots, replace_with_roots
from snapfold.operators.joins import broadcast_if_small, estimated_bytes
from snapfold.sources.workspace import ScratchSpace, materialize

LINE_COLUMNS = ("n_lines", "n_removed", "removed_lines")

_WHITESPACE = b" \t\r\f\v"
_BLOCK_ROWS = 256
_TYPICAL_LINE_BYTES = 256
_INPUT_BYTES_PER_FILE = 512 << 20

_Materializer = Callable[[DataFrame], DataFrame]


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence.

    Texts are split on line feeds, and lines are trimmed and lowercased for comparison. Two lines
    are linked if they share a MinHash band and the exact Jaccard similarity of their character
    shingles is at least ``threshold``. Each connected component keeps its first line, ordered by id
    and line number.

    Returns every input row with its text rewritten, plus ``n_lines`` (the original line count),
    ``n_removed`` and ``removed_lines`` (zero-based line numbers). Identical lines are keyed by
    their 64-bit hash and compared once. Band bucket sizes are not capped.

    Blank lines are always kept. A null text stays null and has no lines, and a text with all lines
    removed becomes empty. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. Input columns with the same names as the appended ones are
    replaced, and empty input returns an empty result.
    """
    rows = docs.select(
        pack_row(docs, text_col, *LINE_COLUMNS),
        document_key(id_col, text_col),
        quoted_col(text_col).alias("text"),
    )
    lines = rows.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("node", F.xxhash64("line"))
    nonblank_lines = lines.filter(_trim_line() != "").withColumn(
        "line", F.lower(_trim_line())
    )
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        store = _make_compact_materializer(docs, scratch)
        band_keys = store(minhash.band_keys(nonblank_lines))
        members = _bucket_members(band_keys, store)
        candidates = _find_candidate_lines(lines, band_keys, members, store)
        scratch.release(band_keys)
        texts = (
            candidates.filter(F.col("line").isNotNull())
            .select("node", "line")
            .distinct()
        )
        search = _ComponentSearch(scratch.table(texts), minhash, threshold, scratch)
        removals = _find_lines_to_remove(candidates, search.roots(members), scratch)
        removals = materialize(removals, "removed-lines")

    joined = rows.join(broadcast_if_small(removals), "doc", "left").select(
        "row",
        "text",
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        F.split("text", "\n").alias("lines"),
    )
    rewritten = joined.withColumns(
        {
            "text": _without_removed_lines(),
            "n_lines": F.coalesce(F.array_size("lines"), F.lit(0)),
            "n_removed": F.size("removed_lines"),
        }
    )
    unpacked = rewritten.select("row.*", F.col("text").alias(text_col), *LINE_COLUMNS)
    input_cols = [
        quoted_col(name) for name in docs.columns if name.lower() not in LINE_COLUMNS
    ]
    return unpacked.select(*input_cols, *LINE_COLUMNS)


def _make_compact_materializer(docs: DataFrame, scratch: ScratchSpace) -> _Materializer:
    """Return a materializer that coalesces small intermediate tables to avoid many small files."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_files = min(
        max(parallelism, estimated_bytes(docs) // _INPUT_BYTES_PER_FILE), 2**31 - 1
    )
    return lambda df: scratch.table(df.coalesce(n_files))


def _trim_line() -> Column:
    """Trim ``line`` as binary, which reads only its ends. A string trim indexes the whole line."""
    return F.btrim(F.col("line").cast("binary"), F.lit(_WHITESPACE)).cast("string")


def _bucket_members(band_keys: DataFrame, store: _Materializer) -> DataFrame:
    """Return the members of each ``bucket`` (a band key shared by multiple distinct lines)."""
    entries = band_keys.select("node", "copies", F.explode("keys").alias("bucket"))
    shared_buckets = store(entries.groupBy("bucket").count().filter(F.col("count") > 1))
    skew_hint = SkewHint(shared_buckets, F.col("count") * ROW_BYTES)
    return store(
        join_findings(
            entries, shared_buckets.select("bucket"), "bucket", load=skew_hint
        )
    )


def _find_candidate_lines(
    lines: DataFrame, band_keys: DataFrame, members: DataFrame, store: _Materializer
) -> DataFrame:
    """Find all occurrences of lines that repeat or share a bucket. Only the latter include text."""
    duplicates = band_keys.filter(F.col("copies") > 1).select(
        "node", F.lit(False).alias("compared")
    )
    candidates = duplicates.union(members.select("node", F.lit(True)))
    nodes = store(
        candidates.groupBy("node").agg(F.bool_or("compared").alias("compared"))
    )
    text = F.when(F.col("compared"), F.lower(_trim_line())).alias("line")
    skew_hint = SkewHint(band_keys, F.col("copies") * _TYPICAL_LINE_BYTES)
    occurrences = join_findings(lines, nodes, "node", load=skew_hint)
    return store(occurrences.select("doc", "number", "node", text))


@dataclass(frozen=True)
class _ComponentSearch:
    """Finds the same components as an all-pairs search of each bucket, with fewer comparisons."""

    texts: DataFrame
    minhash: MinHash
    threshold: float
    scratch: ScratchSpace

    def roots(self, members: DataFrame) -> DataFrame:
        """Return the component root of every linked line.

        Each line is first compared with its bucket's leader, which is enough for close variants.
        Further pairs are generated only for buckets that still contain multiple components.
        """
        followers = self._followers(members)
        leader_pairs = (
            followers.select("leader", "node").distinct().toDF("left", "right")
        )
        leader_pairs = join_lookup(leader_pairs, self._texts_of("left"), ["left"])
        roots = find_roots(self._links(leader_pairs), self.scratch)

        singletons = followers.drop("leader").withColumn("root", F.col("node"))
        member_roots = replace_with_roots(
            singletons,
            "root",
            roots,
            SkewHint(members.withColumnRenamed("node", "root")),
        )
        pairs = self._pairs_across_components(self.scratch.table(member_roots))
        cross_links = self._links(pairs.join(self._texts_of("left"), "left"))
        cross_links = cross_links.select("left_root", "right_root").toDF(
            "left", "right"
        )
        return self.scratch.table(
            merge_roots(roots, find_roots(cross_links, self.scratch))
        )

    def _followers(self, members: DataFrame) -> DataFrame:
        """Exclude each bucket's ``leader``, its most frequent line and the likely original."""
        leader = F.max(F.struct("copies", "node"))["node"].alias("leader")
        leaders = self.scratch.table(members.groupBy("bucket").agg(leader))
        with_leaders = join_lookup(members, leaders, ["bucket"])
        return with_leaders.filter(F.col("node") != F.col("leader"))

    def _pairs_across_components(self, member_roots: DataFrame) -> DataFrame:
        """Generate candidate pairs for lines outside their bucket's largest component.

        Parity sketches prune pairs within the join, and each pair is emitted only for its first
        shared bucket. Large buckets are split into blocks, with outside lines replicated to each.
        """
        members = self._unsettled(member_roots)
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        left = members.filter("outside").withColumn("block", all_blocks).alias("one")
        right = members.withColumn("block", F.pmod("node", "blocks")).alias("other")
        return (
            left.join(right, ["bucket", "block"])
            .filter((F.col("one.root") < F.col("other.root")) | ~F.col("other.outside"))
            .filter(
                passes_parity_filter(
                    F.col("one.parity"), F.col("other.parity"), self.threshold
                )
            )
            .filter(~F.arrays_overlap("one.earlier", "other.earlier"))
            .select("one.node", "other.node", "one.root", "other.root")
            .toDF("left", "right", "left_root", "right_root")
        )

    def _unsettled(self, member_roots: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with parity sketches and earlier buckets."""
        buckets = self.scratch.table(
            member_roots.groupBy("bucket", "root")
            .count()
            .groupBy("bucket")
            .agg(
                F.max(F.struct("count", "root"))["root"].alias("largest"),
                F.ceil(F.sum("count") / _BLOCK_ROWS).alias("blocks"),
                F.count("*").alias("components"),
            )
            .filter(F.col("components") > 1)
        )
        members = join_lookup(member_roots, buckets, ["bucket"])
        texts = self.texts.join(members.select("node").distinct(), "node")
        shingle_sets = texts.select("node", self._set_of("line").alias("shingles"))
        members = members.withColumn("outside", F.col("root") != F.col("largest"))
        members = members.join(compute_parity_sketches(shingle_sets), "node")
        window = (
            Window.partitionBy("node")
            .orderBy("bucket")
            .rowsBetween(-self.minhash.bands, -1)
        )
        earlier_buckets = F.collect_list("bucket").over(window)
        return self.scratch.table(members.withColumn("earlier", earlier_buckets))

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs where ``left_line`` and the ``right`` node's line meet the threshold."""
        lines = pairs.join(self._texts_of("right"), "right")
        shingle_sets = {
            f"{side}_set": self._set_of(f"{side}_line") for side in ("left", "right")
        }
        is_similar = meets_jaccard_threshold(
            F.col("left_set"), F.col("right_set"), self.threshold
        )
        output_cols = pairs.drop("left_line").columns
        compared = lines.withColumns(shingle_sets).select(
            *output_cols, evaluate_once(is_similar).alias("similar")
        )
        return compared.filter("similar").drop("similar")

    def _texts_of(self, side: str) -> DataFrame:
        return self.texts.toDF(side, f"{side}_line")

    def _set_of(self, line_col: str) -> Column:
        return self.minhash.shingle_set(F.col(line_col))


def _find_lines_to_remove(
    candidates: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the line numbers to remove per affected ``doc``: all but each component's first."""
    position = F.struct(F.col("doc.id").isNull().alias("last"), "doc", "number").alias(
        "place"
    )
    occurrences = replace_with_roots(candidates.select(position, "node"), "node", roots)
    size_bytes = (F.count("*") * ROW_BYTES).alias("bytes")
    first_seen = scratch.table(
        occurrences.groupBy("node").agg(F.min("place").alias("first"), size_bytes)
    )
    return (
        join_lookup(
            occurrences, first_seen, ["node"], load=SkewHint(first_seen, F.col("bytes"))
        )
        .filter(F.col("place") != F.col("first"))
        .groupBy("place.doc")
        .agg(F.sort_array(F.collect_set("place.number")).alias("removed_lines"))
    )


def _without_removed_lines() -> Column:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n")
    return F.when(F.size("removed_lines") > 0, text).otherwise(F.col("text"))
