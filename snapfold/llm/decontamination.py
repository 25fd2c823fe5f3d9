"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.llm.findings import join_findings
from snapfold.llm.lookups import ROW_BYTES, SkewHint, join_lookup
from snapfold.llm.rows import document_key, quoted_col, pack_row, text_or_empty
from snapfold.operators.joins import broadcast_if_small
from snapfold.sources.workspace import ScratchSpace, materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_HASH_BYTES = 8

# Sample one in this many texts to detect hot shingles. The search still covers every text.
_TEXTS_PER_PROBE = 1000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for matching document windows against benchmark items.

    Words are lowercased runs of letters and digits, and shingles are weighted by frequency.
    Fingerprints are split into ``blocks`` to retrieve every window within Hamming distance
    ``radius`` of an item. A window is a leak if its weighted Jaccard similarity to the item is at
    least ``threshold``. At a similarity of exactly 0.8, one in forty windows falls outside the
    default radius. These are retrieved through the item's rarest shingles, so the radius does not
    affect recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 15
    blocks: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.blocks not in (2, 4, 8, 16, 32):
            raise ValueError(
                "The threshold must be in (0, 1], and 2 to 32 blocks must divide 64."
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, a ``contaminated`` flag and the ``leaks`` array for each input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak holds the item id and the
    ``similarity``, ``start_word`` and ``n_words`` of the best window. Ties go to the earliest one.

    Windows start at every word, regardless of text length. A document shorter than an item is a
    single window, and an item shorter than a shingle is a single shingle. A window is pruned only
    if too few of its shingles occur in same-sized items to reach the threshold, so pruning causes
    no false negatives.

    Texts that are null or have no words never match, in either table. Duplicate rows get the same
    result, and null ids are preserved. Other columns are ignored. An empty benchmark flags no
    documents, and an empty corpus returns an empty result.
    """
    leaks = broadcast_if_small(
        _leaks_by_document(docs, benchmark, config, id_col, text_col)
    )
    return (
        docs.select(document_key(id_col, text_col))
        .join(leaks, "doc", "left")
        .select(
            F.col("doc.id").alias(id_col),
            F.col("leaks").isNotNull().alias("contaminated"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated and return the rest unchanged."""
    leaks = _leaks_by_document(docs, benchmark, config, id_col, text_col)
    rows = docs.select(pack_row(docs), document_key(id_col, text_col))
    return join_findings(rows, leaks, "doc", "left_anti").select("row.*")


def join_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join on ``size`` where ``fingerprint`` and ``item_print`` differ by at most ``radius`` bits.

    Uses multi-index hashing: a matching pair differs by at most ``radius // blocks`` bits in some
    block. Items are indexed under every block value within that distance, so an equi-join on the
    windows' blocks finds all matches. Each pair is emitted only for its first matching block.
    """
    block_bits = 64 // blocks
    block_radius = radius // blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(block_radius + 1)
        for bits in combinations(range(block_bits), count)
    ]

    def split_blocks(bits: Column) -> Column:
        parts = (
            F.shiftrightunsigned(bits, block * block_bits) for block in range(blocks)
        )
        return F.array(*(part.bitwiseAND((1 << block_bits) - 1) for part in parts))

    index = (
        items.select(
            "*", F.posexplode(split_blocks(F.col("item_print"))).alias("block", "value")
        )
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    )
    probes = windows.select(
        "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "value")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    block_matches = F.transform(
        split_blocks(diff_bits), lambda x: F.bit_count(x) <= block_radius
    )
    return (
        probes.join(index, ["size", "block", "value"])
        .filter(F.bit_count(diff_bits) <= radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
        .drop("block", "value", "flip")
    )


def _leaks_by_document(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col), quoted_col(text_col).alias("text")
    )
    with ScratchSpace(docs.sparkSession, "decontamination") as scratch:
        items = benchmark.select("item_id", _tokenize().alias("words")).distinct()
        items = items.withColumn("size", F.size("words")).filter(F.col("size") > 0)
        items = scratch.table(_with_fingerprints(items, config))
        starts = scratch.table(_find_candidate_starts(texts, items, config, scratch))
        windows = scratch.table(
            _with_fingerprints(_extract_windows(texts, starts), config)
        )

        items = items.withColumnsRenamed(
            {"fingerprint": "item_print", "bag": "item_bag"}
        )
        near_pairs = join_within_radius(
            windows.select("size", "fingerprint").distinct(),
            items.select("size", "item_print").distinct(),
            config.radius,
            config.blocks,
        )
        pairs = scratch.table(
            near_pairs.unionByName(
                _find_candidates_beyond_radius(windows, items, config, scratch)
            )
        )
        candidates, window_bytes = windows, F.col("size") * _HASH_BYTES + ROW_BYTES
        for lookup, key in (pairs, "fingerprint"), (items, "item_print"):
            skew_hint = SkewHint(candidates, window_bytes)
            candidates = join_lookup(candidates, lookup, ["size", key], load=skew_hint)
        return materialize(_verify_candidates(candidates, config.threshold), "leaks")


def _find_candidates_beyond_radius(
    windows: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return candidate (``size``, ``fingerprint``, ``item_print``) rows outside the Hamming radius.

    Uses prefix filtering: if a leak can miss at most k of an item's shingles, it must contain one
    of any k + 1. Choosing the rarest avoids a join explosion on phrases shared by many items.
    """

    def explode_bag(
        passages: DataFrame, bag_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        exploded = (
            passages.select("size", *extra_cols, bag_col)
            .withColumn("part", F.explode(bag_col))
            .drop(bag_col)
        )
        return exploded.withColumn("part", F.xxhash64("size", "part"))

    n_shingles = F.size("item_bag")
    max_missing = (
        n_shingles - _min_shared_shingles(n_shingles, config.threshold)
    ).alias("spare")
    bags = items.select("size", "item_print", "item_bag").distinct()
    item_shingles = explode_bag(
        bags,
        "item_bag",
        "item_print",
        F.xxhash64("item_bag").alias("item"),
        max_missing,
    )
    counts = scratch.table(item_shingles.groupBy("part").count())
    rarest_first = Window.partitionBy("size", "item").orderBy("count", "part")
    prefix_shingles = scratch.table(
        join_lookup(
            item_shingles,
            counts,
            ["part"],
            load=SkewHint(counts, F.col("count") * ROW_BYTES),
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= F.col("spare") + 1)
        .select("part", "item_print")
    )
    probes = explode_bag(windows, "bag", "fingerprint")
    return (
        join_findings(probes, prefix_shingles, "part", load=SkewHint(probes))
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print")))
            > config.radius
        )
        .select("size", "fingerprint", "item_print")
        .distinct()
    )


def _find_candidate_starts(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``starts`` of candidate windows for each ``doc`` and item ``size``.

    A leak of an item with ``n`` shingles shares at least ``threshold * n`` of them, so only windows
    with at least that many positions matching a benchmark shingle need to be fingerprinted.
    """
    span = F.greatest(F.col("size") - config.shingle_words + 1, F.lit(1))
    min_matches = _min_shared_shingles(span, config.threshold)

    def get_window_starts(pos: Column, index: Column) -> Column:
        """Return the starts of windows that contain enough matches, the first being at ``pos``."""
        last_pos = F.get("places", index + min_matches - 1)
        earliest = F.greatest(
            last_pos - span + 1, F.get("places", index - 1) + 1, F.lit(0)
        )
        return F.when(last_pos - pos < span, F.sequence(earliest, pos)).otherwise(
            F.array()
        )

    return (
        _find_shingle_matches(texts, items, config, scratch)
        .groupBy("doc", "size")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
        .filter(F.size("places") >= min_matches)
        .select(
            "doc",
            "size",
            F.flatten(F.transform("places", get_window_starts)).alias("starts"),
        )
    )


def _find_shingle_matches(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Find each offset (``place``) where a ``doc`` matches a shingle of a ``size``-word item."""
    item_shingles = scratch.table(
        items.select("size", F.explode("shingles").alias("shingle")).distinct()
    )
    widths = (
        items.select(F.least("size", F.lit(config.shingle_words))).distinct().collect()
    )
    hashes = [
        _shingle_hash_at(F.col("words"), F.col("place"), width)
        for width in sorted({config.shingle_words, *(row[0] for row in widths)})
    ]

    def explode_shingles(df: DataFrame) -> DataFrame:
        return (
            df.select("doc", _tokenize().alias("words"))
            .withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words"))))
            .select("doc", "place", F.explode(F.array(*hashes)).alias("shingle"))
        )

    sampled_shingles = explode_shingles(texts.sample(1 / _TEXTS_PER_PROBE, seed=0))
    skew_hint = SkewHint(sampled_shingles, _TEXTS_PER_PROBE * ROW_BYTES)
    return join_findings(
        explode_shingles(texts), item_shingles, "shingle", load=skew_hint
    )


def _extract_windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    last_start = F.greatest(F.size("words") - F.col("size"), F.lit(0))
    return (
        join_findings(texts, starts, "doc")
        .select("doc", "size", "starts", _tokenize().alias("words"))
        .withColumn("start", F.explode("starts"))
        .filter(F.col("start") <= last_start)
        .select(
            "doc",
            "size",
            "start",
            F.slice("words", F.col("start") + 1, "size").alias("words"),
        )
    )


def _with_fingerprints(passages: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Replace ``words`` with ``shingles``, their multiset ``bag`` and a SimHash ``fingerprint``.

    Each occurrence of a shingle gets a distinct hash in the bag, so set Jaccard similarity on bags
    equals weighted Jaccard similarity on shingles.
    """
    width = config.shingle_words
    words = F.col("words")
    shingles = F.col("shingles")
    positions = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
    hashes = F.sort_array(
        F.transform(positions, lambda pos: _shingle_hash_at(words, pos, width))
    )

    def hash_occurrence(shingle: Column, index: Column) -> Column:
        return F.xxhash64(shingle, index - F.array_position(shingles, shingle))

    def append_bit(acc: Column, bit: Column) -> Column:
        votes = F.size(F.filter(shingles, lambda shingle: F.getbit(shingle, bit) == 1))
        return F.shiftleft(acc, 1).bitwiseOR(
            (2 * votes > F.size(shingles)).cast("long")
        )

    fingerprint = F.aggregate(
        F.sequence(F.lit(63), F.lit(0)), F.lit(0).cast("long"), append_bit
    )
    hashed = passages.withColumn("shingles", hashes).drop("words")
    return hashed.withColumns(
        {"bag": F.transform(shingles, hash_occurrence), "fingerprint": fingerprint}
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    bag_cols = "bag", "item_bag"
    similarity = F.size(F.array_intersect(*bag_cols)) / F.size(F.array_union(*bag_cols))
    leak = F.struct(
        "item_id",
        "similarity",
        F.col("start").alias("start_word"),
        F.col("size").alias("n_words"),
    )
    return (
        candidates.withColumn("similarity", similarity)
        .filter(F.col("similarity") >= threshold)
        .groupBy("doc", "item_id")
        .agg(
            F.max_by(leak, F.struct("similarity", -F.col("start"), "size")).alias(
                "leak"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("leak")).alias("leaks"))
    )


def _min_shared_shingles(n_shingles: Column, threshold: float) -> Column:
    """Return the number of shingles a window must share with an item to reach the threshold."""
    return F.ceil(n_shingles * threshold - 1e-9).cast("int")


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty("text")), F.lit(_WORD), 0)


def _shingle_hash_at(words: Column, pos: Column, width: int) -> Column:
    """Hash ``width`` words starting at ``pos``, or the remaining words if there are fewer."""
    return F.xxhash64(*(F.get(words, pos + offset) for offset in range(width)))
