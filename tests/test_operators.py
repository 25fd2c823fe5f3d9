"""Check the generic operators against plain Python, with hot keys, null keys and duplicates."""

import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from snapfold.operators import bloom, joins, running
from snapfold.operators.compare import multiset_diff
from snapfold.operators.components import connected_components
from snapfold.operators.latest import latest_per_key
from snapfold.operators.medians import histogram_median
from snapfold.operators.ordering import ORIGIN_COLUMN, with_origin
from snapfold.operators.sampling import permute, sample_distinct
from snapfold.operators.spelling import with_nearest_name
from snapfold.operators.upsert import upsert
from tests.brute_force import component_roots, nearest_name
from tests.helpers import bag, physical_plan, table


def test_latest_per_key_keeps_whole_row_and_ranks_nulls_last(spark):
    rows = [
        (1, 1, 9, "old", 1),
        (1, 2, 1, None, 2),
        (None, None, 9, "a", 3),
        (None, 1, 1, "b", 4),
    ]
    records = table(spark, "id long, day int, seq int, text string, size long", rows)
    latest = latest_per_key(records, ["id"], ["day", "seq"], summed=["size"])
    assert bag(latest) == bag([(1, 2, 1, None, 3), (None, 1, 1, "b", 7)])


@pytest.mark.parametrize("route", ["shuffle", "broadcast", "buckets"])
def test_upsert_strategies_return_same_rows(spark, monkeypatch, route):
    untouched = [(key, 5, "stored") for key in range(100, 400)]
    touched = [(key, 5, "stored") for key in (None, 1, 2, 3)]
    stored = table(spark, "id long, day int, text string", touched + untouched)
    change_rows = [
        (None, 6, True),
        (1, 5, True),
        (2, 4, True),
        (3, 9, False),
        (4, 1, True),
    ]
    change_rows += [(4, 9, None), (5, 9, False)]
    changes = table(spark, "id long, day int, ok boolean", change_rows).withColumns(
        {"text": F.lit("new"), "size": F.lit(1)}
    )
    if route == "broadcast":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    buckets = 3 if route == "buckets" else None
    merged = upsert(
        stored, changes, ["id"], ["day"], usable="ok", summed=["size"], buckets=buckets
    )

    assert ("LeftAnti" in physical_plan(merged)) == (route == "broadcast")
    assert bag(merged) == bag(
        [
            (None, 6, "new", "replaced", 1),
            (1, 5, "stored", "stale", 1),
            (2, 5, "stored", "stale", 1),
            (3, 5, "stored", "carried", 1),
            (4, 1, "new", "inserted", 2),
            (5, None, None, None, 1),
            *((*row, "carried", None) for row in untouched),
        ]
    )


def test_multiset_diff_counts_duplicates_and_compares_maps_by_entries(spark):
    schema = "id long, extras map<string,string>"
    old = [(1, {"a": "1", "b": "2"}), (2, {}), (None, None), (3, None), (3, None)]
    new = [(1, {"b": "2", "a": "1"}), (2, None), (None, None), (3, None)]
    diff = multiset_diff(table(spark, schema, old), table(spark, schema, new))
    assert bag(diff) == bag([(2, {}, 1, 0), (2, None, 0, 1), (3, None, 2, 1)])


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates_are_exact_on_hot_keys(spark, request, sliced, descending):
    if sliced:
        request.getfixturevalue("tiny_slices")
    rng = random.Random(2)
    keys = [*[7] * 40, *[None] * 20, *range(60)]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 2, 3]),
            position,
            rng.choice([None, *range(-9, 9)]),
        )
        for position in [
            -(2**63),
            2**63 - 1,
            2**63 - 2,
            *rng.sample(range(-5000, 5000), 400),
        ]
    ]
    value = F.col("value")
    aggregates = {
        "sum_before": running.sum_before(value),
        "max_before": running.max_before(value),
        "min_before": running.min_before(value),
        "key_sum": running.key_sum(value),
        "key_min": running.key_min(value),
    }
    records = table(spark, "key long, day int, place long, value long", rows)
    result = running.with_running_aggregates(
        records, ["key"], ["day", "place"], aggregates, descending=descending
    )

    def expected_row(row):
        group = [other for other in rows if other[0] == row[0]]
        group.sort(key=lambda other: (other[1] or 0, other[2]), reverse=descending)
        preceding = [
            other[3] for other in group[: group.index(row)] if other[3] is not None
        ]
        values = [other[3] for other in group if other[3] is not None]
        extremes = max(preceding, default=None), min(preceding, default=None)
        return (
            *row,
            sum(preceding),
            *extremes,
            sum(values) if values else None,
            min(values, default=None),
        )

    assert ("_slice" in physical_plan(result)) == sliced
    assert bag(result) == bag(map(expected_row, rows))


@pytest.mark.parametrize("broadcast", [False, True])
def test_all_hot_keys_are_sliced_regardless_of_key_count(
    spark, tiny_slices, monkeypatch, broadcast
):
    monkeypatch.setattr(running, "MAX_SLICES", 16)
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(12_000).select(F.floor(F.col("id") / 300).alias("key"), "id")

    boundaries = running._find_slice_boundaries(df, ["key"], "id")
    sizes = bag(
        running._assign_slices(df, ["key"], ["id"], boundaries).select("key", "_range")
    )
    assert sizes.total() == 12_000 and max(sizes.values()) < 200
    assert max(Counter(key for key, _ in sizes).values()) <= 32

    numbered = running.with_row_number(df, ["key"], ["id"], "number")
    assert bag(numbered) == bag((i // 300, i, i % 300 + 1) for i in range(12_000))


def test_histogram_median_matches_exact_median(spark, tiny_slices):
    rng = random.Random(3)
    groups = {key: [rng.randrange(20) for _ in range(key)] for key in range(1, 12)}
    groups[None] = [rng.randrange(10**6) for _ in range(300)]
    counts = Counter(
        (key, value) for key, values in groups.items() for value in [*values, None]
    )
    rows = [(*pair, count) for pair, count in counts.items()]
    histogram = table(spark, "key int, value long, weight long", rows)
    medians = histogram_median(histogram, ["key"], "value", "weight", "median")
    assert bag(medians) == bag(
        (key, statistics.median(values)) for key, values in groups.items()
    )


def test_sort_spreads_duplicates_from_one_file_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = str(tmp_path / "copies")
    spark.range(4000, numPartitions=1).select(F.lit(7).alias("id")).write.parquet(path)
    ordered = with_origin(spark.read.parquet(path)).orderBy("id", ORIGIN_COLUMN)
    sizes = bag(ordered.select(F.spark_partition_id()))
    assert sizes.total() == 4000 and max(sizes.values()) < 1500


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(3000).select(
        F.greatest(F.col("id") % 30, F.lit(20)).alias("key"), "id"
    )
    names = table(
        spark, "key long, name string", [(20, "hot"), (21, "cold"), (99, "unused")]
    )
    salted = joins.join_salted(df, names, ["key"], spread=F.col("id"))
    assert bag(salted) == bag(df.join(names, "key"))


def test_connected_components_on_chain_star_and_random_graphs(spark, tiny_slices):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(-40, 40), 80)),
        *((150, leaf) for leaf in range(100, 200) if leaf != 150),
        *(rng.sample(range(300, 400), 2) for _ in range(60)),
    ]
    edges_df = table(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, root) for node, root in component_roots(edges).items() if node != root
    ]
    assert bag(connected_components(edges_df)) == bag(expected)


def test_nearest_name_matches_brute_force_search(spark):
    rng = random.Random(6)

    def random_word():
        return "".join(rng.choices("abAé 😀", k=rng.randrange(9)))

    names = {random_word() for _ in range(15)}
    texts = {None, *(random_word() for _ in range(400))}
    texts_df, names_df = (
        table(spark, "name string", zip(words)) for words in (texts, names)
    )
    expected = [(text, *nearest_name(text, names, 2)) for text in texts]
    assert bag(with_nearest_name(texts_df, names_df, "name", max_edits=2)) == bag(
        expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_filter(spark.range(20_000), "id")
    positives = bloom.probe_filter(
        spark.range(40_000), bloom_filter, "id", "seen"
    ).filter("seen")
    assert positives.filter(F.col("id") < 20_000).count() == 20_000
    assert positives.filter(F.col("id") >= 20_000).count() < 200


@pytest.mark.parametrize("size", [1, 2, 257])
def test_permute_is_bijective(spark, size):
    permuted = permute(spark.range(size), "id", size, F.lit(1))
    assert sorted(row.id for row in permuted.collect()) == list(range(size))


def test_large_sample_uses_sliced_ranking_with_same_result(
    spark, tiny_slices, configure
):
    df = spark.range(900).select(
        (F.col("id") % 2).alias("day"), (F.col("id") % 700).alias("key")
    )
    expected = bag(sample_distinct(df, "day", "key", 50, seed=1))
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 49)
    sliced = sample_distinct(df, "day", "key", 50, seed=1)
    assert "_slice" in physical_plan(sliced)
    assert bag(sliced) == expected and expected.total() == 100
