"""Check exact queries that have no reference SQL against plain Python on edge-case data."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import mean

import pytest

from snapfold.models.queries import plan_mix_forecast
from snapfold.plans.queries import REPLAY_DAYS, enrich_delta, snapshot_refresh_outcomes
from snapfold.quality.deliveries import sample_daily_ids
from snapfold.quality.queries import daily_key_sample, unmatched_plans
from snapfold.reports.queries import linked_accounts
from snapfold.sources.tables import Tables
from tests.brute_force import (
    group_rows,
    component_roots,
    nearest_name,
    sort_oldest_first,
)
from tests.helpers import bag


def test_refresh_outcomes(spark, odd_dir, odd_rows, known_plans):
    cost_by_id, watermark, expected = {}, None, []
    for run_no, day in enumerate(REPLAY_DAYS, start=1):
        landed_rows = [
            row
            for row in odd_rows["registers"]
            if day and row["landed_at"].date() <= day
        ]
        delta = sort_oldest_first(
            row
            for row in landed_rows
            if not watermark or row["journal_date"] > watermark
        )
        matched_rows = [row for row in delta if row["subscription"] in known_plans]
        if not landed_rows:
            outcome = "no_journal" if watermark else "idle"
        elif not delta:
            outcome = "up_to_date"
        else:
            outcome, watermark = "upsert" if watermark else "bootstrap", delta[-1][
                "journal_date"
            ]
        cost_by_id |= {row["id"]: row["cost"] or 0 for row in matched_rows}
        row_counts = len(delta), len(delta) - len(matched_rows)
        expected.append(
            (
                run_no,
                outcome,
                *row_counts,
                watermark,
                len(cost_by_id),
                sum(cost_by_id.values()),
            )
        )
    assert bag(snapshot_refresh_outcomes(spark, odd_dir)) == bag(expected)


def test_enrich_delta_sorts_by_id_nulls_first(spark, odd_dir):
    ids = [row.id for row in enrich_delta(spark, odd_dir).collect()]
    assert ids[0] is None
    assert ids == sorted(ids, key=lambda key: (key is not None, key))


def test_unmatched_plans(spark, odd_dir, odd_rows, known_plans):
    expected = []
    for name, rows in group_rows(odd_rows["registers"], "subscription").items():
        if name not in known_plans:
            ids = {row["id"] for row in rows} - {None}
            days = [row["journal_date"] for row in rows]
            closest_match = nearest_name(name, known_plans, max_edits=2)
            expected.append(
                (name, len(rows), len(ids), min(days), max(days), *closest_match)
            )
    assert bag(unmatched_plans(spark, odd_dir)) == bag(expected)


def test_linked_accounts(spark, odd_dir, odd_accounts):
    ids_by_match_key = defaultdict(set)
    for row in odd_accounts:
        names = (row["customer_first_name"], row["customer_last_name"])
        match_key = (
            *((name or "").strip(" ").lower() for name in names),
            row["start_date"],
        )
        if all(match_key):
            ids_by_match_key[match_key].add(row["id"])
    edges = [pair for ids in ids_by_match_key.values() for pair in combinations(ids, 2)]
    root_by_id = {row["id"]: row["id"] for row in odd_accounts} | component_roots(edges)
    component_sizes = Counter(root_by_id.values())

    assert min(component_sizes.values()) == 1 and max(component_sizes.values()) > 2
    expected = [(key, root, component_sizes[root]) for key, root in root_by_id.items()]
    assert bag(linked_accounts(spark, odd_dir)) == bag(expected)


def test_plan_mix_forecast(spark, odd_dir, odd_rows):
    accounts = (row for row in odd_rows["snapshots"] if row["id"] is not None)
    versions = [
        {row["id"]: (row["subscription"], bool(row["active"])) for row in rows}
        for _, rows in sorted(group_rows(accounts, "snapshot_date").items())
    ]
    transitions = {state: [] for version in versions for state in version.values()}
    for previous, current in pairwise(versions):
        for key in previous.keys() & current.keys():
            transitions[previous[key]].append(current[key])
    state_counts, expected = Counter(versions[-1].values()), {}
    for step in range(13):
        expected |= {(step, *state): state_counts[state] for state in transitions}
        previous_counts, state_counts = state_counts, Counter()
        for state, next_states in transitions.items():
            for next_state in next_states or [state]:
                state_counts[next_state] += previous_counts[state] / (
                    len(next_states) or 1
                )

    rows = plan_mix_forecast(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row.expected_accounts for row in rows} == pytest.approx(expected)


def test_daily_sample_ignores_row_order_and_duplicates(odd_tables, odd_accounts):
    journal_df = odd_tables.journal
    samples = sample_daily_ids(journal_df, per_day=12, seed=0).collect()
    for day, rows in group_rows(odd_accounts, "journal_date").items():
        ids = {row["id"] for row in rows}
        sampled_ids = sorted(
            {sample.id for sample in samples if sample.journal_date == day} & ids
        )
        assert len(sampled_ids) == min(12, len(ids))
        expected = [
            (day, rank, key, len(ids)) for rank, key in enumerate(sampled_ids, start=1)
        ]
        assert (
            sorted(sample for sample in samples if sample.journal_date == day)
            == expected
        )
    assert bag(
        sample_daily_ids(journal_df.union(journal_df).repartition(7), 12, seed=0)
    ) == bag(samples)
    assert bag(sample_daily_ids(journal_df, 12, seed=1)) != bag(samples)


def test_daily_sample_is_not_biased_toward_low_or_high_ids(spark, sample_dir):
    records = (
        Tables(spark, sample_dir)
        .journal.select("journal_date", "id")
        .dropna()
        .collect()
    )
    rows_by_day = group_rows(records, "journal_date")
    ids_by_day = {
        day: sorted({row.id for row in rows}) for day, rows in rows_by_day.items()
    }
    samples = daily_key_sample(spark, sample_dir).collect()
    quantiles = [
        (ids_by_day[sample.journal_date].index(sample.id) + 0.5) / sample.day_ids
        for sample in samples
    ]
    assert mean(quantiles) == pytest.approx(0.5, abs=0.02)
