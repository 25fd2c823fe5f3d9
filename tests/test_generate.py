"""Tests for the synthetic journal generator."""

from dataclasses import replace
from datetime import timedelta
from itertools import combinations
from statistics import mean

import pytest

from snapfold.operators import joins
from snapfold.plans import queries
from snapfold.plans.generate import JournalConfig, generate_journal, generate_records
from tests import odd_data
from tests.helpers import bag, may_date, physical_plan, table

JOURNAL_CONFIG = JournalConfig(
    may_date(1), accounts=10_000, records_per_day=4000, anchor=may_date(20)
)


@pytest.fixture(scope="module")
def records(spark):
    return generate_records(spark, JOURNAL_CONFIG).collect()


def test_samples_distinct_ids_independently_per_day(records):
    daily_ids = [
        {row.id for row in records if row.journal_date == may_date(day)}
        for day in (1, 2, 3)
    ]
    assert len(records) == 12_000
    assert all(len(ids) == 4000 and ids <= set(range(1, 10_001)) for ids in daily_ids)
    for ids, other_ids in combinations(daily_ids, 2):
        assert len(ids & other_ids) / 4000 == pytest.approx(0.4, abs=0.03)
        assert mean(ids) == pytest.approx(5000, abs=150)


def test_values_are_uniform_over_inclusive_ranges(records):
    assert {row.cost for row in records} == set(range(50, 101))
    assert {(row.start_date - may_date(20)).days for row in records} == set(
        range(-30, 31)
    )
    assert {(row.end_date - may_date(20)).days for row in records} == set(
        range(30, 366)
    )
    assert {row.subscription for row in records} == set(JOURNAL_CONFIG.plans)
    assert mean(row.cost for row in records) == pytest.approx(75, abs=1)
    assert mean(row.active for row in records) == pytest.approx(0.5, abs=0.02)
    assert all(row.customer_first_name and row.customer_last_name for row in records)


def test_records_depend_on_seed_but_not_partitioning(spark, records, monkeypatch):
    monkeypatch.setattr("snapfold.plans.generate._ROWS_PER_TASK", 100)
    assert bag(generate_records(spark, JOURNAL_CONFIG)) == bag(records)
    assert bag(generate_records(spark, replace(JOURNAL_CONFIG, seed=1))) != bag(records)


def test_generate_records_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(generate_records(spark, JOURNAL_CONFIG))


def test_regenerating_overwrites_only_matching_date_partitions(spark, tmp_path):
    generate_journal(spark, str(tmp_path), JournalConfig(may_date(1)))
    journal = generate_journal(
        spark, str(tmp_path), JournalConfig(may_date(3), 2, records_per_day=7)
    )
    row_counts = dict(journal.lines().groupBy("journal_date").count().collect())
    assert row_counts == {
        may_date(1): 100,
        may_date(2): 100,
        may_date(3): 7,
        may_date(4): 7,
    }


def test_config_rejects_more_records_per_day_than_accounts():
    with pytest.raises(ValueError, match="records_per_day"):
        JournalConfig(may_date(1), accounts=5)


def test_journal_generate_continues_after_last_date_with_line_numbers(
    spark, odd_dir, odd_rows
):
    rows = sorted(queries.journal_generate(spark, odd_dir).collect())
    last_day = max(row["journal_date"] for row in odd_rows["registers"])
    expected_keys = [
        (last_day + timedelta(days), line_no)
        for days in (1, 2, 3)
        for line_no in range(1, 101)
    ]
    assert [(row.journal_date, row.line_no) for row in rows] == expected_keys
    assert rows == sorted(rows, key=lambda row: (row.journal_date, row.id))
    known_plans = {plan["subscription"] for plan in odd_rows["subscriptions"]}
    assert {row.subscription for row in rows} == known_plans


def test_output_is_unchanged_when_plans_exceed_broadcast_threshold(
    spark, request, monkeypatch
):
    plans_df = table(
        spark, "subscription string", [(f"plan {index}",) for index in range(300)]
    )
    broadcast_rows = generate_records(spark, JOURNAL_CONFIG, plans_df).collect()
    assert len({row.subscription for row in broadcast_rows}) == 300

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    request.getfixturevalue("configure")("spark.sql.autoBroadcastJoinThreshold", -1)
    request.getfixturevalue("tiny_slices")
    shuffle_join_df = generate_records(spark, JOURNAL_CONFIG, plans_df)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert bag(shuffle_join_df) == bag(broadcast_rows)


def test_journal_generate_starts_on_first_day_when_journal_is_empty(
    spark, odd_rows, tmp_path
):
    data_dir = odd_data.write_tables(
        {"subscriptions": odd_rows["subscriptions"]}, tmp_path
    )
    rows = queries.journal_generate(spark, data_dir, first_day=may_date(7)).collect()
    assert {row.journal_date for row in rows} == {may_date(7), may_date(8), may_date(9)}
