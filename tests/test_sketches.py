"""Check sketch estimates against their documented error bounds on edge-case and sample data."""

import math
from collections import Counter
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from snapfold.sketches import accounts, costs, queries
from tests.brute_force import group_rows


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def journal(folder) -> list[dict]:
    plan_names = {plan["subscription"] for plan in read(folder, "subscriptions")}
    return [
        row
        | {
            "month": row["journal_date"].replace(day=1),
            "known": row["subscription"] in plan_names,
        }
        for row in read(folder, "registers")
    ]


def read(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def test_distinct_id_estimates_for_days_weeks_and_date_ranges(
    spark, folder, journal, tmp_path
):
    rows_by_day = group_rows(
        (r for r in journal if r["known"] and r["id"] is not None), "journal_date"
    )

    def approx_id_count(start, end):
        ids = {
            row["id"]
            for day, rows in rows_by_day.items()
            if start <= day <= end
            for row in rows
        }
        return pytest.approx(len(ids), rel=0.03, abs=1)

    path = str(tmp_path / "sketches")
    estimates = sorted(queries.approx_snapshot_growth(spark, folder, path).collect())
    assert [row.journal_date for row in estimates] == sorted(rows_by_day)
    for day, row_count, day_ids, week_ids, total_ids in estimates:
        assert row_count == len(rows_by_day[day])
        assert day_ids == approx_id_count(day, day)
        assert week_ids == approx_id_count(day - timedelta(days=6), day)
        assert total_ids == approx_id_count(date.min, day)
    february = date(2025, 2, 1), date(2025, 2, 28)
    assert accounts.estimate_distinct_ids(
        spark.read.parquet(path), *february
    ) == approx_id_count(*february)


def test_cost_quantiles(spark, folder, journal):
    rows_with_cost = (
        row for row in journal if row["known"] and row["cost"] is not None
    )
    groups = group_rows(rows_with_cost, "month", "subscription")
    estimates = sorted(queries.approx_cost_quantiles(spark, folder).collect())
    assert [row[:2] for row in estimates] == sorted(groups)
    for row in estimates:
        values = [record["cost"] for record in groups[row[:2]]]
        assert (row.row_count, row.min_cost, row.max_cost) == (
            len(values),
            min(values),
            max(values),
        )
        for percentile in costs.PERCENTILES:
            estimate = row[f"p{percentile}_cost"]
            assert estimate in values
            assert (
                100 * sum(cost < estimate for cost in values) / len(values)
                <= percentile + 0.5
            )
            assert (
                100 * sum(cost <= estimate for cost in values) / len(values)
                >= percentile - 0.5
            )


def test_hot_keys(spark, folder, journal):
    reported = group_rows(
        queries.approx_hot_keys(spark, folder).collect(), "journal_month"
    )
    for month, rows in group_rows(
        (r for r in journal if r["id"] is not None), "month"
    ).items():
        counts = Counter(row["id"] for row in rows)
        hot_keys = {key for key, count in counts.items() if count >= 0.005 * len(rows)}
        assert hot_keys <= {row.id for row in reported[month]}
        for row in reported[month]:
            assert row.month_rows == len(rows)
            assert counts[row.id] >= 0.0025 * len(rows)
            assert abs(row.estimated_rows - counts[row.id]) <= math.ceil(
                0.001 * len(rows)
            )


def test_new_keys(spark, folder, journal):
    watermark, snapshot = max(
        group_rows(read(folder, "snapshots"), "snapshot_date").items()
    )
    stored_ids = {row["id"] for row in snapshot}
    pending = Counter(
        r["id"]
        for r in journal
        if r["journal_date"] > watermark and r["id"] is not None
    )
    rows = queries.approx_new_keys(spark, folder).collect()

    assert sorted(row[:2] for row in rows) == sorted(pending.items())
    assert all(row.maybe_stored for row in rows if row.id in stored_ids)
    false_positive_flags = [
        row.maybe_stored for row in rows if row.id not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 1
