"""The models are accurate on held-out data, never see it, and cope with odd rows."""

import logging
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfold.models import churn, costs, next_plan, queries, segments
from snapfold.models.queries import CUTOFF
from tests.brute_force import group_rows, sort_oldest_first
from tests.helpers import bag, values_by_id, table


def perturb_after_cutoff(journal):
    """The journal with every record after the cutoff changed."""
    is_past = F.col("journal_date") <= CUTOFF
    others = {
        "active": ~F.col("active"),
        "subscription": F.lit("Fir"),
        "cost": F.lit(1),
    }
    return journal.filter(is_past).unionByName(
        journal.filter(~is_past).withColumns(others)
    )


@pytest.fixture
def reported(caplog):
    """The figure that a query logged under a heading."""
    caplog.set_level(logging.INFO, queries.__name__)

    def figure(heading: str) -> float:
        [message] = [
            message for message in caplog.messages if message.startswith(heading)
        ]
        return float(message.rpartition(": ")[2])

    return figure


class TestChurn:
    def test_scores_rank_later_cancellations_first(self, spark, sample_dir, reported):
        outcomes = queries.churn_scores(spark, sample_dir)
        rows = outcomes.collect()
        left = np.array([row.churn_score for row in rows if row.cancelled])
        stayed = np.array([row.churn_score for row in rows if not row.cancelled])
        area = (np.sign(np.subtract.outer(left, stayed)).mean() + 1) / 2
        assert area >= 0.68
        assert churn.area_under_roc(outcomes) == pytest.approx(area, abs=0.005)
        assert reported("Area under the ROC curve") == pytest.approx(area, abs=0.005)

    def test_all_active_accounts_are_scored_from_the_past_alone(
        self, odd_tables, odd_accounts
    ):
        past = sort_oldest_first(
            row for row in odd_accounts if row["journal_date"] <= CUTOFF
        )
        active = [
            key for key, rows in group_rows(past, "id").items() if rows[-1]["active"]
        ]
        later = [row for row in odd_accounts if row["journal_date"] > CUTOFF]
        cancelled = {row["id"] for row in later if row["active"] is False}

        outcomes = queries.churn_scores(odd_tables.spark, odd_tables.folder)
        scores = values_by_id(outcomes, "churn_score")
        assert values_by_id(outcomes, "cancelled") == {
            key: key in cancelled for key in active
        }
        assert all(0 <= score <= 1 for score in scores.values())
        rescored = churn.score_churn(perturb_after_cutoff(odd_tables.journal), CUTOFF)
        assert values_by_id(rescored, "churn_score") == scores


class TestCosts:
    def test_estimates_beat_one_guess_for_all(self, spark, sample_dir, reported):
        estimates = queries.cost_imputation(spark, sample_dir)
        rows = group_rows(estimates.dropna(subset="cost").collect(), "is_held_out")
        guess = median(row.cost for row in rows[False])
        error = median(abs(row.cost - row.estimated_cost) for row in rows[True])
        assert error <= 0.6 * median(abs(row.cost - guess) for row in rows[True])
        assert costs.held_out_error(estimates) == error
        assert reported("Median absolute error") == error

    def test_wild_and_held_out_costs_move_no_estimate(self, spark):
        known = [
            ("a", 10),
            ("a", 12),
            ("a", 9_999_999_999),
            ("a", None),
            ("b", 20),
            ("c", None),
        ]
        rows = [(*row, False) for row in known] + [("b", 500, True), ("d", 500, True)]
        accounts = table(
            spark, "subscription string, cost long, is_held_out boolean", rows
        )
        usual = {"a": 12, "b": 20, "c": 16, "d": 16}
        expected = [(*row, usual[row[0]], row[1] or usual[row[0]]) for row in rows]
        assert bag(costs.estimate_costs(accounts)) == bag(expected)

    def test_priced_newcomers_are_held_out(self, spark, odd_dir, odd_rows):
        mark, version = max(group_rows(odd_rows["snapshots"], "snapshot_date").items())
        earlier = {
            row["id"] for row in odd_rows["snapshots"] if row["snapshot_date"] < mark
        }
        assert values_by_id(queries.cost_imputation(spark, odd_dir), "is_held_out") == {
            row["id"]: row["cost"] is not None and row["id"] not in earlier
            for row in version
            if row["id"] is not None
        }


class TestNextPlan:
    def test_most_later_moves_are_foreseen(self, spark, sample_dir, reported):
        suggestions = queries.next_plan_suggestions(spark, sample_dir)
        moved = suggestions.dropna(subset="next_subscription").collect()
        foreseen = mean(row.next_subscription in row[3:] for row in moved)
        assert foreseen >= 0.5
        assert next_plan.hit_rate(suggestions) == pytest.approx(foreseen)
        assert reported("Share of the moves") == pytest.approx(foreseen)

    def test_other_plans_are_chosen_from_the_past(
        self, odd_tables, odd_accounts, known_plans
    ):
        expected = []
        records = sort_oldest_first(
            row for row in odd_accounts if row["subscription"] in known_plans
        )
        for key, rows in group_rows(records, "id").items():
            held = [
                row["subscription"] for row in rows if row["journal_date"] <= CUTOFF
            ]
            if held:
                later = (row["subscription"] for row in rows[len(held) :])
                expected.append(
                    (key, held[-1], next((p for p in later if p != held[-1]), None))
                )

        suggestions = queries.next_plan_suggestions(odd_tables.spark, odd_tables.folder)
        rows = suggestions.collect()
        assert bag(row[:3] for row in rows) == bag(expected)
        assert all(len(set(row[3:]) & known_plans - {row[1]}) == 3 for row in rows)
        changed = perturb_after_cutoff(odd_tables.journal)
        again = next_plan.suggest_plans(changed, odd_tables.plans, CUTOFF)
        assert bag(again.drop("next_subscription")) == bag(
            suggestions.drop("next_subscription")
        )

    def test_choices_run_out_with_the_plans(self, odd_tables):
        two_plans = odd_tables.plans.filter(F.col("subscription").isin("Fir", "Unsold"))
        choices = next_plan.learn_top_transitions(odd_tables.journal, two_plans)
        assert bag(choices) == bag(
            [("Fir", "Unsold", None, None), ("Unsold", "Fir", None, None)]
        )


class TestSegments:
    def test_five_tight_segments(self, spark, sample_dir):
        rows = queries.account_segments(spark, sample_dir).collect()
        segment = np.array([row.segment for row in rows])
        traits = np.array(
            [(np.log(r.record_days), r.active_share, r.idle_days) for r in rows]
        )
        points = (traits - traits.mean(axis=0)) / traits.std(axis=0)
        assert set(segment) == set(range(5))

        centres = np.array(
            [points[segment == number].mean(axis=0) for number in range(5)]
        )
        distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segment).mean() >= 0.95
        assert ((points - centres[segment]) ** 2).sum() <= 0.4 * (points**2).sum()

    def test_identical_accounts_share_one_segment(self, spark):
        columns = "id long, record_days long, active_share double, idle_days int"
        traits = table(spark, columns, [(1, 2, 0.5, 3), (2, 2, 0.5, 3)])
        assert values_by_id(segments.assign_segments(traits, 5), "segment") == {
            1: 0,
            2: 0,
        }

    def test_traits_count_repeated_rows_once(
        self, spark, odd_dir, odd_rows, odd_accounts
    ):
        last_day = max(row["journal_date"] for row in odd_rows["registers"])
        expected = []
        for key, rows in group_rows(odd_accounts, "id").items():
            days = {row["journal_date"] for row in rows}
            share = mean(
                {row["seq"]: float(row["active"] is True) for row in rows}.values()
            )
            expected.append((key, len(days), share, (last_day - max(days)).days))
        assert bag(queries.account_segments(spark, odd_dir).drop("segment")) == bag(
            expected
        )
