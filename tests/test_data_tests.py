"""Tests that data quality checks return exactly the failing rows without shuffling the valid ones."""

from unittest.mock import patch

from farelake.operators import joins
from farelake.quality.data_tests import DataTest, failing_rows

TESTS = (DataTest("unique", "code"), DataTest("positive_values", "id"))
EXPECTED_FAILURES = [
    (0, 2, ["unique_code", "positive_id"]),
    *((key, 2, ["unique_code"]) for key in range(1, 200)),
]


def failures(spark) -> list:
    df = spark.range(5000).selectExpr("id", "if(id < 200, id div 2, id) AS code")
    return sorted(failing_rows(df, TESTS).drop("code").collect())


def test_valid_rows_are_filtered_before_shuffle(spark, settings):
    settings({joins.BROADCAST_SETTING: "0"})
    with patch.object(joins, "join_on_keys", wraps=joins.join_on_keys) as join_spy:
        assert failures(spark) == EXPECTED_FAILURES
    (shuffled_df,) = (
        call.args[0] for call in join_spy.call_args_list if "_salt" in call.args[2]
    )
    assert shuffled_df.count() < 2 * len(EXPECTED_FAILURES)


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    assert failures(spark) == EXPECTED_FAILURES
