"""Test scalability properties using small inputs."""

import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat

from farelake import scratch
from farelake.analysis.distributions import duration_sample
from farelake.analysis.features import with_features
from farelake.catalog import JOBS
from farelake.operators.joins import BROADCAST_SETTING
from farelake.operators.quantiles import WINDOW_VALUES_SETTING
from farelake.session import CLUSTER_DEFAULTS, SQL_DEFAULTS, apply_defaults
from farelake.sources.json_documents import write_documents
from farelake.sources.quoted_csv import write_quoted_csv
from farelake.sources.tables import read_flights
from farelake.sql_definitions import sql_definitions
from farelake.warehouse.staging import stage_flights
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "build_flight_features",
        "failing_flight_rows",
        "merge_into_combined",
        "numeric_profile",
        "offers_against_history",
        "price_box_stats",
        "price_terciles",
        "cheapest_connections",
        "stream_price_trend",
    ],
)
def test_large_input_code_paths_match_sql(spark, awkward_dir, settings, name):
    settings(
        {
            BROADCAST_SETTING: "0",
            WINDOW_VALUES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    settings(CLUSTER_DEFAULTS)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(awkward_dir, sql_definitions()[name])
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(JOBS["route_price_trend"](spark, data_dir))
    assert "GreaterThan(price,0.0)" in re.search("PushedFilters: .*", plan)[0]
    scanned_columns = re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1])
    assert scanned_columns == [
        "search_date",
        "flight_date",
        "origin",
        "destination",
        "price",
    ]
    assert "body" not in plan_of(JOBS["discover_landing_folders"](spark, data_dir))


def test_features_are_added_without_shuffle(spark, data_dir, plan_of):
    assert not re.search(
        r"\bExchange|Window", plan_of(with_features(read_flights(spark, data_dir)))
    )


@pytest.mark.parametrize("transform", [stage_flights, duration_sample])
def test_window_group_limit_is_applied_before_shuffle(
    spark, data_dir, plan_of, transform
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        plan_of(transform(read_flights(spark, data_dir))),
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    df = spark.range(0, 20_000, numPartitions=16).selectExpr(
        "if(id % 100 = 0, 'cold', 'hot') AS destination",
        "'2024-12-20' AS flight_date",
        "sha1(string(id)) AS url",
    )
    write_quoted_csv(df, str(tmp_path / "csv"), df.columns, df["destination"])
    write_documents(df, str(tmp_path / "json"))
    for fmt in ("csv", "json"):
        cold_count, hot_count = (
            len(list(tmp_path.glob(f"{fmt}/*={name}/**/*.{fmt}")))
            for name in ("cold", "hot")
        )
        assert cold_count == 1
        assert hot_count >= 8


def test_landing_file_is_parsed_once_in_jvm(spark, data_dir, plan_of):
    plan = plan_of(JOBS["read_landing_offers"](spark, data_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_cluster_requires_shared_folder_setting(spark):
    with (
        patch.object(scratch, "SHARED_FOLDER_SETTING", "spark.farelake.unset"),
        patch.object(scratch, "is_local", return_value=False),
        patch.object(SparkContext, "getCheckpointDir", return_value=None),
        pytest.raises(ValueError, match="all executors share"),
    ):
        scratch.shared_folder(spark)


def test_defaults_do_not_override_explicit_settings(spark, settings):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({key: "false"})
    apply_defaults(spark)
    assert (SQL_DEFAULTS[key], spark.conf.get(key)) == ("true", "false")


def test_arrow_batch_size_is_bounded_for_large_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    pages_df = spark.range(400, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("html")
    )
    assert (
        max(
            row.size
            for row in pages_df.mapInArrow(get_batch_sizes, "size bigint").collect()
        )
        < 5 * 2**20
    )
