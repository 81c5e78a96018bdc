"""Test that flight store updates shuffle each stored row only once."""

from pyspark.sql.functions import col

from farelake.operators import ranking
from farelake.plans.refresh import refresh_warehouse
from farelake.sources.tables import read_flights
from farelake.warehouse import store
from tests.support.plans import plans_run, count_column_scans
from tests.support.tables import (
    make_document,
    make_flight,
    make_landing_file,
    make_offer,
    make_snapshot,
    write_tables,
)
from tests.support.writes import count_column_shuffles, written_as

STORED_FLIGHTS = [
    make_flight(1),
    make_flight(2),
    make_flight(3, folder="OLD", destination="OLD"),
]
STORED_FLIGHTS += [
    make_flight(4 + i, destination=missing)
    for i, missing in enumerate((None, "", "N/A"))
]


def test_initial_merge_shuffles_each_stored_row_once(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "data",
        combined_flights=STORED_FLIGHTS,
        fare_snapshots=[make_snapshot(9, make_offer())],
    )
    with written_as("parquet") as written_dfs:
        merged_df = store.merge_into_combined(spark, data_dir, output_dir)
    assert sorted(merged_df.select("source_id", "is_new").collect()) == [
        (3, False),
        (6, False),
        (9, True),
    ]
    # One shuffle for the changed folders and one for the unchanged folders.
    assert count_column_shuffles("fare_class", written_dfs) == 2
    assert len(read_flights(spark, output_dir, "AAA").inputFiles()) == 1


def test_merge_skips_sampling_and_rescans_only_buckets_with_other_folders(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        combined_flights=STORED_FLIGHTS,
        fare_snapshots=[make_snapshot(9, make_offer())],
    )
    flight_store = store.open_store(spark, data_dir, output_dir, for_merging=True)
    store.rewrite_store(flight_store, flight_store.read())
    with plans_run() as plans:
        merged_df = store.merge_into_combined(spark, data_dir, output_dir)
    assert (
        count_column_scans(
            "arrival_time", [plan for plan in plans if "flights:array" not in plan]
        )
        == 1
    )
    assert sorted(merged_df.select("source_id", "is_new").collect()) == [
        (3, False),
        (6, False),
        (9, True),
    ]


def test_merge_preaggregates_hot_key_split_across_stored_and_new_rows(
    spark, monkeypatch, tmp_path
):
    shuffled_counts = []
    in_key_ranges = ranking.in_key_ranges

    def count_and_shuffle(df, *args):
        shuffled_counts.append(df.count())
        return in_key_ranges(df, *args)

    monkeypatch.setattr(ranking, "in_key_ranges", count_and_shuffle)
    monkeypatch.setattr(ranking, "SAMPLE_SPACING", 1)
    half_threshold = ranking.HOT_KEY_SAMPLE_THRESHOLD // 2
    stored_flights = [
        make_flight(n, search_date=None, destination=(None, "")[n % 2])
        for n in range(half_threshold)
    ]
    snapshots = [
        make_snapshot(
            99, *[make_offer()] * half_threshold, search_date=None, destination=None
        )
    ]
    merged_df = store.merge_into_combined(
        spark,
        write_tables(
            tmp_path, combined_flights=stored_flights, fare_snapshots=snapshots
        ),
    )
    assert merged_df.select("source_id").collect() == [(99,)]
    assert shuffled_counts == [1]


def test_refresh_handles_missing_keys_and_duplicate_ids(spark, tmp_path):
    stored_flights = [
        *STORED_FLIGHTS,
        *STORED_FLIGHTS,
        make_flight(7, search_date=None),
        make_flight(8, search_date=None),
    ]
    landing_files = [
        make_landing_file(1, make_document(make_offer(), search_date=None)),
        make_landing_file(2, None),
    ]
    landing_files += [
        make_landing_file(3, make_document(make_offer(), make_offer()), folder="NEW")
    ] * 2
    counts_df = refresh_warehouse(
        spark,
        write_tables(
            tmp_path, combined_flights=stored_flights, landing_files=landing_files
        ),
    )
    assert sorted(counts_df.drop("table_name").collect()) == [
        ("AAA", 12, 1, 3),
        ("NEW", 0, 4, 4),
        ("OLD", 2, 0, 2),
    ]


def test_hot_key_is_preaggregated_before_shuffle(spark, monkeypatch):
    shuffled_counts = []
    in_key_ranges = ranking.in_key_ranges

    def count_and_shuffle(df, *args):
        shuffled_counts.append(df.count())
        return in_key_ranges(df, *args)

    monkeypatch.setattr(ranking, "in_key_ranges", count_and_shuffle)
    df = spark.range(100_000).selectExpr("id", "if(id < 4, id div 2, null) AS key")
    latest_df = ranking.last_per_group_in_ranges(df, [col("key")], "id", "size")
    assert sorted(latest_df.collect()) == [(1, 0, 2), (3, 1, 2), (99_999, None, 99_996)]
    assert shuffled_counts == [5]


def test_deduplication_shuffles_each_stored_row_once(spark, tmp_path, output_dir):
    with written_as("parquet") as written_dfs:
        deduped_df = store.dedupe_with_backup(
            spark,
            write_tables(tmp_path / "data", combined_flights=STORED_FLIGHTS),
            output_dir,
        )
    assert sorted(deduped_df.select("row_id", "superseded").collect()) == [
        (2, 1),
        (3, 0),
        (6, 2),
    ]
    assert count_column_shuffles("fare_class", written_dfs) == 1
