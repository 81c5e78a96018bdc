"""Tests for counting, loading and analysing the library's own CSV exports. The corrupt files are synthetic."""

import gzip
import shutil
from pathlib import Path
from urllib.parse import unquote

import pandas as pd
import pytest

from farelake.analysis.features import build_flight_features
from farelake.ingest.csv_exports import count_export_rows, read_csv_exports
from farelake.plans.analyse import analyse_exports, analyse_landed_exports
from farelake.plans.combine import combine_landing_folders
from farelake.plans.refresh import refresh_warehouse
from farelake.plans.report import (
    REPORT_TABLES,
    price_analysis_report,
    read_report_table,
)
from farelake.schemas import FLIGHT_TABLE
from farelake.sources import quoted_csv
from farelake.sources.versioned import VersionedTable, VersionLog
from farelake.warehouse import load
from farelake.warehouse.load import LoadError, load_warehouse
from tests.support.compare import assert_same_rows
from tests.support.plans import plans_run, count_column_scans
from tests.support.tables import (
    make_document,
    make_flight,
    make_landing_file,
    make_offer,
    write_tables,
    write_file_tree,
)
from tests.support.writes import count_column_shuffles, written_as

OFFER_COUNTS = {"AAA": 5, "aaa": 2, "BÉB+ 1%/x": 1, "L" * 100: 1, "M" * 300: 2}
EXPECTED_ROW_COUNTS = {"vols_aaa_combines": 7} | {
    f"vols_{name.lower()}_combines": OFFER_COUNTS[name]
    for name in list(OFFER_COUNTS)[2:]
}


@pytest.fixture(scope="module")
def combined_dir(spark, tmp_path_factory) -> str:
    """Run the combine job with at most two records per CSV part file and return its output directory."""
    folder = tmp_path_factory.mktemp("combined")
    landing_files = [
        make_landing_file(
            file_id,
            make_document(*(make_offer(price=str(10 * (i + 1))) for i in range(count))),
            folder=name,
        )
        for file_id, (name, count) in enumerate(OFFER_COUNTS.items())
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quoted_csv, "MAX_RECORDS_PER_FILE", 2)
        combine_landing_folders(
            spark,
            write_tables(folder / "data", landing_files=landing_files),
            str(folder),
        )
    return str(folder)


def test_combine_profiles_each_folder(spark, combined_dir):
    def read_profile(table: str, column: str):
        df = VersionedTable(spark, combined_dir, table).read()
        return df.where(f"folder = 'AAA' AND column_name = '{column}'").first()

    assert read_profile("missing_values", "layover_duration")[2:] == (5, 5, 0, 0)
    assert read_profile("missing_values", "fare_class")[2:] == (5, 0, 5, 5)
    assert read_profile("numeric_statistics", "price")[2:] == (
        5,
        30,
        pytest.approx(250**0.5),
        10,
        20,
        30,
        40,
        50,
    )


def test_multipart_exports_preserve_names_and_rows(spark, combined_dir, empty_dir):
    csv_dir = f"{combined_dir}/combined"
    version_dir = Path(VersionLog(spark, csv_dir).location())
    assert len(list(version_dir.glob("name=vols_aaa_combines/*.csv"))) == 4
    assert (version_dir / f"name=vols_{'l' * 100}_combines").is_dir()

    counts_df = count_export_rows(spark, empty_dir, csv_dir=csv_dir)
    assert dict(counts_df.collect()) == {
        f"{name}.csv": count for name, count in EXPECTED_ROW_COUNTS.items()
    } | {"TOTAL": 11}
    loads_df = load_warehouse(spark, empty_dir, csv_dir=str(version_dir))
    assert (
        dict(loads_df.where("is_current").select("table_name", "rows_loaded").collect())
        == EXPECTED_ROW_COUNTS
    )
    records_df = (
        read_csv_exports(spark, empty_dir, csv_dir)
        .join(loads_df, "export_id")
        .select("table_name", "record_no")
    )
    expected = [
        (name, i + 1)
        for name, count in EXPECTED_ROW_COUNTS.items()
        for i in range(count)
    ]
    assert sorted(records_df.collect()) == sorted(expected)


def test_refresh_exports_compressed_part_files_without_shuffle(
    spark, tmp_path, output_dir
):
    flights = [
        make_flight(row_id, folder=name)
        for row_id, name in enumerate(["AAA", "AAA", "BÉB+ 1%/x", "CUT"])
    ]
    data_dir = write_tables(tmp_path / "data", combined_flights=flights)
    with written_as("csv") as written_dfs:
        refresh_warehouse(spark, data_dir, output_dir)
    assert count_column_shuffles("fare_class", written_dfs) == 0
    (part_file,) = Path(VersionLog(spark, output_dir, "exports").location()).glob(
        "name=vols_cut_combines/*.csv.gz"
    )
    assert gzip.decompress(part_file.read_bytes()).startswith(
        b'"search_date","flight_date",'
    )

    # Truncate one part file to simulate a corrupt export.
    part_file.write_bytes(part_file.read_bytes()[:-20])
    loads_df = load_warehouse(spark, data_dir, csv_dir=f"{output_dir}/exports")
    assert sorted(
        loads_df.select("table_name", "rows_loaded", "is_current").collect()
    ) == [
        ("vols_aaa_combines", 2, True),
        ("vols_béb+ 1%/x_combines", 1, True),
        ("vols_cut_combines", 0, False),
    ]


def test_features_and_report_can_be_built_from_exports(
    spark, combined_dir, empty_dir, output_dir
):
    features_df = build_flight_features(
        spark, empty_dir, output_dir, csv_dir=f"{combined_dir}/combined"
    )
    assert (
        dict(features_df.select("table_name", "route_frequency").collect())
        == EXPECTED_ROW_COUNTS
    )
    assert set(FLIGHT_TABLE.names) <= set(
        VersionedTable(spark, output_dir, "flight_features").read().columns
    )
    overview_df = price_analysis_report(
        spark, empty_dir, csv_dir=f"{combined_dir}/combined"
    )
    assert overview_df.where("factor = 'airlines'").select(
        "offers", "median_price"
    ).collect() == [(11, 20)]


def test_analyses_single_table_and_reports_skipped_files(
    spark, combined_dir, tmp_path, output_dir
):
    csv_dir = shutil.copytree(
        VersionLog(spark, combined_dir, "combined").location(), tmp_path / "exports"
    )
    (csv_dir / "old").mkdir()
    (csv_dir / "old" / "a.csv").write_text("price\n1")
    (csv_dir / "empty note.txt").touch()
    (summary,) = analyse_exports(
        spark, str(csv_dir), output_dir, "vols_aaa_combines"
    ).collect()
    assert (summary.offers, summary.mean_price, summary.loaded_rows) == (
        7,
        pytest.approx(180 / 7),
        7,
    )
    skipped_files = (
        VersionedTable(spark, output_dir, "passed_over_files").read().collect()
    )
    reasons = {Path(path).name: reason for path, reason in skipped_files}
    assert reasons == {"a.csv": "in_subfolder", "empty note.txt": "not_csv"}


def test_analysis_computes_warehouse_counts_and_price_statistics_once(
    spark, tmp_path, output_dir
):
    header = b"origin,destination,airlines,price\n"
    edge_case_rows = b"BOD,AAA,,10\nBOD,AAA,,10\nBOD,AAA,N/A,\n,AAA,Air One,5\n"
    exports = {
        "a.csv": header + edge_case_rows,
        "bare.csv": header,
        "empty.csv": b"",
        "cut.csv": header + b'"BOD',
    }
    with plans_run() as plans:
        result_df = analyse_exports(
            spark, write_file_tree(tmp_path / "csv", exports), output_dir
        )
    actual = result_df.select(
        "table_name", "airlines", "offers", "mean_price", "exported_rows", "loaded_rows"
    ).collect()
    assert actual == [("a", "N/A", 3, 10.0, 4, 4)]
    # One scan each for load verification, route statistics and features.
    assert (
        count_column_scans(
            "table_name", [plan for plan in plans if f"{output_dir}/warehouse/" in plan]
        )
        == 3
    )
    assert (
        count_column_scans(
            "price", [plan for plan in plans if f"{output_dir}/price_report/" in plan]
        )
        == 5
    )
    assert sum("max(CASE WHEN (below#" in plan for plan in plans) == 1
    assert sum("row_number()" in plan for plan in plans) == 1


def test_report_is_not_written_when_load_drops_rows(
    spark, combined_dir, output_dir, monkeypatch
):
    original_records_of = load.records_of
    monkeypatch.setattr(
        load,
        "records_of",
        lambda *args: original_records_of(*args).where("record_no != 2"),
    )
    with pytest.raises(LoadError):
        analyse_exports(spark, f"{combined_dir}/combined", output_dir)
    assert VersionLog(spark, output_dir, "price_report").current() is None


def test_end_to_end_analysis_matches_pandas_on_exported_files(
    spark, any_dir, output_dir
):
    result_df = analyse_landed_exports(spark, any_dir, output_dir)
    dtypes = {
        "origin": str,
        "destination": str,
        "airlines": str,
        "price": float,
        "duration": float,
    }
    pdf = pd.concat(
        pd.read_csv(path, dtype=dtypes, usecols=list(dtypes)).assign(
            table_name=unquote(path.parent.name.removeprefix("name="))
        )
        for path in Path(VersionLog(spark, output_dir, "combined").location()).glob(
            "name=*/*.csv"
        )
    ).reset_index()
    assert dict(
        VersionedTable(spark, output_dir, "export_row_counts").read().collect()
    )["TOTAL"] == len(pdf)

    pdf["exported_rows"] = pdf["loaded_rows"] = pdf.groupby("table_name")[
        "index"
    ].transform("size")
    pdf = pdf.dropna(subset=["origin", "destination"]).copy()
    routes = pdf.groupby(["table_name", "origin", "destination"])
    route_mean = routes["price"].transform("mean").where(lambda value: value != 0)
    pdf = pdf.assign(
        mean_price=pdf["price"],
        mean_price_vs_route_avg=pdf["price"] / route_mean,
        mean_price_per_minute=pdf["price"]
        / pdf["duration"].where(pdf["duration"] != 0),
        price_volatility=routes["price"].transform("std") / route_mean,
        route_competition=routes["airlines"].transform("nunique"),
        route_frequency=routes["index"].transform("size"),
        airlines=pdf["airlines"].fillna("N/A"),
    )
    aggregations = {
        name: (name, "mean" if name.startswith("mean") else "max")
        for name in result_df.columns[5:]
    }
    expected = (
        pdf.groupby(result_df.columns[:4])
        .agg(offers=("index", "size"), **aggregations)
        .reset_index()
    )
    assert_same_rows(
        result_df,
        expected.astype(object).where(expected.notna(), None).to_dict("records"),
    )
    assert all(
        read_report_table(spark, output_dir, name).columns for name in REPORT_TABLES
    )
