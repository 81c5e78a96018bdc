"""Registry of jobs by name. Each takes a SparkSession, a data directory and its own options, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.analysis import (
    associations,
    deals,
    distributions,
    estimates,
    features,
    history,
    levels,
    markets,
    network,
    survival,
)
from farelake.collection import cards, coverage, documents, frontier, pages
from farelake.ingest import (
    csv_exports,
    drift,
    landing,
    metrics,
    offers,
    places,
    terciles,
)
from farelake.models import (
    backtest,
    fare_model,
    forecast,
    price_rise,
    price_structure,
    route_clusters,
)
from farelake.plans import analyse, backfill, collect, combine, refresh, report
from farelake.quality import data_tests, fare_drift, parsing, profiles
from farelake.streaming import alerts, arrivals, monitors, sync
from farelake.warehouse import compaction, coordinates, load, marts, staging, store

_JOB_FUNCTIONS = (
    analyse.analyse_landed_exports,
    backfill.backfill_from_pages,
    collect.collect_snapshots,
    combine.combine_landing_folders,
    refresh.refresh_warehouse,
    report.price_analysis_report,
    cards.extract_flight_cards,
    cards.card_fares_and_baggage,
    cards.card_layovers,
    coverage.collection_gaps,
    coverage.discover_landing_folders,
    documents.drop_empty_offers,
    documents.nest_snapshots,
    frontier.crawl_frontier,
    pages.classify_pages,
    csv_exports.count_export_rows,
    csv_exports.read_csv_exports,
    csv_exports.csv_roundtrip,
    drift.schema_drift_report,
    landing.load_files_strict,
    landing.read_landing_offers,
    landing.quarantine_landing_files,
    metrics.process_metrics,
    offers.flatten_offers,
    offers.parse_offer_prices,
    offers.parse_offer_durations,
    offers.parse_offer_dates,
    offers.parse_offer_times,
    offers.flight_keys,
    places.snapshot_distances,
    terciles.price_terciles,
    compaction.compact_flight_store,
    coordinates.correct_coordinates,
    load.load_warehouse,
    marts.route_summary_mart,
    staging.build_staging_flights,
    store.merge_into_combined,
    store.dedupe_with_backup,
    data_tests.data_test_report,
    data_tests.failing_flight_rows,
    fare_drift.fare_drift_report,
    parsing.unreadable_value_report,
    parsing.unlocated_city_report,
    profiles.null_profile,
    profiles.numeric_profile,
    associations.correlation_matrix,
    associations.price_factor_strength,
    deals.top_deals_per_route,
    deals.cheapest_fare_calendar,
    deals.best_booking_window,
    distributions.price_box_stats,
    distributions.price_density,
    distributions.price_histogram_by_hour,
    distributions.price_duration_bins,
    distributions.layover_price_profile,
    distributions.scatter_sample,
    estimates.approx_route_competition,
    estimates.approx_price_quantiles,
    estimates.approx_price_terciles,
    estimates.rolling_distinct_flights,
    features.build_flight_features,
    history.flight_price_history,
    history.route_price_trend,
    history.fare_price_index,
    history.offers_against_history,
    levels.describe_by_carrier,
    levels.lead_time_curve,
    levels.weekday_mean_price,
    levels.seasonal_price_totals,
    levels.price_per_km_by_country,
    levels.bootstrap_mean_intervals,
    markets.carrier_route_share,
    markets.direct_flight_premium,
    markets.best_tradeoff_offers,
    network.cheapest_connections,
    network.layover_hub_rank,
    network.carrier_partner_groups,
    survival.fare_survival_curve,
    backtest.backtest_price_models,
    fare_model.predict_fare_price,
    fare_model.explain_fare_predictions,
    forecast.forecast_trip_prices,
    price_rise.predict_price_rise,
    price_structure.trimmed_route_prices,
    price_structure.carrier_price_effects,
    price_structure.price_driver_regression,
    route_clusters.cluster_routes,
    alerts.stream_price_drops,
    alerts.stream_relative_prices,
    alerts.stream_score_offers,
    arrivals.stream_ingest_landing,
    arrivals.stream_upsert_flights,
    arrivals.stream_dedup_snapshots,
    monitors.stream_price_trend,
    monitors.stream_route_features,
    monitors.stream_block_rate,
    sync.stream_sync_landing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _JOB_FUNCTIONS
}
