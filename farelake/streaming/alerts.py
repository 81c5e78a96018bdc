"""Streaming jobs that compare incoming fares with the previous search, the route mean or the predicted price."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, struct, try_divide

from farelake.analysis.selection import filter_bookable, filter_priced
from farelake.ingest.offers import OFFER_KEYS, clean_offers, explode_offers, with_price
from farelake.ingest.searches import get_min_price_per_search
from farelake.models.fare_model import INPUT_COLUMNS, FareModel, publish_model
from farelake.operators.frames import ensure_parallelism
from farelake.operators.joins import Lookup
from farelake.operators.ordering import with_previous
from farelake.schemas import ROUTE, TRIP
from farelake.scratch import materialize, output_folder
from farelake.sources.tables import read_flights
from farelake.sources.versioned import Layout, VersionedTable, VersionLog
from farelake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)

# An offer is a bargain at or below this fraction of its predicted price.
BARGAIN_PRICE_RATIO = 0.7
# Retrain the fare model once its training data has grown by this fraction.
RETRAIN_GROWTH = 0.1
FLIGHT_WEEK_LAYOUT = Layout("floor(unix_date(flight_date) / 7)", TRIP)


def price_drops(searches: DataFrame) -> DataFrame:
    """Return the searches whose minimum price is at least 10% below that of the trip's previous search."""
    searches = searches.withColumn("search", struct("snapshot_id", "price"))
    lagged_df = with_previous(
        searches, TRIP, ["searched_at", "snapshot_id"], "search", "previous"
    )
    return lagged_df.filter(10 * col("price") <= 9 * col("previous.price")).select(
        "snapshot_id",
        *TRIP,
        "price",
        col("previous.snapshot_id").alias("previous_snapshot_id"),
        col("previous.price").alias("previous_price"),
    )


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `price_drops` table of trips whose lowest fare fell by at least 10% between consecutive searches.

    Late snapshots are ordered by event time within their trip and may add, update or retract alerts. Search
    history is therefore stored in the `trip_searches` table rather than in per-trip streaming state, which
    would grow without bound. Both tables are partitioned by flight week; each micro-batch reads only the
    affected partitions and recomputes alerts for the affected trips.
    """
    output_dir = output_folder(spark, output_dir)
    searches = VersionedTable(spark, output_dir, "trip_searches")
    alerts = VersionedTable(spark, output_dir, "price_drops")

    def process_batch(snapshots: DataFrame, label: str) -> None:
        new_searches = materialize(get_min_price_per_search(snapshots))
        trips = Lookup(new_searches.select(*TRIP).distinct(), TRIP)
        weeks = FLIGHT_WEEK_LAYOUT.partitions_of(trips.rows)
        history = (
            new_searches.unionByName(searches.read(partitions=weeks))
            if searches.current()
            else new_searches
        )
        history = searches.read(
            searches.replace_partitions(history, FLIGHT_WEEK_LAYOUT, weeks, label),
            partitions=weeks,
        )
        alerts_df = price_drops(trips.attach(history, "left_semi").distinct())
        if alerts.current():
            alerts_df = alerts_df.unionByName(
                trips.attach(alerts.read(partitions=weeks), "left_anti")
            )
        alerts.replace_partitions(alerts_df, FLIGHT_WEEK_LAYOUT, weeks, label)

    run_batches(
        read_stream(spark, data_dir, "fare_snapshots", pace),
        process_batch,
        output_dir,
        "price_drops",
        pace,
    )
    return alerts.read()


def stream_relative_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming offer to `rated_offers`, with the ratio of its price to the route's historical mean."""
    output_dir = output_folder(spark, output_dir)
    table = VersionedTable(spark, output_dir, "rated_offers")
    priced_flights = filter_priced(read_flights(spark, data_dir))
    route_means = Lookup(
        priced_flights.groupBy(*ROUTE).agg(avg("price").alias("route_mean")), ROUTE
    )

    def process_batch(snapshots: DataFrame, label: str) -> None:
        new_offers = with_price(
            explode_offers(route_means.attach(ensure_parallelism(snapshots)))
        )
        price_ratio = try_divide("price", "route_mean").alias("price_vs_route_avg")
        table.append(
            new_offers.select(*OFFER_KEYS, "price", "route_mean", price_ratio), label
        )

    run_batches(
        read_stream(spark, data_dir, "fare_snapshots", pace),
        process_batch,
        output_dir,
        "rated_offers",
        pace,
    )
    return table.read()


class OfferScorer:
    """Scores micro-batches of snapshots with the latest fare model, retraining it as the training data grows.

    The training data consists of the stored flights and all previously scored offers. A batch is never
    included in the training data of the model that scores it.
    """

    def __init__(
        self,
        flights: DataFrame,
        output_dir: str,
        retrain_growth: float = RETRAIN_GROWTH,
    ):
        spark = flights.sparkSession
        self.scored = VersionedTable(spark, output_dir, "scored_offers")
        self._models = VersionLog(spark, output_dir, "fare_model")
        self._model = (
            FareModel.load(spark, self._models.location())
            if self._models.current()
            else None
        )
        self._stored = filter_bookable(flights).select(*INPUT_COLUMNS, "price")
        self._retrain_growth = retrain_growth

    def __call__(self, snapshots: DataFrame, label: str) -> None:
        if self.scored.labelled(label):
            return
        self._retrain_if_due()
        new_offers = filter_bookable(
            clean_offers(ensure_parallelism(snapshots))
        ).select(*OFFER_KEYS, *INPUT_COLUMNS, "price")
        if self._model is None:
            predictions = new_offers.withColumn(
                "predicted_price", lit(None).cast("double")
            )
        else:
            predictions = self._model.predict(new_offers)
        price_ratio = col("price") / col("predicted_price")
        version = self._models.current()
        score_columns = {
            "price_vs_predicted": price_ratio,
            "is_bargain": coalesce(price_ratio <= BARGAIN_PRICE_RATIO, lit(False)),
            "model_version": lit(version.number if version else None).cast("int"),
        }
        self.scored.append(predictions.withColumns(score_columns), label)

    @cached_property
    def _stored_count(self) -> int:
        return self._stored.count()

    def _retrain_if_due(self) -> None:
        scored_offers = (
            self.scored.read().select(*INPUT_COLUMNS, "price")
            if self.scored.current()
            else self._stored.limit(0)
        )
        if (
            self._model
            and self._stored_count + scored_offers.count()
            < self._model.offers * (1 + self._retrain_growth)
        ):
            return
        self._model = publish_model(
            self._models, self._stored.unionByName(scored_offers)
        )


def stream_score_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    retrain_growth: float = RETRAIN_GROWTH,
) -> DataFrame:
    """Score each incoming bookable offer once with the latest fare model and flag bargains.

    Appends to `scored_offers`; `model_version` records which version of `fare_model` was used.
    """
    output_dir = output_folder(spark, output_dir)
    scorer = OfferScorer(read_flights(spark, data_dir), output_dir, retrain_growth)
    snapshots = read_stream(spark, data_dir, "fare_snapshots", pace).dropDuplicates(
        ["snapshot_id"]
    )
    run_batches(
        snapshots,
        lambda df, label: scorer(materialize(df), label),
        output_dir,
        "scored_offers",
        pace,
    )
    return scorer.scored.read()
