"""Read JSON files from the landing zone, handling schema drift and malformed files.

An invalid file or offer is rejected without affecting the others, and is recorded with a reason.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from farelake.functions.binding import with_column_once
from farelake.functions.json_text import parse_strict_json, quote_numbers
from farelake.functions.text import is_blank
from farelake.ingest.offers import explode_offers
from farelake.operators.frames import ensure_parallelism
from farelake.schemas import LANDING_DOCUMENT
from farelake.scratch import materialize, output_folder
from farelake.sources.tables import read_landing
from farelake.sources.versioned import save_table

FILE_COLUMNS = ("file_id", "folder", "file_name", "landed_at")
REQUIRED_METADATA = ("search_date", "flight_date", "origin", "destination")


class RejectedFilesError(ValueError):
    """Raised when files fail validation during a strict load."""


def is_destination_folder() -> Column:
    """Check whether `folder` starts with three letters, the format of a destination code."""
    return col("folder").rlike(r"^\p{L}{3}")


def is_json_file() -> Column:
    """Check whether `file_name` ends in '.json'."""
    return col("file_name").endswith(".json")


def filter_snapshot_files(landing: DataFrame) -> DataFrame:
    """Keep only JSON files in destination folders, excluding logs, drafts and unrelated folders."""
    return ensure_parallelism(landing.filter(is_destination_folder() & is_json_file()))


def parse_files(landing: DataFrame) -> DataFrame:
    """Parse each snapshot file once, using a single schema that covers all versions.

    `problem` holds the rejection reason and is null for valid files. Non-object elements of
    `document.flights` become null. `body` is retained only for rejected files and files with invalid offers.
    """
    json = parse_strict_json(quote_numbers("body", "price"))
    parsed = with_column_once(filter_snapshot_files(landing), "json", json)
    typed = with_column_once(parsed, "document", col("json").try_cast(LANDING_DOCUMENT))
    reject_reason = (
        when(
            col("json").isNull(),
            when(is_blank("body"), "empty").otherwise("invalid_json"),
        )
        .when(col("document").isNull(), "not_an_object")
        .when(col("document.flights").isNull(), "no_flights")
    )
    body_if_invalid = when(
        reject_reason.isNotNull() | (bad_offer_count() > 0), col("body")
    )
    return typed.select(
        *FILE_COLUMNS,
        "document",
        reject_reason.alias("problem"),
        body_if_invalid.alias("body"),
    )


def offer_count() -> Column:
    """Count the valid offers in a parsed file's `flights` array."""
    return coalesce(array_size(array_compact("document.flights")), lit(0))


def bad_offer_count() -> Column:
    """Count the non-object elements in a parsed file's `flights` array."""
    return coalesce(array_size("document.flights"), lit(0)) - offer_count()


def get_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the files that passed validation, with the document's fields flattened into columns."""
    return parsed.filter(col("problem").isNull()).select(*FILE_COLUMNS, "document.*")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected file (`offer_no` 0) and per invalid offer, with the reason and raw text."""
    file_entry = array(struct(lit(0).alias("offer_no"), col("body").alias("raw_text")))
    raw_offers = from_json("body", "flights array<string>")["flights"]
    numbered_offers = transform(
        raw_offers,
        lambda raw, i: struct((i + 1).alias("offer_no"), raw.alias("raw_text")),
    )
    bad_offers = F.filter(
        numbered_offers, lambda _, i: col("document.flights")[i].isNull()
    )
    return (
        parsed.filter(col("problem").isNotNull() | col("body").isNotNull())
        .select(
            *FILE_COLUMNS,
            "problem",
            inline(when(isnull("problem"), bad_offers).otherwise(file_entry)),
        )
        .select(
            *FILE_COLUMNS,
            "offer_no",
            coalesce("problem", lit("bad_offer")).alias("reason"),
            "raw_text",
        )
    )


def apply_strict_validation(parsed: DataFrame) -> DataFrame:
    """Set `problem` on otherwise valid files that lack required metadata or contain any invalid offer."""
    missing_metadata = reduce(
        or_, (col("document")[name].isNull() for name in REQUIRED_METADATA)
    )
    reject_reason = when(missing_metadata, "missing_metadata").when(
        bad_offer_count() > 0, "bad_offer"
    )
    return parsed.withColumn("problem", coalesce("problem", reject_reason))


def read_landing_offers(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read raw offers from all landing files, skipping malformed files and invalid offers."""
    offers = explode_offers(
        get_valid_documents(parse_files(read_landing(spark, data_dir, landing_dir)))
    )
    search_cols = ("search_date", "flight_date", "destination")
    offer_cols = ("departure_time", "price", "is_direct", "airlines")
    return offers.select("file_id", "offer_no", "folder", *search_cols, *offer_cols)


def quarantine_landing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Quarantine malformed landing files and invalid offers so that the rest can be loaded.

    Writes the `accepted_offers` and `quarantine` tables and returns the quarantined records. Reruns
    overwrite both tables, so they create no duplicates.
    """
    output_dir = output_folder(spark, output_dir)
    parsed = materialize(parse_files(read_landing(spark, data_dir, landing_dir)))
    save_table(
        explode_offers(get_valid_documents(parsed)), output_dir, "accepted_offers"
    )
    quarantine = save_table(get_rejected_records(parsed), output_dir, "quarantine")
    return quarantine.select("file_id", "offer_no", "folder", "file_name", "reason")


def load_files_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    folder: str | None = None,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Load raw offers, accepting only files with all required metadata and no invalid offers.

    Rejected files are listed with a reason in the `rejected_files` table. With `fail_on_reject`,
    any rejection raises `RejectedFilesError`. Missing offer fields are null.
    """
    landing = read_landing(spark, data_dir, landing_dir)
    if folder is not None:
        landing = landing.filter(col("folder") == folder)
    validated = materialize(apply_strict_validation(parse_files(landing)).drop("body"))

    rejected = validated.filter(col("problem").isNotNull()).select(
        *FILE_COLUMNS, col("problem").alias("reason")
    )
    rejected = save_table(rejected, output_folder(spark, output_dir), "rejected_files")
    if fail_on_reject and (example := rejected.first()):
        raise RejectedFilesError(
            f"{rejected.count()} files were rejected, such as {example.folder}/{example.file_name}: {example.reason}"
        )
    offer_cols = ("departure_time", "arrival_time", "duration", "fare_class")
    offers = explode_offers(get_valid_documents(validated))
    return offers.select(
        "file_id", "offer_no", "folder", *REQUIRED_METADATA, *offer_cols
    )
