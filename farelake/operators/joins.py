"""Helpers for joining lookup and aggregate tables to large fact tables."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from farelake.scratch import materialize, materialize_with_metric

BROADCAST_SETTING = "spark.farelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Bloom filter sizing, in 64-bit words. Once the size cap is reached, the false positive rate increases.
KEYS_PER_FILTER_WORD = 4
MAX_FILTER_WORDS = 2**21


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    condition = reduce(and_, conditions if also is None else [*conditions, also])
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class Lookup:
    """A materialized lookup table with few rows per key that chooses its join strategy by estimated size.

    Aggregates by route, folder or city grow with the data, so they are not always safe to broadcast. A table within
    `spark.farelake.broadcastBytes` is broadcast to avoid shuffling the fact table. A larger one uses
    a shuffle join with salted hot keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows, size = materialize_with_metric(
            rows, F.sum(reduce(add, map(_estimate_field_bytes, rows.schema)))
        )
        self.is_empty = not size
        broadcast_threshold = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.fits_in_memory = (size or 0) <= broadcast_threshold

    def attach(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup to `facts`. `how` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        if self.fits_in_memory:
            return join_on_keys(facts, broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup` to `facts` using a single-use `Lookup`."""
    return Lookup(lookup, keys).attach(facts, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `facts` in proportion to its row count.

    A key is hot if it has more rows than an average shuffle partition. There are fewer hot keys than
    partitions, which bounds both the size of their broadcast and the number of replicated lookup rows.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = facts.groupBy(*keys).agg(count("*").alias("_rows"))
    key_counts, total_rows = materialize_with_metric(key_counts, F.sum("_rows"))
    partition_rows = (total_rows or 0) // num_partitions + 1
    hot_keys = key_counts.filter(col("_rows") > partition_rows)
    hot_keys = broadcast(
        materialize(
            hot_keys.select(
                *keys, ceil(4 * col("_rows") / partition_rows).alias("_salts")
            )
        )
    )

    num_salts = coalesce("_salts", lit(1))
    # Hashing the row values spreads facts that are already partitioned by key, and hashing the input partition ID
    # spreads exact duplicates. Both are deterministic across task retries.
    scalar_cols = [
        field.name for field in facts.schema if _is_scalar_type(field.dataType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *scalar_cols), num_salts)
    salted_facts = join_on_keys(facts, hot_keys, keys, "left").withColumn("_salt", salt)
    salted_lookup = join_on_keys(lookup, hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    joined = join_on_keys(
        salted_facts.drop("_salts"), salted_lookup.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def with_bloom_filter_flag(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that is true for rows whose keys are in `lookup`. False positives are possible.

    Broadcasts a Bloom filter of bounded size to avoid shuffling `facts`. `lookup` is read twice, and its keys
    must have the same types as those of `facts`.
    """
    num_words = min(lookup.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined = facts.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(
        name, coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    ).drop("_word", "_bits")


def _is_scalar_type(kind: DataType) -> bool:
    return isinstance(kind, AtomicType) and not isinstance(kind, VariantType)


def _estimate_field_bytes(field: StructField) -> Column:
    """Conservatively estimate the bytes that one value occupies in a hash table."""
    slot_bytes = lit(16).cast("bigint")
    if isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return slot_bytes + coalesce(
            octet_length(col(field.name).cast("string")), lit(0)
        )
    return slot_bytes
