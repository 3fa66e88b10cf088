"""A many-to-one lookup join that handles skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from loadlens.operators.tasks import coalesce_partitions
from loadlens.session import size_setting

# A key with at least this fraction of the rows is hot, and is salted into this many buckets.
HOT_KEY_FRACTION = 0.001
SALT_BUCKETS = 512

# The filter in `with_bloom_filter_flag` uses one 64-bit word for every few keys, up to this many words.
MOST_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4

_SAMPLE_FRACTION = 0.02
_BYTES_PER_FIELD = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame | None = None,
    salt_by: Column | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table that has one row per key.

    The lookup is broadcast if its measured size fits the session's broadcast threshold. Otherwise
    a salted shuffle join is used: the rows of each hot key are spread over `SALT_BUCKETS` buckets,
    and only the lookup rows for those keys are replicated.

    Args:
        hot_keys: Keys with their row count in ``df`` as ``copies``. If omitted, hot keys are
            detected from a sample of ``df``.
        salt_by: The expression hashed to salt a hot key's rows. Defaults to the whole row, which
            is slow for wide rows and unsupported for map columns.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    if hot_keys is None:
        hot_key_hashes = _find_hot_key_hashes(df, key)
    else:
        ranked_hashes = (
            hot_keys.filter(col("copies") > SALT_BUCKETS)
            .orderBy(desc("copies"))
            .select(xxhash64(key))
        )
        hot_key_hashes = [
            key_hash for (key_hash,) in ranked_hashes.take(round(1 / HOT_KEY_FRACTION))
        ]
    is_hot = xxhash64(key).isin(hot_key_hashes)
    salt_input = struct("*") if salt_by is None else salt_by
    # The partition id spreads identical rows too. Both hash inputs are stable across task retries.
    salt = pmod(xxhash64(salt_input, spark_partition_id()), SALT_BUCKETS).cast("int")
    salted = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, SALT_BUCKETS - 1).otherwise(0)
    replicated_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def with_bloom_filter_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for rows whose key may be in ``lookup``, without shuffling ``df``.

    The lookup keys are broadcast as a Bloom filter, in which each sets three bits of one word. There are
    no false negatives. The false positive rate is under 1% until the filter reaches `MOST_FILTER_WORDS`,
    then rises slowly. The lookup is scanned twice, and the key must have the same type on both sides.
    """
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, MOST_FILTER_WORDS)
    key_hash = xxhash64(key)
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bloom_cols = {
        "_word": shiftrightunsigned(key_hash, 18) % num_words,
        "_bits": bit1.bitwiseOR(bit2).bitwiseOR(bit3),
    }
    bloom_filter = (
        lookup.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    return (
        df.withColumns(bloom_cols)
        .join(broadcast(bloom_filter), "_word", "left")
        .withColumn(
            flag_col, col("_set").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
        )
        .drop(*bloom_cols, "_set")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table, uncompressed, against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = size_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    if threshold < 0:
        return False
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def _find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    """Return up to ``1 / HOT_KEY_FRACTION`` hot key hashes. Estimation errors affect only performance."""
    hashes = df.select(xxhash64(key).alias("key_hash")).sample(_SAMPLE_FRACTION, seed=0)
    return (
        coalesce_partitions(hashes).freqItems(["key_hash"], HOT_KEY_FRACTION).first()[0]
    )
