"""Value overlap between keys, used to find candidates for renamed fields and entity relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tablewright.functions import tokens
from tablewright.operators.joins import join_lookup
from tablewright.runtime import materialize, on_all_cores

_SKETCH_SIZE = 1_000
_CANDIDATE_HASHES = 256
_KEYS_PER_TILE = 100


def find_value_overlaps(
    fields: DataFrame, min_similarity: float = 0.3, min_values: int = 20
) -> DataFrame:
    """Find key pairs whose sets of non-empty strings have a Jaccard similarity of about `min_similarity` or more.

    Each set is reduced to its lowest hashes (a bottom-k sketch), which is exact for small sets and
    has a standard error below 0.016 otherwise. The reporting threshold is two thirds of
    `min_similarity`, so that estimation error does not cause false negatives.

    Args:
        fields: (`field_key`, `token`) rows.
        min_values: Keys with fewer distinct values are excluded.
    """
    sketches = materialize(_build_sketches(fields).where(size("sketch") >= min_values))
    min_overlap = int(2 * min_values * min_similarity / (1 + min_similarity))
    pairs = _find_candidate_pairs(
        sketches, min_similarity, skip=min(min_overlap - 1, _CANDIDATE_HASHES // 16)
    )
    pairs = on_all_cores(pairs, "key_a", "key_b")
    for side in "ab":
        pairs = pairs.join(sketches.toDF(f"key_{side}", side), f"key_{side}")

    sample = F.slice(sort_array(array_union("a", "b")), 1, _SKETCH_SIZE)
    estimate = size(array_intersect(sample, array_intersect("a", "b"))) / size(sample)
    return pairs.where(estimate >= min_similarity * 2 / 3).select(
        "key_a", "key_b", estimate.alias("similarity_estimate")
    )


def _build_sketches(fields: DataFrame) -> DataFrame:
    token = col("token")
    strings = fields.where(tokens.is_string(token) & tokens.is_populated(token))
    # Spark applies the rank limit map-side before the shuffle, so no single task receives all of a key's values.
    rank = row_number().over(Window.partitionBy("field_key").orderBy("hash"))
    return (
        strings.select("field_key", xxhash64(token).alias("hash"))
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= _SKETCH_SIZE)
        .groupBy("field_key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
    )


def _find_candidate_pairs(
    sketches: DataFrame, min_similarity: float, skip: int
) -> DataFrame:
    """Find key pairs whose lowest hashes have at least half the overlap expected of similar keys.

    Similar keys share more than `skip` of those hashes, so each key can drop its `skip` most
    common ones. This prevents placeholders like 'n/a' from pairing every key with every other.
    Hashes still shared by many keys are salted with a `tile` number to avoid join skew.
    """
    lowest_hashes = F.slice("sketch", 1, _CANDIDATE_HASHES)
    min_overlap = size(lowest_hashes) * (min_similarity / 2) - skip
    key_hashes = sketches.select(
        "field_key", min_overlap.alias("needed"), lowest_hashes.alias("hashes")
    ).select("field_key", "needed", explode("hashes").alias("hash"))
    shared_hashes = (
        key_hashes.groupBy("hash")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("field_key").orderBy(desc("holders"), "hash")
    selective_hashes = (
        join_lookup(key_hashes, shared_hashes, ["hash"], weight="holders")
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") > skip)
    )
    key = col("field_key")
    n_tiles = ceil(col("holders") / _KEYS_PER_TILE)
    left = selective_hashes.select(
        "hash", pmod(xxhash64(key), n_tiles).alias("tile"), key.alias("key_a"), "needed"
    )
    right = selective_hashes.select(
        "hash", explode(sequence(lit(0), n_tiles - 1)).alias("tile"), key.alias("key_b")
    )
    return (
        on_all_cores(left, "hash", "tile")
        .join(on_all_cores(right, "hash", "tile"), ["hash", "tile"])
        .where(col("key_a") < col("key_b"))
        .groupBy("key_a", "key_b", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select("key_a", "key_b")
    )
