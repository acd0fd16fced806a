"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over UTF-8 bytes.

Byte-level models need no word segmentation and have no out-of-vocabulary tokens. Input rows have non-null
`text`, `lang` and `half` (the fold, 0 or 1). One model is trained per language and fold, so a text can be
scored by a model that was not trained on it. The language '' identifies the pooled model of all languages.

The recursion p(b | context) = share + backoff(context) * p(b | shorter context) is stored unrolled, where
`share` is the n-gram's discounted probability. A context's weight is ln backoff, and an n-gram's weight is
the log of the factor by which its share increases the backed-off probability. The log probability of a byte
is then ln 1/256 plus the weights of its n-grams and contexts of all orders, with unseen ones contributing 0.
Because weights are additive, keys can be looked up independently: frequent keys in a broadcast table, and
the rest through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    forall,
    get,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tablewright.llm.arrays import (
    get_string_buffers,
    factorize,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    xxhash64,
)
from tablewright.llm.batches import (
    MEGABYTE,
    TextMetrics,
    split_batches,
    map_batches,
    compute_text_metrics,
    small_batches,
)
from tablewright.operators.joins import broadcast_if_small
from tablewright.operators.numbering import with_unique_id
from tablewright.runtime import Materializer, stash, union_all, workspace

TextFilter = Callable[[pa.Array], np.ndarray]

MAX_ORDER = 6
MAX_BROADCAST_KEYS = 4_000_000

# These two bytes never occur in UTF-8, so they are safe to use as start and end markers.
_START, _END = 0xFE, 0xFF
_TAG_SHIFT = 8 * MAX_ORDER + 1
_TAG_MASK = -1 << _TAG_SHIFT
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are fixed-point integers so that totals do not depend on summation order.
_UNITS_PER_NAT = 1_000_000
_KEYS_PER_SHARD = 2**16
_BLOCK_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class NgramModel:
    """Trained n-gram models for all languages.

    Attributes:
        shards: Sorted arrays of hashes (`keys`) and their `weights`. Keys in a frequency `tier` occurred about
            2 ** tier times in the corpus. Write this table to save the model.
    """

    order: int
    shards: DataFrame

    def score(
        self,
        df: DataFrame,
        *extra_metrics: TextMetrics,
        max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Replace `text` with its per-byte `perplexity` and any extra metrics.

        Each row is scored by the model for its `lang` and `half`. The end marker counts as one byte.
        Texts in an unknown language have perplexity 256. `max_broadcast_keys` limits the size of the
        broadcast table (12 bytes per key) and does not affect the result.
        """
        order = self.order
        broadcast_weights = df.sparkSession.sparkContext.broadcast(
            self._frequent(max_broadcast_keys)
        )
        score_metrics = TextMetrics(
            "n_bytes bigint, weight bigint, rare_keys array<bigint>",
            lambda batch: _score_block(batch, order, broadcast_weights.value),
        )
        # Use smaller batches than for counting, since these tasks also hold the broadcast table in memory.
        scored = compute_text_metrics(
            _sort_by_language(df),
            "text",
            *extra_metrics,
            score_metrics,
            block_bytes=MEGABYTE,
        )
        with small_batches(df.sparkSession, 4 * MEGABYTE):
            partial_scores = stash(with_unique_id(scored.drop("language"), "row_no"))

        rare_keys = partial_scores.select("row_no", explode("rare_keys").alias("keys"))
        matched_keys = rare_keys.join(
            self.shards.select(inline(arrays_zip("keys", "weights"))), "keys"
        )
        rare_weights = matched_keys.groupBy("row_no").agg(
            F.sum("weights").alias("rare_weight")
        )
        nats = (col("weight") + coalesce("rare_weight", lit(0))) / _UNITS_PER_NAT
        return (
            partial_scores.join(rare_weights, "row_no", "left")
            .withColumn("perplexity", 256 * exp(-nats / (col("n_bytes") + 1)))
            .drop("row_no", "n_bytes", "weight", "rare_keys", "rare_weight")
        )

    def _frequent(self, max_keys: int) -> _SortedWeights:
        """Collect the most frequent tiers that together fit within `max_keys`. There are at most 64 tiers."""
        tier_sizes = sorted(
            self.shards.groupBy("tier").agg(F.sum(size("keys"))).collect(), reverse=True
        )
        top_tiers = [
            tier
            for (tier, _), total in zip(
                tier_sizes, accumulate(n for _, n in tier_sizes)
            )
            if total <= max_keys
        ]
        table = self.shards.where(col("tier").isin(top_tiers)).toArrow()
        keys, weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("keys", "weights")
        )
        sort_order = np.argsort(keys, kind="stable")
        return _SortedWeights(keys[sort_order], weights[sort_order])


def train_ngram_model(
    df: DataFrame,
    order: int = 5,
    learn_from: TextFilter | None = None,
    *,
    pooled: bool = True,
) -> NgramModel:
    """Count the n-grams of all rows and estimate the models, without pruning.

    Args:
        learn_from: Returns a mask of the texts in a batch to train on. Defaults to all texts. N-grams of
            excluded texts are still counted so that the frequent ones are fast to look up.
        pooled: Whether to also train a pooled model of all languages, which doubles the model size.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    with workspace(df.sparkSession) as materialize:
        ngrams = materialize(_count(df, order, learn_from, pooled, materialize))
        entries = materialize(
            _compute_weights(materialize(_apply_discounts(ngrams)), order, materialize)
        )
        shard_id = pmod("key", lit(entries.count() // _KEYS_PER_SHARD + 1))
        sorted_entries = sort_array(collect_list(struct("key", "weight"))).alias(
            "by_key"
        )
        shards = (
            entries.groupBy("tier", shard_id)
            .agg(sorted_entries)
            .select("tier", "by_key.key", "by_key.weight")
        )
        return NgramModel(order, stash(shards.toDF("tier", "keys", "weights")))


@dataclass(frozen=True)
class _SortedWeights:
    keys: np.ndarray
    weights: np.ndarray

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys that were found, and each key's weight (0 if missing)."""
        if not len(self.keys):
            return np.zeros(len(query_keys), bool), np.zeros(len(query_keys), np.int32)
        # Search in ascending order for CPU cache locality.
        sort_order = np.argsort(query_keys)
        positions = np.empty(len(query_keys), np.intp)
        positions[sort_order] = np.minimum(
            np.searchsorted(self.keys, query_keys[sort_order]), len(self.keys) - 1
        )
        is_found = self.keys[positions] == query_keys
        return is_found, self.weights[positions] * is_found


def _sort_by_language(df: DataFrame) -> DataFrame:
    """Add the model key as `language` and sort by it within partitions, without a shuffle.

    A single-language batch has far fewer distinct n-grams than a mixed one.
    """
    return df.withColumn(
        "language", _build_model_key(col("lang"), col("half"))
    ).sortWithinPartitions("language")


def _build_model_key(lang: Column, fold: Column) -> Column:
    """Build a model key from the language hash, with the fold in the lowest bit."""
    return F.xxhash64(lang).bitwiseAND(-2) + fold


def _iter_byte_windows(
    texts: pa.Array, tags: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of `order`-byte sliding windows, along with each text's offset in the chunk.

    Each window carries its text's tag. A window ending in a start marker spans two texts and is not an n-gram.
    """
    padded = pc.binary_join_element_wise(
        bytes([_START] * (order - 1)), texts.cast(pa.binary()), bytes([_END]), b""
    )
    data, offsets = get_string_buffers(padded)
    windows = np.ndarray(
        len(data), ">u8", data.tobytes() + bytes([_START] * 7), strides=(1,)
    )
    for start in range(0, len(data), _BLOCK_BYTES):
        bounds = offsets.clip(start, start + _BLOCK_BYTES) - start
        tagged_windows = (
            windows[start : start + _BLOCK_BYTES] >> (64 - 8 * order)
        ).view(np.int64)
        tagged_windows |= np.repeat(
            tags.astype(np.int64) << _TAG_SHIFT, np.diff(bounds)
        )
        yield tagged_windows, bounds


def _extract_suffix_ngram(tagged_windows: np.ndarray, length: int) -> np.ndarray:
    """Extract the last `length` bytes as an n-gram, keeping the tag. N-grams are encoded with a leading 1 bit."""
    return tagged_windows & (_TAG_MASK | 256**length - 1) | 256**length


def _iter_ngram_keys(
    windows: np.ndarray, model_hashes: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the n-grams and contexts of each order, yield the distinct keys and each window's index into them."""
    ids = np.arange(len(windows))
    for length in range(order, 0, -1):
        suffix_ids, windows = factorize(_extract_suffix_ngram(windows, length))
        ids = suffix_ids[ids]
        ngrams = windows & ~_TAG_MASK
        yield xxhash64(ngrams ^ model_hashes[windows >> _TAG_SHIFT]), ids
        context_ids, contexts = factorize(windows & _TAG_MASK | ngrams >> 8)
        yield xxhash64(
            -(contexts & ~_TAG_MASK) ^ model_hashes[contexts >> _TAG_SHIFT]
        ), context_ids[ids]


def _score_block(
    batch: pa.RecordBatch, order: int, frequent_weights: _SortedWeights
) -> Sequence:
    """Return each text's byte length, the total weight of its frequent keys, and the keys left to look up."""
    tags, model_hashes = factorize(xxhash64(batch["language"].to_numpy()))
    totals = np.zeros(batch.num_rows, np.int64)
    rare_rows = []
    rare_keys = []
    for tagged_windows, bounds in _iter_byte_windows(batch["text"], tags, order):
        ids, windows = factorize(tagged_windows)
        is_ngram, weights, misses = (
            windows.astype(np.uint8) != _START,
            np.zeros(len(windows), np.int64),
            [],
        )
        for keys, key_ids in _iter_ngram_keys(windows, model_hashes, order):
            is_frequent, key_weights = frequent_weights.find(keys)
            weights += key_weights[key_ids]
            misses.append((~is_frequent[key_ids] & is_ngram, keys, key_ids))
        totals += segment_sums((weights * is_ngram)[ids], bounds)

        unresolved = np.flatnonzero(
            np.logical_or.reduce([is_miss for is_miss, _, _ in misses])[ids]
        )
        for is_miss, keys, key_ids in misses:
            positions = unresolved[is_miss[ids[unresolved]]]
            rare_rows.append(np.searchsorted(bounds, positions, "right") - 1)
            rare_keys.append(keys[key_ids[ids[positions]]])
    rows = np.concatenate(rare_rows)
    keys_by_row = np.concatenate(rare_keys)[np.argsort(rows, kind="stable")]
    return (
        pc.binary_length(batch["text"]),
        totals,
        to_list_array(
            keys_by_row, lengths_to_offsets(np.bincount(rows, minlength=len(totals)))
        ),
    )


def _count(
    df: DataFrame,
    order: int,
    learn_from: TextFilter | None,
    pooled: bool,
    materialize: Materializer,
) -> DataFrame:
    """Return every n-gram up to `order`, with its frequency in all texts (`uses`) and its Kneser-Ney `count`."""

    def count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches(batches, "text", _BLOCK_BYTES):
            train_mask = learn_from(batch["text"]) if learn_from else True
            model_ids, model_keys = factorize(batch["language"].to_numpy())
            for tagged_windows, _ in _iter_byte_windows(
                batch["text"], 2 * model_ids + train_mask, order
            ):
                windows, counts = (
                    column.to_numpy()
                    for column in pc.value_counts(pa.array(tagged_windows)).flatten()
                )
                is_ngram = windows.astype(np.uint8) != _START
                windows, counts, tags = (
                    windows[is_ngram],
                    counts[is_ngram],
                    windows[is_ngram] >> _TAG_SHIFT,
                )
                yield model_keys[tags >> 1], _extract_suffix_ngram(
                    windows, order
                ) & ~_TAG_MASK, counts, counts * (tags & 1)

    def aggregate_counts(
        ngrams: DataFrame, ngram: Column, count: Column, length: int
    ) -> DataFrame:
        grouped = ngrams.select(
            "language", ngram.alias("gram"), "uses", count.alias("count")
        ).groupBy("language", "gram")
        return grouped.agg(
            F.sum("uses").alias("uses"),
            F.sum("count").alias("count"),
            lit(length).alias("length"),
        )

    texts = _sort_by_language(df).select("language", "text")
    partial_counts = map_batches(
        texts,
        count_batch_ngrams,
        "language bigint, gram bigint, uses bigint, count bigint",
    )
    max_order_counts = materialize(
        aggregate_counts(partial_counts, col("gram"), col("count"), order)
    )
    if pooled:
        pooled_key = _build_model_key(lit(""), col("language").bitwiseAND(1))
        with_pooled = max_order_counts.withColumn(
            "language", explode(array_distinct(array("language", pooled_key)))
        )
        max_order_counts = materialize(
            aggregate_counts(with_pooled, col("gram"), col("count"), order)
        )
    levels = [max_order_counts]
    for length in range(order - 1, 0, -1):
        # Lower orders use continuation counts (distinct preceding bytes), except at the start of a text,
        # where there is no preceding byte.
        is_text_start = shiftright("gram", 8 * (length - 1)) % 256 == _START
        count = when(is_text_start, col("count")).otherwise(least("count", lit(1)))
        levels.append(
            aggregate_counts(levels[-1], _ngram_suffix_expr(length), count, length)
        )
    return union_all(levels)


def _ngram_suffix_expr(length: int) -> Column:
    return col("gram") % 256**length + 256**length


def _apply_discounts(ngrams: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` weight."""
    count_of_counts = [count_if(col("count") == k) for k in (1, 2, 3, 4)]
    scale = try_divide(count_of_counts[0], count_of_counts[0] + 2 * count_of_counts[1])
    estimates = [
        k - (k + 1) * scale * try_divide(count_of_counts[k], count_of_counts[k - 1])
        for k in (1, 2, 3)
    ]
    is_valid = forall(array(*estimates), lambda estimate: estimate > 0)
    discount_values = when(is_valid, array(*estimates)).otherwise(
        lit(list(_FALLBACK_DISCOUNTS))
    )
    discounts = ngrams.groupBy("language", "length").agg(
        array_prepend(discount_values, 0.0).alias("discounts")
    )

    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy("language", shiftright("gram", 8))
    discount = get("discounts", least("count", lit(3)).cast("int"))
    total = F.sum("count").over(context_window)
    return ngrams.join(broadcast_if_small(discounts), ["language", "length"]).select(
        "language",
        "length",
        "gram",
        "uses",
        coalesce(try_divide(col("count") - discount, total), lit(0.0)).alias("share"),
        coalesce(
            try_divide(F.sum(discount).over(context_window), total), lit(1.0)
        ).alias("backoff"),
    )


def _compute_weights(
    ngrams: DataFrame, order: int, materialize: Materializer
) -> DataFrame:
    """Compute the `key`, `weight` and `tier` of every n-gram and context. Contexts use negated n-gram codes."""
    contexts = ngrams.groupBy("language", (-shiftright("gram", 8)).alias("code"))
    weight_dfs = [
        contexts.agg(F.sum("uses").alias("uses"), log(F.max("backoff")).alias("nats"))
    ]
    backoff_probability = col("backoff") * col("shorter")
    log_gain = log1p(col("share") / backoff_probability)
    probability = col("share") + backoff_probability
    level = ngrams.where(col("length") == 1).withColumn("shorter", lit(1 / 256))
    for length in range(1, order + 1):
        entries = level.select("language", "gram", "uses", log_gain, probability).toDF(
            *weight_dfs[0].columns, "shorter"
        )
        if length < order:
            entries = materialize(entries)
            higher_order = ngrams.where(col("length") == length + 1).withColumn(
                "code", _ngram_suffix_expr(length)
            )
            level = higher_order.join(
                entries.drop("uses", "nats"), ["language", "code"]
            )
        weight_dfs.append(entries.drop("shorter"))
    return union_all(weight_dfs).select(
        F.xxhash64(col("code").bitwiseXOR(F.xxhash64("language"))).alias("key"),
        F.round(col("nats") * _UNITS_PER_NAT).cast("int").alias("weight"),
        floor(log2("uses")).cast("int").alias("tier"),
    )
