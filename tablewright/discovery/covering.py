"""Select a small sample for manual review that maximises coverage of the incoming fields."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    lit,
    map_from_entries,
    struct,
)

from tablewright.discovery.shapes import count_keys
from tablewright.operators.fields import with_keys
from tablewright.operators.joins import join_lookup
from tablewright.runtime import materialize, create_local_df

_SAMPLE_SCHEMA = "pick_no int, id bigint, object_name string, new_keys int, gain bigint, covered_share double"


def select_covering_rows(
    df: DataFrame, size: int = 50, shortlist: int = 500
) -> DataFrame:
    """Select up to `size` rows that cover the most frequent keys, using greedy weighted maximum coverage.

    A key's weight is the number of rows that contain it. Each step selects the row with the highest
    marginal gain (total weight of its uncovered keys), breaking ties by lowest id. Gains never increase,
    so Spark ranks all shapes once and rows are selected from the top `shortlist` candidates. Shapes are
    re-ranked only when one outside the shortlist could score higher. The result matches the standard
    greedy algorithm, with far fewer passes.
    """
    spark = df.sparkSession
    first_row = F.min(struct("id", "object_name")).alias("first")
    shapes = materialize(
        with_keys(df).groupBy("keys").agg(first_row, count("*").alias("n"))
    )
    weights = materialize(count_keys(shapes))
    (total_weight,) = weights.select(coalesce(F.sum("key_rows"), lit(0))).first()
    exploded_keys = shapes.select("first.*", explode("keys").alias("key"))
    weighted_keys = join_lookup(exploded_keys, weights, ["key"], weight="key_rows")

    sample: list[tuple] = []
    covered_keys: dict[str, int] = {}
    while len(sample) < size and sum(covered_keys.values()) < total_weight:
        uncovered_keys = weighted_keys.join(
            create_local_df(spark, zip(covered_keys), "key string"), "key", "left_anti"
        )
        top_shapes = _rank_shapes(uncovered_keys).take(shortlist)
        for shape, new_keys in islice(
            _select_greedy_batch(top_shapes, has_rivals=len(top_shapes) == shortlist),
            size - len(sample),
        ):
            covered_keys |= new_keys
            coverage = sum(covered_keys.values()) / total_weight
            sample.append(
                (
                    len(sample) + 1,
                    shape.id,
                    shape.object_name,
                    len(new_keys),
                    sum(new_keys.values()),
                    coverage,
                )
            )
    return create_local_df(spark, sample, _SAMPLE_SCHEMA)


def _rank_shapes(uncovered_keys: DataFrame) -> DataFrame:
    weights = map_from_entries(collect_list(struct("key", "key_rows")))
    return (
        uncovered_keys.groupBy("id", "object_name")
        .agg(F.sum("key_rows").alias("gain"), weights.alias("weights"))
        .orderBy(desc("gain"), "id")
    )


def _select_greedy_batch(
    top_shapes: Sequence[Row], has_rivals: bool
) -> Iterator[tuple[Row, dict[str, int]]]:
    """Greedily yield shapes with their newly covered keys, until a shape outside the shortlist could score higher."""
    cutoff_score = (top_shapes[-1].gain, -top_shapes[-1].id) if has_rivals else (0, 0)
    candidates = [(shape, shape.weights) for shape in top_shapes]
    while True:
        shape, new_keys = max(
            candidates,
            key=lambda candidate: (sum(candidate[1].values()), -candidate[0].id),
        )
        if not new_keys or (sum(new_keys.values()), -shape.id) < cutoff_score:
            return
        yield shape, new_keys
        candidates = [
            (row, {key: weights[key] for key in weights.keys() - new_keys.keys()})
            for row, weights in candidates
        ]
