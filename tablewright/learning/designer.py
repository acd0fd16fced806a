"""Draft normalised table schemas for incoming records using the learned models.

Clusters of key sets become tables. Keys that represent the same field are merged into one column:
spelling variants, aliases, and renamed keys whose values match a live column. Arrays become child
tables, as do large families of sparse keys, such as one key per sensor channel. All remaining values
go to the table's overflow column. Names come from live tables or file names, and descriptions from
profiling statistics. `loader` saves a draft and loads records into its tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    inline,
    lit,
    map_keys,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from tablewright.discovery.aliases import alias_pairs
from tablewright.discovery.proposal import NEW_COLUMN_PERCENT
from tablewright.discovery.stems import count_typed_shapes, with_stem
from tablewright.discovery.types import inferred_type, type_evidence
from tablewright.discovery.values import select_scalar_values, value_class
from tablewright.functions import documents, tokens
from tablewright.functions.columns import any_of, evaluate_once
from tablewright.functions.names import column_base, name_words
from tablewright.learning import drafts
from tablewright.learning.clustering import Centroid, fit_clusters
from tablewright.learning.matcher import fit_column_matcher
from tablewright.learning.wording import format_example, build_profile_aggregates
from tablewright.operators.fields import is_record, with_members
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.plans.design import INTEGER, MAX_DESIGN_COLUMNS, get_column_types
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    create_local_df,
    stashed,
    union_all,
)

_MIN_CONFIDENCE = 0.7
_MAX_COOCCURRENCE_PERCENT = 5
_MIN_FAMILY_KEYS = 12
_SPARSE_PERCENT = 50
_PARSED_COLUMNS = ["id", "object_name", "members"]
_TRAITS = {
    "value_class": value_class,
    "evidence": type_evidence,
    "is_array": tokens.is_array,
}


@dataclass(frozen=True)
class Draft:
    """A draft schema design learned from the data.

    Attributes:
        columns: One row per column, with the schema `drafts.DRAFT_SCHEMA`.
        routes: The centroid and target table of each cluster.
        rare_keys: The `table_name`, `overflow_key` and `fill_rate` of each key stored in an overflow column.
    """

    columns: DataFrame
    routes: list[tuple[Centroid, str]]
    rare_keys: DataFrame

    def describe(self) -> DataFrame:
        """Return one row per column, plus one row for each `overflow_key` stored in an overflow column."""
        overflow_columns_df = self.columns.where(col("role") == drafts.OVERFLOW).drop(
            "fill_rate"
        )
        overflow_keys_df = self.rare_keys.join(
            broadcast(overflow_columns_df), "table_name"
        )
        return self.columns.unionByName(
            overflow_keys_df.withColumn("source_keys", array("overflow_key")), True
        )


def parsed_records(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Parse buffer rows into (`id`, `object_name`, `members`) records, materialized until the context exits.

    Non-records are dropped. Already parsed input is passed through, so several steps can share one parse.
    """
    if df.columns == _PARSED_COLUMNS:
        return nullcontext(df)
    return stashed(
        with_members(df).where(is_record(map_keys("members"))).select(_PARSED_COLUMNS)
    )


def learn_design(df: DataFrame, live: Mapping[str, DataFrame]) -> Draft:
    """Draft table schemas from the records in raw buffer rows or the output of `parsed_records`."""
    spark = df.sparkSession
    with parsed_records(df) as parsed:
        fields = parsed.select("id", explode("members").alias("field_key", "token"))
        (shapes_df, routes), similar_columns_df, list_members, value_stats_df = (
            run_in_parallel(
                spark,
                [
                    partial(_route_shapes_to_tables, with_stem(parsed), live),
                    partial(_find_similar_columns, fields, live),
                    partial(_profile_list_members, fields),
                    partial(_measure_values, fields, "field_key"),
                ],
            )
        )
    totals_df = shapes_df.groupBy("entity").agg(F.sum("n").alias("total"))
    key_families, keys = _split_key_families(
        _aggregate_key_profiles(
            shapes_df.select("entity", "n", inline("fields")), "entity", totals_df
        )
    )
    aliases_df = _find_alias_keys(shapes_df, keys, similar_columns_df, live).join(
        keys, ["entity", "field_key"]
    )
    join_keys = ["field_key", "value_class"]
    key_profiles = (
        _collect_columns(profile_df.join(value_stats_df, join_keys, "left"))
        for profile_df in (keys.where("is_frequent"), aliases_df)
    )
    draft_profiles = drafts.DraftProfiles(
        [table for _, table in routes], *key_profiles, list_members, key_families
    )

    columns_df = create_local_df(
        spark, drafts.draft_columns(draft_profiles), drafts.DRAFT_SCHEMA
    )
    maps_top_level_key = (col("role") == drafts.ELEMENT) | col("parent_table").isNull()
    mapped_keys_df = columns_df.where(maps_top_level_key).select(
        coalesce("parent_table", "table_name"), explode("source_keys")
    )
    rare_keys_df = keys.join(
        broadcast(mapped_keys_df.toDF("entity", "field_key")),
        ["entity", "field_key"],
        "left_anti",
    )
    rare_keys_df = rare_keys_df.select(
        "entity", "field_key", col("filled") / col("total")
    )
    return Draft(
        columns_df, routes, rare_keys_df.toDF("table_name", "overflow_key", "fill_rate")
    )


def element_members(element: Column) -> Column:
    """Parse a list element's token into a map of its members. Non-object elements are wrapped under the key 'value'."""
    return coalesce(
        documents.nested_members(element), create_map(lit("value"), element)
    )


def _route_shapes_to_tables(
    parsed: DataFrame, live: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[tuple[Centroid, str]]]:
    """Return the typed shapes with their cluster's target table as `entity`, and the centroid-to-table routes."""
    shapes_df = count_typed_shapes(parsed, **_TRAITS)
    clustering = fit_clusters(
        materialize(shapes_df.groupBy("keys").agg(F.sum("n").alias("n")))
    )
    clustered_df = materialize(clustering.assign(shapes_df))
    top_stems_df = (
        clustered_df.groupBy("cluster_no", column_base(col("stem")).alias("name"))
        .agg(F.sum("n").alias("n"))
        .groupBy("cluster_no")
        .agg(min_by("name", struct(-col("n"), "name")))
    )
    live_columns = {
        entity: set(get_column_types(df.schema)) for entity, df in live.items()
    }
    table_names = drafts.assign_table_names(
        clustering, dict(top_stems_df.collect()), live_columns
    )
    return clustered_df.withColumn("entity", get(lit(table_names), "cluster_no")), list(
        zip(clustering.centres, table_names)
    )


def _split_key_families(keys: DataFrame) -> tuple[list[Row], DataFrame]:
    """Return the profiles of key families and of the remaining keys.

    A family is a group of sparse keys that share a prefix and are collectively frequent in a table.
    """
    is_sparse = col("present") * 100 < col("total") * _SPARSE_PERCENT
    prefix = when(is_sparse, regexp_substr("field_key", lit("^[A-Za-z]+[_.-]")))
    keys = materialize(keys.withColumn("prefix", prefix))
    sum_exprs = [F.sum(name).alias(name) for name in ("filled", "integers")]
    families_df = materialize(
        keys.dropna(subset="prefix")
        .groupBy("entity", "prefix", "total")
        .agg(count("*").alias("key_count"), *sum_exprs)
        .where((col("key_count") >= _MIN_FAMILY_KEYS) & (col("filled") >= col("total")))
    )
    return _collect_columns(families_df), keys.join(
        broadcast(families_df), ["entity", "prefix"], "left_anti"
    )


def _measure_values(fields: DataFrame, *key: str) -> DataFrame:
    """Profile scalar values per key and value class using `build_profile_aggregates`.

    The value with the lowest hash becomes the `example`. It is joined in afterwards because
    keeping a string in the aggregation buffer would force Spark to sort all values.
    """
    token = col("token")
    scalars_df = fields.where(tokens.is_populated(token) & ~tokens.is_container(token))
    hashed_df = scalars_df.select(*key, token, xxhash64("id", token).alias("draw"))
    grouped = hashed_df.withColumn(
        "value_class", evaluate_once(value_class(token))
    ).groupBy(*key, "value_class")
    stats_df = grouped.agg(
        *build_profile_aggregates(token, col("value_class")),
        F.min("draw").alias("draw"),
    )
    examples_df = hashed_df.join(broadcast_if_small(stats_df), [*key, "draw"])
    return materialize(
        examples_df.groupBy(stats_df.columns)
        .agg(F.min(format_example(token)).alias("example"))
        .drop("draw")
    )


def _find_similar_columns(
    fields: DataFrame, live: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (`field_key`, `other`) for keys whose values match a live column with high confidence."""
    if not live:
        return create_local_df(
            fields.sparkSession, [], "field_key string, other string"
        )
    matches_df = fit_column_matcher(live.values()).suggest(select_scalar_values(fields))
    confident_matches_df = matches_df.where(col("confidence") >= _MIN_CONFIDENCE)
    return materialize(
        confident_matches_df.select("field_key", col("suggested_column").alias("other"))
    )


def _profile_list_members(fields: DataFrame) -> list[Row]:
    """Profile the fields that occur frequently in the array elements of each `list_key`."""
    token = col("token")
    group_cols = ["list_key", "field_key"]
    members_df = (
        fields.where(tokens.is_array(token))
        .select("id", "field_key", explode(documents.nested_elements(token)))
        .toDF("id", "list_key", "element")
        .select("id", "list_key", posexplode(element_members(col("element"))))
        .toDF("id", "list_key", "position", "field_key", "token")
    )
    with stashed(members_df) as parsed:
        grouped = parsed.groupBy(
            *group_cols,
            *(trait_fn(token).alias(name) for name, trait_fn in _TRAITS.items()),
        )
        counts_df = materialize(
            grouped.agg(
                count("*").alias("n"), count_if(col("position") == 0).alias("elements")
            )
        )
        totals_df = counts_df.groupBy("list_key").agg(F.sum("elements").alias("total"))
        frequent_df = _aggregate_key_profiles(
            counts_df, "list_key", totals_df.where(col("total") > 1)
        ).where("is_frequent")
        return _collect_columns(
            frequent_df.join(
                _measure_values(parsed, *group_cols),
                [*group_cols, "value_class"],
                "left",
            )
        )


def _aggregate_key_profiles(
    counts_df: DataFrame, group_col: str, totals_df: DataFrame
) -> DataFrame:
    """Aggregate per-trait value counts `n` into a profile per `group_col` and key. `totals_df` has each group's `total`."""
    key, n = col("field_key"), col("n")
    is_populated = col("value_class").isNotNull()
    is_integer = inferred_type(key, col("evidence")) == INTEGER
    profiles_df = (
        counts_df.groupBy(group_col, key, "value_class")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n * col("is_array").cast("int")).alias("arrays"),
            F.sum(n * is_integer.cast("int")).alias("integers"),
            bit_or("evidence").alias("evidence"),
        )
        .groupBy(group_col, key)
        .agg(
            column_base(key).alias("base"),
            F.sum(n).alias("present"),
            F.sum(n * is_populated.cast("int")).alias("filled"),
            F.sum("arrays").alias("arrays"),
            F.sum("integers").alias("integers"),
            max_by("value_class", struct(is_populated, n, "value_class")).alias(
                "value_class"
            ),
            inferred_type(key, bit_or("evidence")).alias("column_type"),
        )
    )
    is_frequent = col("present") * 100 >= col("total") * NEW_COLUMN_PERCENT
    return join_lookup(profiles_df, totals_df, [group_col], weight="total").withColumn(
        "is_frequent", is_frequent
    )


def _find_alias_keys(
    shapes_df: DataFrame,
    keys: DataFrame,
    similar_columns_df: DataFrame,
    live: Mapping[str, DataFrame],
) -> DataFrame:
    """Return (`entity`, `field_key`, `other`) for key pairs that likely represent the same field and rarely co-occur."""
    normalized_key = nullif(
        array_join(name_words(col("field_key")), ""), lit("")
    ).alias("letters")
    frequent_df = keys.where("is_frequent").select(
        "entity", col("field_key").alias("other"), normalized_key
    )
    spelling_variants_df = keys.select("entity", "field_key", normalized_key).join(
        frequent_df, ["entity", "letters"]
    )
    aliases_df = (
        alias_pairs(shapes_df)
        .where("should_merge")
        .withColumnsRenamed({"key_a": "field_key", "key_b": "other"})
    )
    is_in_same_table = any_of(
        (col("entity") == name) & col("other").isin(live[name].columns) for name in live
    )
    renames_df = keys.join(similar_columns_df, "field_key").where(is_in_same_table)
    # Treat two frequent date keys that rarely co-occur as the same field, regardless of their names.
    frequent_dates_df = keys.where(
        (col("value_class") == "date") & (col("present") * 4 >= col("total"))
    )
    date_pairs_df = frequent_dates_df.join(
        frequent_dates_df.select("entity", col("field_key").alias("other")), "entity"
    )

    pair_cols = ["entity", "field_key", "other"]
    candidates_df = union_all(
        df.select(pair_cols)
        for df in (spelling_variants_df, aliases_df, renames_df, date_pairs_df)
    ).distinct()
    cooccurrence_count = F.sum(
        col("n") * array_contains("keys", col("other")).cast("int")
    )
    return (
        shapes_df.select("entity", "keys", "n", explode("keys").alias("field_key"))
        .join(broadcast_if_small(candidates_df), ["entity", "field_key"])
        .groupBy(pair_cols)
        .agg(
            (cooccurrence_count * 100 <= F.sum("n") * _MAX_COOCCURRENCE_PERCENT).alias(
                "rarely_meet"
            )
        )
        .where("rarely_meet")
    )


def _collect_columns(columns_df: DataFrame) -> list[Row]:
    return collect_bounded(columns_df, MAX_DESIGN_COLUMNS, "columns in the draft")
