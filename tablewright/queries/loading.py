"""Queries that write loads, models and evolved tables to a scratch warehouse and read back the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tablewright.jobs import load
from tablewright.jobs.models import (
    rebuild_models,
    rebuild_stored_models,
    run_sql_model,
    write_discovered_models,
)
from tablewright.operators.migrate import unpivot_table
from tablewright.operators.review import describe_schemas
from tablewright.plans import presets
from tablewright.plans.design import LINEAGE, TableDesign
from tablewright.runtime import union_all
from tablewright.sources.dataset import Dataset
from tablewright.sources.layout import MODEL_PREFIX, PROPOSED_PREFIX

# Union the sources and aggregate once, so a hot key (one email in 20% of rows) causes no skew.
CUSTOMER_ACTIVITY_SQL = """
WITH activity (email, is_user, is_order, price_cents, rating, is_waiting) AS (
    SELECT email, true, false, NULL, NULL, false FROM prod_users
    UNION ALL
    SELECT customer_email, false, true, price_cents, NULL, false FROM prod_orders
    UNION ALL
    SELECT email, false, false, NULL, rating, false FROM prod_feedback
    UNION ALL
    SELECT text_value, false, false, NULL, NULL, true FROM staging_fields
    WHERE status = 'pending' AND field_key = 'customer_email'
)
SELECT email,
       count_if(is_order) AS live_orders,
       sum(price_cents) AS order_cents,
       avg(rating) AS mean_rating,
       count_if(is_waiting) AS waiting_orders
FROM activity
WHERE email <> ''
GROUP BY email
HAVING bool_or(is_user)
"""


def _loaded(spark: SparkSession, data_dir: str, design: TableDesign) -> DataFrame:
    warehouse = Dataset(spark, data_dir).trial_warehouse(live=False)
    return load.append_loads(warehouse, [design]).table(design.entity)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed payloads that have a customer email into a typed orders table."""
    return _loaded(spark, data_dir, presets.ORDERS_LOAD)


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed payloads that have an email into a typed users table."""
    return _loaded(spark, data_dir, presets.USERS_LOAD)


def load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed payloads that have a user or an email into a typed feedback table."""
    return _loaded(spark, data_dir, presets.FEEDBACK_LOAD)


def load_all_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the three built-in loads to copies of the live tables and report the affected rows."""
    return load.append_loads(
        Dataset(spark, data_dir).trial_warehouse(), presets.LOADS
    ).report()


def entity_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed rows using only the user-defined design and return the unpivoted results."""
    dataset = Dataset(spark, data_dir)
    designs = dataset.designs()
    result = load.append_loads(dataset.trial_warehouse(live=False), designs)
    return union_all(
        unpivot_table(result.table(design.entity), design.entity) for design in designs
    )


def insert_ignore_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first unprocessed row for each new email and return both existing and inserted users."""
    warehouse = Dataset(spark, data_dir).trial_warehouse()
    result = load.insert_ignore(warehouse, presets.USERS_LOAD, ["email"])
    (users_load,) = result.loads
    parts = {"existing": users_load.before, "inserted": users_load.added}
    return union_all(
        result.snapshot.read(part).withColumn("origin", lit(origin))
        for origin, part in parts.items()
    )


def load_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders using the user-defined design into an empty table with the live schema."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(live=False)
    transaction = warehouse.begin()
    transaction.create(
        PROPOSED_PREFIX + "orders", dataset.live_schemas("orders")["orders"]
    )
    transaction.commit("create_tables")
    empty_design = TableDesign("orders", (), selector_keys=())
    design = next((d for d in dataset.designs() if d.entity == "orders"), empty_design)
    return load.repair_load(warehouse, design).table("orders")


def _build_evolved_table(
    spark: SparkSession, data_dir: str, design: TableDesign
) -> DataFrame:
    warehouse = Dataset(spark, data_dir).trial_warehouse()
    return load.evolve_tables(warehouse, [design]).table(design.entity)


def evolve_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evolved orders table from live and new rows, adding columns and widening the price to bigint."""
    return _build_evolved_table(spark, data_dir, presets.ORDERS_EVOLVED_LOAD)


def evolve_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evolved users table from live and new rows, adding columns introduced by schema drift."""
    return _build_evolved_table(spark, data_dir, presets.USERS_EVOLVED_LOAD)


def evolve_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evolved feedback table from live and new rows, adding columns introduced by schema drift."""
    return _build_evolved_table(spark, data_dir, presets.FEEDBACK_EVOLVED_LOAD)


def _build_model_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    warehouse = Dataset(spark, data_dir).trial_warehouse(live=False)
    rebuild_models(warehouse, select=[entity])
    return warehouse.read(MODEL_PREFIX + entity)


def model_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the orders model from the staging table."""
    return _build_model_table(spark, data_dir, "orders")


def model_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the users model from the staging table, coalescing alias keys."""
    return _build_model_table(spark, data_dir, "users")


def model_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the feedback model from the staging table."""
    return _build_model_table(spark, data_dir, "feedback")


def models_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all models in one run and report the result for each."""
    return rebuild_models(Dataset(spark, data_dir).trial_warehouse(live=False)).drop(
        "error"
    )


def models_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a model per discovered table, build each from its stored SQL and return the unpivoted results."""
    warehouse = Dataset(spark, data_dir).trial_warehouse()
    write_discovered_models(warehouse)
    if errors := [
        result.error for result in rebuild_stored_models(warehouse) if result.error
    ]:
        raise ValueError(errors[0])
    model_dfs = {
        PROPOSED_PREFIX + entity: df
        for entity, df in warehouse.snapshot().read_all(MODEL_PREFIX).items()
    }
    column_types_df = describe_schemas(
        spark, {model: df.schema for model, df in model_dfs.items()}
    )
    return (
        union_all(unpivot_table(df, model) for model, df in model_dfs.items())
        .join(
            broadcast(column_types_df.withColumnRenamed("table_name", "entity")),
            ["entity", "column_name"],
        )
        .select(
            col("entity").alias("model"),
            *LINEAGE,
            "column_name",
            "column_type",
            "text_value",
            "json_value",
        )
    )


def sql_model(
    spark: SparkSession, data_dir: str, sql: str = CUSTOMER_ACTIVITY_SQL
) -> DataFrame:
    """Materialise a SQL query as a table. The default query aggregates orders, spend and ratings per user."""
    warehouse = Dataset(spark, data_dir).trial_warehouse()
    result = run_sql_model(warehouse, "query", sql)
    if result.error:
        raise ValueError(result.error)
    return warehouse.read(result.table)
