"""Entity classification of buffer rows, trained on labelled examples."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    concat,
    count,
    element_at,
    lit,
    lower,
    transform,
    when,
)

from tablewright.functions.columns import let, null, evaluate_once, string_array
from tablewright.functions.names import name_stem
from tablewright.operators.fields import is_record, payload_keys
from tablewright.runtime import collect_bounded, run_in_parallel, stashed
from tablewright.sources.warehouse import TableNotFoundError, Snapshot, Warehouse

_METADATA_KEY = "entity_classifier"
_NUM_FEATURES = 2**14
_SMOOTHING = 0.01
_MAX_ENTITIES = 500


@dataclass(frozen=True)
class EntityClassifier:
    """Naive Bayes classifier over a row's keys and file name stem. `model` is None if there was no training data."""

    entities: list[str]
    model: NaiveBayesModel | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_entity` and its probability as `confidence`."""
        if self.model is None:
            return df.withColumns(
                {"predicted_entity": null("string"), "confidence": null("double")}
            )
        scored_df = self.model.transform(_with_features(df))
        best_position = array_position("scores", array_max("scores")).cast("int")
        return scored_df.withColumn(
            "scores", vector_to_array(col("probability"))
        ).select(
            *df.columns,
            element_at(string_array(self.entities), best_position).alias(
                "predicted_entity"
            ),
            array_max("scores").alias("confidence"),
        )


def get_unambiguous_labels(labels_df: DataFrame) -> DataFrame:
    """Return (`id`, `label`, `is_test`) for rows labelled with exactly one distinct entity."""
    label = when(F.min("entity") == F.max("entity"), F.min("entity"))
    return (
        labels_df.groupBy(col("staging_id").alias("id"))
        .agg(label.alias("label"), bool_or("is_test").alias("is_test"))
        .where(col("label").isNotNull())
    )


def fit_classifier(labelled_df: DataFrame) -> EntityClassifier:
    """Fit a classifier on rows with `object_name`, `raw_payload` and `label` columns.

    Training only sums counts, so it takes a single pass and the model does not depend on partitioning.
    """
    labels = collect_bounded(
        labelled_df.select("label").distinct(), _MAX_ENTITIES, "entities"
    )
    entities = sorted(row.label for row in labels)
    if not entities:
        return EntityClassifier([], None)
    label_index = (array_position(string_array(entities), col("label")) - 1).cast(
        "double"
    )
    train_df = _with_features(labelled_df).select(
        "features", label_index.alias("label")
    )
    return EntityClassifier(
        entities, NaiveBayes(smoothing=_SMOOTHING, predictionCol="").fit(train_df)
    )


def train_classifier(
    warehouse: Warehouse, buffer_df: DataFrame, labels_df: DataFrame
) -> EntityClassifier:
    """Fit a classifier on the training split of the labelled rows and save it in the warehouse.

    Accuracy on the test split is recorded in the warehouse history.
    """
    with stashed(
        buffer_df.select("id", "object_name", "raw_payload").join(
            get_unambiguous_labels(labels_df), "id"
        )
    ) as labelled_df:
        classifier = fit_classifier(labelled_df.where(~col("is_test")))
        is_correct = (col("predicted_entity") == col("label")).cast("int")
        metrics_df = classifier.predict(labelled_df.where("is_test")).agg(
            count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
        )
        test_metrics, path = run_in_parallel(
            warehouse.spark,
            [metrics_df.first, partial(_save_model, warehouse, classifier)],
        )

    txn = warehouse.begin()
    txn.notes[_METADATA_KEY] = {"entities": classifier.entities, "path": path}
    txn.commit("train_classifier", **test_metrics.asDict())
    return classifier


def load_classifier(snapshot: Snapshot) -> EntityClassifier:
    """Load the most recently trained classifier from a warehouse snapshot."""
    if _METADATA_KEY not in snapshot.notes:
        raise TableNotFoundError(
            f"no classifier was trained in {snapshot.warehouse.root}"
        )
    metadata = snapshot.notes[_METADATA_KEY]
    return EntityClassifier(
        metadata["entities"],
        NaiveBayesModel.load(metadata["path"]) if metadata["path"] else None,
    )


def _save_model(warehouse: Warehouse, classifier: EntityClassifier) -> str | None:
    if classifier.model is None:
        return None
    path = f"{warehouse.root}/models/{uuid.uuid4().hex}"
    classifier.model.save(path)
    return path


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the payload keys and file name stem into a `features` vector.

    Records and non-records use separate stem terms because the same stem means something different for each.
    """
    stem = name_stem(col("object_name"))

    def build_terms(keys: Column) -> Column:
        record_terms = array_append(
            transform(keys, lower), concat(lit("record named "), stem)
        )
        non_record_terms = string_array(
            ["no record", concat(lit("no record named "), stem)]
        )
        return when(is_record(keys), record_terms).otherwise(non_record_terms)

    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        df.withColumn("terms", evaluate_once(let(payload_keys(), build_terms)))
    )
