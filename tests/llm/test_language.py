"""Tests for language identification."""

import zlib

from pyspark.sql.functions import col

from tablewright.llm.documents import prepare_documents
from tablewright.llm.language import fit_language_model, identify_languages
from tablewright.llm.queries import centroid_languages, read_table
from tests.llm.corpus import collect_multiset, frame, make_edge_case_rows, prose

TRAINING_ROWS = [
    (n, prose(n, 60, lang), lang) for n, lang in enumerate(["north", "south"] * 40)
]


def test_predicts_language_of_held_out_sample_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    rows = (
        centroid_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert not any(row.rejected for row in rows if row.n_chars > 300)


def test_rejects_unseen_language_and_excludes_held_out_labels_from_training(spark):
    unseen_language_text = prose(1, 60, "east")
    short_text = prose(101, 4)
    long_text = prose(102, 5000, "south")
    held_out_rows = [
        (100, unseen_language_text, "east"),
        (101, short_text, "south"),
        (102, long_text, None),
    ]
    result_df = identify_languages(
        frame(spark, TRAINING_ROWS + held_out_rows), held_out=col("doc_id") >= 100
    ).cache()
    assert collect_multiset(result_df.where("rejected"), "doc_id") == {(100,): 1}
    assert collect_multiset(
        result_df.where("doc_id > 100"), "doc_id", "lang_pred"
    ).keys() == {(101, "north"), (102, "south")}
    assert collect_multiset(result_df, "lang_pred").keys() == {("north",), ("south",)}


def test_multi_script_language_gets_a_centroid_per_script(spark):
    rows = TRAINING_ROWS + [(100 + n, prose(n, 60, "east"), "north") for n in range(40)]
    model = fit_language_model(
        prepare_documents(frame(spark, rows), "lang"),
        centroids_per_language=4,
        max_examples=60,
    )
    assert model.languages.count("north") > 1
    result_df = identify_languages(frame(spark, rows))
    assert collect_multiset(
        result_df.where("doc_id >= 100"), "lang_pred", "rejected"
    ) == {("north", False): 40}


def test_predictions_are_robust_to_label_noise(spark):
    mislabelled_rows = [
        (100 + n, prose(100 + n, 300, "south"), "north") for n in range(12)
    ]
    rows = [
        (n, prose(n, 300, lang), lang) for n, _, lang in TRAINING_ROWS
    ] + mislabelled_rows
    assert (
        collect_multiset(
            identify_languages(frame(spark, rows), centroids_per_language=2),
            "lang_pred",
        )[
            "south",
        ]
        == 52
    )


def test_returns_a_result_for_every_edge_case_row(spark):
    result_df = identify_languages(
        frame(spark, TRAINING_ROWS + make_edge_case_rows()),
        held_out=col("doc_id") > 905,
    ).cache()
    assert (
        result_df.count()
        == len(TRAINING_ROWS + make_edge_case_rows())
        == result_df.dropna(subset=["held_out", "score", "rejected"]).count()
    )
    non_alphabetic_rows = {
        (doc_id, 0.0, True) for doc_id in (900, 901, 902, None, 2**63 - 1)
    }
    assert (
        collect_multiset(
            result_df.where("lang_pred = 'und'"), "doc_id", "score", "rejected"
        ).keys()
        == non_alphabetic_rows
    )
    assert (
        len(
            collect_multiset(
                result_df.where("doc_id IN (907, 908)"), "lang_pred", "score"
            )
        )
        == 1
    )


def test_unlabelled_or_empty_input_identifies_no_languages(spark):
    result_df = identify_languages(
        frame(spark, [(1, prose(1), None), (2, "123", None)])
    )
    assert collect_multiset(result_df, "doc_id", "lang_pred", "rejected").keys() == {
        (1, "und", False),
        (2, "und", True),
    }
    assert identify_languages(frame(spark, [])).collect() == []
