"""Tests for clustering exact and near duplicates. All texts are synthetic."""

import pyarrow.compute as pc

from tablewright.llm.documents import prepare_documents
from tablewright.llm.families import deduplicate_by_cluster, with_duplicate_clusters
from tests.llm.corpus import collect_multiset, replace_random_words, frame, prose


def test_clusters_duplicates_but_not_documents_sharing_only_boilerplate(spark):
    original = prose(0, 60)
    boilerplate = prose(1, 15, "south")
    near_duplicates = [
        (n, replace_random_words(original, n, 1), "north") for n in range(500)
    ]
    preferred_rows = [(500, f"{original} !", "north")] * 3
    unrelated_rows = [
        (n, f"{prose(n, 200)} {boilerplate}", "north") for n in range(600, 700)
    ]
    short_rows = [(700, None, "north"), (701, "ka ki", "north")]
    documents_df = prepare_documents(
        frame(
            spark,
            [
                *near_duplicates,
                *preferred_rows,
                (501, original, "east"),
                *unrelated_rows,
                *short_rows,
            ],
        ),
        "lang",
    )
    clustered_df = with_duplicate_clusters(
        documents_df,
        prefer=lambda texts, _: pc.ends_with(texts, "!").to_numpy(zero_copy_only=False),
    )
    assert list(
        collect_multiset(clustered_df.where("doc_id < 600"), "family").values()
    ) == [504]
    assert collect_multiset(deduplicate_by_cluster(clustered_df), "doc_id") == {
        (n,): 1 for n in (500, 501, *range(600, 702))
    }
