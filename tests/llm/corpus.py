"""Helpers for building small test corpora. All words, languages and noise are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "north": "ka ki ku ta ti tu sa si an in".split(),
    "south": "lo le mo me bo be ol em ré ço".split(),
    "east": "да ди ду ва ви ву ра ри ан ин".split(),
}
# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = """n_words kept perplexity language row_no keys weight text_hash held_out score rejected lang_pred digest
    node seats buckets first class_id size shard slot row group position number length piece start offset ids matches
    contaminated payload head draw part salt""".split()


def prose(seed: int, num_words: int = 80, lang: str = "north") -> str:
    """Generate text from random words of one to four syllables, deterministic for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new tokens."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; blank, short and very long texts; and duplicate texts, ids and rows."""
    return [
        (900, None, "north"),
        (901, "", "north"),
        (902, " \t\r\n\x0b\x0c ", None),
        (903, "ka", "north"),
        (904, prose(904, 60_000), "north"),
        (905, "k" * 30_000, "north"),
        (
            906,
            "中文 😀 naïve İstanbul ΟΔΟΣ <|endoftext|> a\x00b it's  two   gaps,\n\n and 12.5% $#|",
            "south",
        ),
        (907, prose(907), "north"),
        (908, prose(907), None),
        (909, prose(909), "north"),
        (909, prose(909), "north"),
        (909, prose(910), "north"),
        (None, prose(911), "north"),
        (None, prose(912), "north"),
        (None, None, None),
        (-(2**63), prose(913), "north"),
        (2**63 - 1, "12345 67890 ... !!!", "north"),
    ]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
