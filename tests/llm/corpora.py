"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.sources.frames import create_local_df

SYLLABLES = "ka lo mi ne su ra ti vo pe ba zé ßu ño 日 Ж".split()
SEPARATORS = [" "] * 12 + ["\n", "  ", "\t", "\r\n", "\x0b", "\x0c"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "a",
    "\x00",
    "a\xa0b c\x1c",
    "😀" * 60,
    "a" * 400,
    "b " * 200,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "doc variant row start end seed node root kept score spans lines unique label".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string").coalesce(2)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    tokens = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def make_repetitive_corpus(seed: int) -> dict[int, str | None]:
    """Generate a corpus of exact duplicates, near duplicates, repeated passages and edge cases.

    Passages vary in length and repeat both across and within documents.
    """
    rng = random.Random(seed)
    originals = [words(rng, rng.randint(3, 200)) for _ in range(25)]
    boilerplate = words(rng, 60)
    token_lists = originals + [
        edited(rng, rng.choice(originals), rng.randint(0, 6)) for _ in range(40)
    ]
    for _ in range(50):
        start = rng.randint(0, 15)
        shared_passage = boilerplate[
            start : start + rng.choice([12, 20, 34, 35, 36, 45])
        ]
        token_lists.append(
            [
                *words(rng, rng.randint(0, 9)),
                *shared_passage,
                *words(rng, rng.randint(0, 9)),
            ]
        )
    token_lists += [words(rng, 40) * 2, words(rng, 3) * 30, rng.choices("ab", k=500)]
    texts = [" ".join(tokens) for tokens in token_lists]
    texts += [
        "".join(word + rng.choice(SEPARATORS) for word in tokens)
        for tokens in token_lists[:8]
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0].upper(), texts[1], None]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: tuple(row[1:]) for row in rows}
