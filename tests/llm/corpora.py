"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

import random

from aquifold.runtime import create_local_table

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "key",
    "start",
    "block",
    "row",
    "left",
    "lane",
    "range",
    "size",
    "spans",
    "toxic",
    "count",
    "id",
)


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 10))) for _ in range(count)]


def random_words(rng: random.Random, vocabulary: list[str], count: int) -> list[str]:
    """Sample words from a vocabulary with a Zipf-like distribution that favours earlier entries."""
    return rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=count
    )


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `original` with `num_edits` words replaced by new random words."""
    edit_positions = set(rng.sample(range(len(original)), num_edits))
    return [
        words(rng, 1)[0] if index in edit_positions else word
        for index, word in enumerate(original)
    ]


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Key the texts by increasing IDs, including negative IDs and IDs that exceed 32 bits."""
    return {(index - 2) * 3_000_000_019: text for index, text in enumerate(texts)}


def documents(spark, texts: dict[int, str | None], untidy: bool = False):
    """Build a (doc_id, text) DataFrame. `untidy` adds duplicate IDs, null IDs and extra columns that must not affect results."""
    rows = list(texts.items())
    if untidy:
        rows += [
            *rows[::3],
            *((doc_id, None) for doc_id in list(texts)[::4]),
            (None, "this row has no id"),
        ]
    df = create_local_table(spark, rows, "doc_id bigint, text string").repartition(3)
    return (
        df.selectExpr(
            "*",
            *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS),
            "map(1, 2) AS m",
        )
        if untidy
        else df
    )


def collect_by_id(df, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    values_by_id = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
