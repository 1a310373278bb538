"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Covers null and empty text, whitespace variants, special tokens, uncommon scripts, and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "  two  spaces, a\ttab and\r\na break ",
    "no-break space  em line \x1c\x1f\x85 \x00nul",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b",
    "▁marks▁▁ like ▁ these",
    "It's they'RE 3.14 ½ ÉCOLE é İß ΟΔΟΣ 日本語のテキスト 🙂🙂 \U0001f9ea࿿",
    "a" * 3_001,
    " " * 700 + "indented" + "\n" * 300,
    "".join(random.Random(1).choices("ethanoris-é語", k=5_000)),
]


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWERCASE_TABLE)


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal columns."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )
    colliding_columns = [
        "row",
        "key",
        "document",
        "bucket",
        "shard",
        "places",
        "score",
        "kept",
        "n_words",
        "rank",
        "_hash",
    ]
    return docs.selectExpr("*", *(f"'{name}' AS {name}" for name in colliding_columns))


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    rows = df.select(key, *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_components(ids, is_linked) -> dict:
    """Map each id to the smallest id in its connected component and its degree."""
    neighbours = {
        node: {other for other in ids if other != node and is_linked(node, other)}
        for node in ids
    }
    roots = {}
    for root in sorted(ids):
        frontier = {root} - roots.keys()
        while frontier:
            roots.update(dict.fromkeys(frontier, root))
            frontier = (
                set().union(*(neighbours[node] for node in frontier)) - roots.keys()
            )
    return {node: (roots[node], len(neighbours[node])) for node in ids}
