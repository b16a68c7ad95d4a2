"""Small test corpora. All texts, pages and addresses are synthetic."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from staywise.sources.scratch import local_table

# Column names that the operators use internally or return.
CONFLICTING_COLUMN_NAMES = (
    "row key id check line place first words hash width start root leads result placed part slice count word"
    " fingerprint terms weights shard block payload content host _salt a.b"
).split()
SHORT_ITEM = "Three odd words"


def generate_text(seed: object, n_words: int) -> str:
    """Generate text from random words. Texts from different seeds overlap by at most a word or two."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return local_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns with conflicting names, using a map type that can be neither hashed nor compared."""
    return df.select(
        "*",
        *(
            create_map(lit(name), lit(1)).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "12345 !?",
    "One",
    "Two WORDS",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ 漢字かな 😀😀\xa0no-break\x1cspace\x85  it's \x00 <|endoftext|>",
    f"before, {SHORT_ITEM.upper()}; three-odd_words after",
    generate_text("long", 30_000),
    generate_text("long", 29_900),
]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": 1000 + i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "benchmark": [
        {"item_id": 100 + i, "text": text}
        for i, text in enumerate([None, "", "?!", SHORT_ITEM])
    ]
    + [{"item_id": 99, "text": SHORT_ITEM}],
    "embeddings": [
        {"vec_id": 1000 + 50 * i, "embedding": vector}
        for i, vector in enumerate(
            [
                None,
                [],
                [None, 1.0],
                [math.nan],
                [-math.inf],
                [0.0] * 64,
                [-0.001],
                [3.0] * 70,
                [3.0] * 70,
            ]
        )
    ],
    "pages": [
        {"page_id": 1000 + i, "url": url, "html": html}
        for i, (url, html) in enumerate(
            [
                (None, None),
                ("", ""),
                (
                    "http://odd.example/a b\r\nWARC/1.0",
                    "<article><p>Twin &lt;é&gt;</p></article>",
                ),
                ("no address", "<article><p>Twin &lt;é&gt;</p></article>"),
            ]
        )
    ],
}
