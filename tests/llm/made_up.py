"""Small corpus tables covering edge cases. All texts, URLs and chat turns are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import make_arrow_table, make_df
from tillhouse.llm.corpus import SCHEMAS

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "do", "ß", "ni", "por", "el"]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n\t\r\x0b\x0c",
        "one",
        "One  TWO\n",
        "one two",
        "a b c d e",
        "\x00",
    ),
    "no\u00a0break\u2003here",
    *(
        "É É",
        "é é",
        "\U0001f600" * 40,
        "x" * 3000,
        "la " * 400,
        "same line\n" * 30,
        "#*$%&|<> " * 25,
        "<|endoftext|>!",
    ),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = "block count counts digest document epoch failures kept key length lowest n_words path place score shard"
    extra_columns = {*names.split(), "host", "section", "vector", "a.b"} - set(
        df.columns
    )
    return df.withColumns({name: lit(name) for name in sorted(extra_columns)})


def generate_edge_case_corpus() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    originals = [generate_text(rng, rng.choice([25, 60, 150, 400])) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *originals,
        *originals[:5],
        generate_text(rng, 30_000),
    ]
    texts += [apply_random_edits(rng, text, 1) for text in originals[:12]] + [
        f"{generate_text(rng, 90)} {text}" for text in originals[-6:]
    ]
    rng.shuffle(texts)
    languages = ["en", "en", "de", "xx", None]
    sources = ["src0", "src0", "src11", "src17", "", None]
    vectors = [
        [rng.choice([-0.5, -0.001, 0.0, 0.25, 0.7]) for _ in range(4)]
        for _ in range(220)
    ]
    vectors[50], vectors[51], vectors[100] = (
        None,
        [None, 1.0, 1.0, 1.0],
        [float("nan"), 1.0, 1.0, 1.0],
    )
    vectors[101], vectors[150] = [float("-inf")] * 4, [0.0] * 4
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://NET/",
            "http://net",
            "http://Example.NET/en/x?y#z",
        ),
        *(
            "ftp://a.example.net/EN/",
            "http://notexample.net/en/",
            "http://example.com/de",
            "http://m.example.com/de/",
        ),
        *(
            "http://x.org/fr/?u=http://b.net/",
            "http://x.org?/fr/",
            "http://É.net:80/",
            "a\n://b.net/c\nd",
            "h://#/",
        ),
    ]
    return {
        "documents": [
            (n - 5, text, rng.choice(languages), rng.choice(sources), None)
            for n, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, rng.choice([None, 0, 1, 1]), None) for doc_id in range(-20, 200, 2)
        ],
        "embeddings": [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)],
        "pages": [(page_id, url, None) for page_id, url in enumerate(urls)],
    }


def write_corpus(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
