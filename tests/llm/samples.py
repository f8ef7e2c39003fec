"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df_from_tuples

ENGLISH = (
    "The harbour of the old town is quiet in the morning, and it was there that the fishermen used"
    " to meet for a cup of coffee. They talked about the weather, the price of diesel and the"
    " catch that came in with the last boat. A visitor from the city can still see this at dawn,"
    " as the nets are spread on the stones to be dried by the first light of the day."
)
GERMAN = (
    "Der Hafen der alten Stadt ist am Morgen still, und dort trafen sich die Fischer auf eine Tasse"
    " Kaffee. Sie sprachen von dem Wetter, dem Preis für das Öl und dem Fang, der mit den letzten"
    " Booten in die Bucht kam. Ein Gast kann das im Sommer noch sehen, wenn die Netze zu früher"
    " Stunde auf den Steinen liegen und das erste Licht des Tages nicht mehr als ein Schimmer ist."
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a  b   c\n\nd \n e ",
    "it's 12345, isn't it?  <|endoftext|> so <|endoftext|><s></s>",
    "no  break  　 wide\u0085 next\x1c file\x00 null",
    "grüße, ÉTÉ — 東京 🙂 é 𝔘",
    "x" * 3000,
    " " * 100 + "=" * 100,
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df_from_tuples(spark, "doc_id long, text string", rows).coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own columns, plus one with a dotted name."""
    return df.withColumns(dict.fromkeys((*names, "odd.name"), F.lit("extra")))


def generate_random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeilnorstu", k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_random_text(seed: int, num_words: int) -> str:
    return " ".join(generate_random_words(Random(seed), num_words))


def get_tokenizer_path(name: str) -> str:
    path = Path(os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.exists():
        pytest.skip(f"TOKENIZER_DIR does not hold {name}")
    return str(path)
