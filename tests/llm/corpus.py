"""Helpers for building small test corpora. All texts, languages and insults are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from coverstar.llm.tables import SCHEMAS
from coverstar.llm.tokens import DEFAULT_FILE
from tests.helpers import make_arrow_table, make_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ne", "sa"),
    "bb": ("szy", "wró", "dź", "brz", "ych", "ję"),
}
INSULTS = ("grumpox", "vexwit", "blarghed")
TEXTS_SCHEMA = "doc_id bigint, text string"


def generate_prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random text with about eight words per sentence and five sentences per line."""
    sentences = []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 12))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(
            sentence.capitalize() + rng.choice([".\n", ". ", ". ", ". ", ". "])
        )
        num_words -= sentence_length
    return "".join(sentences).rstrip()


def insert_insults(rng: random.Random, text: str, num_insults: int = 4) -> str:
    words = text.split(" ")
    for _ in range(num_insults):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\n\n",
        "7",
        "a",
        "a b",
        "Ünï cödé \U0001f600 İx y\x00z",
        "#*$ | <b>",
    ),
    *(
        "same same same same",
        "one\r\ntwo\r\none\r\n",
        "x" * 5000,
        generate_prose(random.Random(0), 30_000),
    ),
]
# The edge-case texts, plus min/max bigint IDs, a duplicate row, two texts with the same ID, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((-(2**63), "the least id"), (2**63 - 1, "The greatest id of all")),
    *(
        (100, "a repeated row"),
        (100, "a repeated row"),
        (101, "one text here"),
        (101, "and another text"),
    ),
    *((None, "this has no id"), (None, None)),
]


def make_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, TEXTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def to_binary_array(texts: list[str | None]) -> pa.Array:
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def write_corpus(data_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_tokenizer_path(name: str = DEFAULT_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str = DEFAULT_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def reference_token_ids(text: str | None, end_id: int) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]
