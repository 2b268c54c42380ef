"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
import string
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from tests.compare import collect_rows
from ticketmill.llm.tokenizing import resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "12345",
    "a",
    "Ünï 日本語 🙂",
    "it's  <|endoftext|>\r\n\r\n x\N{NO-BREAK SPACE} ",
]

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = "row added doc id version line lines numbers kept group band label weight rank shard lot count a.b `".split()


def random_words(
    num_words: int, seed: int = 0, letters: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(num_words)
    ]


def random_text(
    num_words: int, seed: int = 0, letters: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(num_words, seed, letters))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, "doc_id long, text string")


def make_numbered_docs(spark: SparkSession, texts) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    indices = [result.columns.index(name) for name in CONFLICTING_COLUMNS]
    assert {tuple(row[i] for i in indices) for row in collect_rows(result)} == {
        tuple(CONFLICTING_COLUMNS)
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the token IDs from encoding the full text in a single `tokenizers` call."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(name).removeprefix("file://")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer
