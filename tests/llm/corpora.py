"""Small test corpora. All texts and addresses are synthetic."""

import os
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rowlore.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"

# Column names that the operators use internally, plus some that need escaping.
_INTERNAL_COLUMN_NAMES = """
    row fields results key key_hash text_hash id vector item size part bin node count position arc turn number first
    block canonical possible line site removed label draw _salt
"""
CLASHING_COLUMN_NAMES = [*_INTERNAL_COLUMN_NAMES.split(), "a.b", "odd `name`"]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows of ``doc_id, text`` and optionally ``lang, source``. Omitted fields are null."""
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMN_NAMES})


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CLASHING_COLUMN_NAMES
    )


def prose(
    random: Random, words: int, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words from ``letters``, with earlier letters weighted more heavily."""
    weights = [1 / rank for rank in range(2, len(letters) + 2)]
    return " ".join(
        "".join(random.choices(letters, weights, k=random.randint(2, 8)))
        for _ in range(words)
    )


def library_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
