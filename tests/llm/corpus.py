"""Small test corpora that cover edge cases. All texts are synthetic."""

import os
import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentry.llm.tokens import resolve_tokenizer_path

SAMPLE_DATA_DIR = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(["text", "lang", "source"], pa.string())}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    size key row slot epoch block bucket version score count draw shard file pool start ids rank
    trains centre component words paragraph family record virtual_slot position range name
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(n_words: int, seed: int, vocab_size: int = 3000) -> str:
    """Generate random text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two words",
    "12 345 !?",
    "É é İ ΣΑΣ 日本語 🙂 no break  wide　\nnul\x00byte é",
    "it's  done ,\n\n they'll.\tgo <|endoftext|> on\r\n",
    "x" * 5000,
    generate_text(30_000, 1),
]


def words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def create_documents_df(
    spark, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus conflicting columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs = spark.createDataFrame(table).repartition(n_partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def load_sample_documents() -> list[dict]:
    """Load the sample corpus, sorted by ``doc_id``."""
    return (
        pq.read_table(f"{SAMPLE_DATA_DIR}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


def get_reference_token_ids(
    tokenizer_name: str, texts: Sequence[str | None]
) -> list[np.ndarray]:
    """Encode each full text with the tokenizers library, and append the end-of-text token id 1."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
