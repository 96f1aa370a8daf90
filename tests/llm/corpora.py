"""Small test corpora. All texts are synthetic."""

import random
import re
import struct
import zlib
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from certloom.llm.tokenizing import read_tokenizer

# Covers empty and blank texts, special tokens, unusual whitespace, combining marks and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  THEIR  turn,isn't it?  \n\n  'll 'S 1,234.5 x_y",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>. <|endof text|>",
    "no break   wide　 \u0085 next\x1c \x1f unit\x00nul ​ zero",
    "ΟΔΟΣ İstanbul Straße J̌ é ́ ﬁ 確認中。😀👍🏽 été.",
    "a" * 3000 + " " + "xy" * 1500,
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "key",
    "id",
    "row",
    "salt",
    "kept",
    "score",
    "label",
    "cell",
    "others",
    "length",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words with occasional punctuation."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(("ka", "lo", "mi", "né", "ru", "th", "en"), k=3))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", ".\n"]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering the edge-case texts, generated prose, a very long text, a duplicate row and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40 * seed) for seed in range(1, 12)),
        generate_text(0, 30_000),
    ]
    return [*enumerate(texts, start=-3), (1, texts[4]), (None, "no id")]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return add_conflicting_columns(spark.createDataFrame(table))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(name))


def encode_with_tokenizers(name: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the `tokenizers` library."""
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))
