"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverwise.llm.bpe import SPLIT, byte_letters

# A cut is safe where a character that is no white space meets a space or line
# break: the tokenizer's split pattern has no match that spans such a place.
SAFE_CUT = re.compile(r"\S(?=[ \n])")
PART_CHARS = 1 << 16
BATCH_BYTES = 1 << 20


def safe_parts(text: str, size: int = PART_CHARS):
    """Cut a long text at safe places into parts of about ``size`` characters."""
    at = 0
    while len(text) - at > size and (cut := SAFE_CUT.search(text, at + size)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


class TokenCounter:
    """Counts the tokens that the tokenizers library finds with a byte-level BPE definition.

    The same vocabulary in tiktoken encodes several times faster.  Texts that it refuses,
    with hundreds of thousands of spaces in a row, go through the tokenizers library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        letters = {letter: byte for byte, letter in byte_letters().items()}
        merged = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        tokens = [bytes([byte]) for byte in range(256)] + [bytes(map(letters.__getitem__, left + right)) for left, right in merged]
        special = {token["content"]: len(tokens) + i for i, token in enumerate(spec["added_tokens"])}
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT.pattern, special_tokens=special,
                                          mergeable_ranks={token: rank for rank, token in enumerate(tokens)})

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        return [sum(map(self._count, safe_parts(text))) for text in texts]

    def _count(self, part: str) -> int:
        try:
            return len(self.encoding.encode_to_numpy(part, allowed_special="all"))
        except ValueError:
            return len(self.library.encode(part, add_special_tokens=False))


def balanced_slices(batch: pa.RecordBatch, sizes: pa.Array, size: int = BATCH_BYTES):
    """Cut a batch into slices of about ``size`` bytes each, by the ``sizes`` of its rows."""
    ends, at = np.cumsum(sizes.to_numpy()), 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` of every row of ``docs``.

    ``tokenizer_file`` is a tokenizer definition in JSON on the driver, a few
    megabytes that are sent to the executors.  No begin, end or padding tokens
    are counted and nothing is truncated.  Null and empty texts have 0 bytes
    and 0 tokens, repeated rows are counted each, an empty table gives none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        counter = _counter(definition.value)
        for batch in batches:
            counts = [n for part in balanced_slices(batch, batch.column(2)) for n in counter.count([text or "" for text in part.column(1).to_pylist()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = docs[text_col]
    return docs.select(docs[id_col].alias("id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, context: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))
