"""Byte-level BPE: encode texts to token ids and decode ids to texts."""

from __future__ import annotations

import json
import os
import sys
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The public split pattern of this family of vocabularies.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
CACHED_WORDS = 300_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary's strings.

    Printable bytes stand for themselves; the others take the letters from
    code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class _Words(dict):
    """Token ids by word, as packed bytes; forgets words not used lately."""

    def __init__(self, encode):
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.encode(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


class BytePairCodec:
    """Encoder and decoder of one vocabulary; ids are packed as 32-bit little-endian numbers."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        self.first = [vocab[letters[byte]] for byte in range(256)]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        raw = {letter: byte for byte, letter in letters.items()}
        self.strings = {i: bytes(map(raw.__getitem__, token)) for token, i in vocab.items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = _Words(self.merge)

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return numbers.tobytes()

    def merge(self, word: str) -> bytes:
        """Join the symbols of one word, best merge rank first.

        Symbols form a doubly linked list; a queue holds the possible merges.
        An entry whose symbols have changed since it was queued is stale and is
        skipped.  The cost grows as n log n, also for words without breaks.
        """
        ids = [self.first[byte] for byte in word.encode("utf-8", "surrogatepass")]
        merges, end = self.merges, len(ids)
        queue = [(found[0], at, found[1], pair) for at, pair in enumerate(zip(ids, ids[1:])) if (found := merges.get(pair))]
        heapify(queue)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while queue:
            _, at, merged, (left, right) = heappop(queue)
            gone = after[at]
            if ids[at] != left or gone >= end or ids[gone] != right:
                continue
            ids[at], ids[gone] = merged, -1
            after[at] = following = after[gone]
            if following < end:
                before[following] = at
                pair = merged, ids[following]
                if found := merges.get(pair):
                    heappush(queue, (found[0], at, found[1], pair))
            if (previous := before[at]) >= 0:
                pair = ids[previous], merged
                if found := merges.get(pair):
                    heappush(queue, (found[0], previous, found[1], pair))
        return self._packed([i for i in ids if i >= 0])

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``; strings of special tokens become those tokens."""
        if self.marks and any(mark in text for mark in self.special):
            return b"".join(self._packed([self.special[part]]) if part in self.special else self.encode(part)
                            for part in self.marks.split(text) if part)
        return b"".join(map(self.words.__getitem__, SPLIT.findall(text)))

    def decode(self, packed: bytes) -> str:
        """The text whose tokens have the given ids."""
        ids = array("I", packed)
        if sys.byteorder == "big":
            ids.byteswap()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def _results(ids: list, tokens: list, texts: list, kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(tokens, pa.binary()), pa.array(texts, pa.string())],
                                      ["id", "token_ids", "decoded"])


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      batch_chars: int = 1 << 23) -> DataFrame:
    """``id, token_ids, decoded`` of every row of ``docs``.

    ``token_ids`` packs each id in four bytes, lowest first; ``decoded`` is the
    text those ids give back.  ``tokenizer_file`` is a tokenizer definition in
    JSON on the driver, a few megabytes that are sent to the executors.  Null
    and empty texts have no ids and decode to the empty text; repeated rows are
    encoded each; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        codec = _codec(definition.value)
        for batch in batches:
            ids, tokens, texts, held = [], [], [], 0
            for i, text in zip(batch.column(0), batch.column(1)):
                tokens.append(codec.encode(text.as_py() or ""))
                ids.append(i.as_py())
                texts.append(codec.decode(tokens[-1]))
                held += len(texts[-1])
                if held > batch_chars:
                    yield _results(ids, tokens, texts, batch.schema.field(0).type)
                    ids, tokens, texts, held = [], [], [], 0
            yield _results(ids, tokens, texts, batch.schema.field(0).type)

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, token_ids binary, decoded string")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Number of tokens and digests of ids and decoded text, for each row of ``docs``."""
    coded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select(F.col("id").alias("doc_id"), (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
