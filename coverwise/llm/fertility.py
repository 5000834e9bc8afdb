"""Quality rules from how a public tokenizer breaks texts up.

Text that a vocabulary was made for falls into few, long and varied tokens.  Shouting,
garbled bytes, tables of numbers and loops show in the number of characters per token, the
shares of tokens that stand for a single byte or for digits, and the entropy of the tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm.recent import Recent
from coverwise.session import work_dir

SPACES = b" \t\n\r\x0b\x0c"
SPACE = re.compile(rb"[\x20\x09-\x0D]")
SYMBOLS = b"#*$%&|<>"
DIGITS = re.compile("[0-9]+")
# Bytes of text that are cut into words at a time, and that are measured together.
PART_BYTES, GROUP_BYTES = 1 << 18, 1 << 20
CACHED_WORDS = 300_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy", "digit_share"]
# Bands reach this many times the width of the middle half beyond it.  The width counts
# as at least the second number, so that uniform texts don't make a band too narrow.
REACH = 3
LEAST_WIDTH = {"chars_per_token": 0.05, "byte_share": 0.02, "token_entropy": 0.2, "digit_share": 0.1}


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    at = 0
    while len(text) - at > PART_BYTES and (cut := SPACE.search(text, at + PART_BYTES)):
        yield text[at:cut.start()].split()
        at = cut.end()
    yield text[at:].split()


def repeated_words(words: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text the number of words in runs of three that it holds twice or more.

    ``words`` numbers the distinct words of each text, no number serving two texts.
    """
    if len(words) < 3:
        return np.zeros(n_texts, np.int64)
    base = int(words.max()) + 1
    pairs = np.unique(words[:-1] * base + words[1:], return_inverse=True)[1]
    _, run, copies = np.unique(pairs[:-1] * base + words[2:], return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    found = np.flatnonzero((copies[run] > 1) & (texts[:-2] == texts[2:]))
    for step in range(3):
        inside[found + step] = True
    return np.bincount(texts[inside], minlength=n_texts)


class FertilityMeter:
    """Measures texts with one sentencepiece vocabulary.

    Words are encoded once each.  Telephone numbers and keys take a token for each
    digit, in clean texts too, so tokens of digits have a share of their own and don't
    count in the characters per token.
    """

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.pieces.get_piece_size()
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.size)])
        self.is_digits = np.array([bool(DIGITS.fullmatch(self._letters(i))) for i in range(self.size)])
        self.chars = np.array([self._characters(i) for i in range(self.size)])
        self.tokens = Recent(self._encode, CACHED_WORDS)

    def _letters(self, i: int) -> str:
        """A token without the mark of a word's start."""
        return self.pieces.id_to_piece(i).replace("\u2581", "")

    def _characters(self, i: int) -> int:
        """Characters of a token; of the bytes of a character the first counts."""
        letters = self._letters(i)
        return int(not 128 <= int(letters[1:-1], 16) < 192) if self.is_byte[i] else len(letters)

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        found = self.pieces.encode([word.decode() for word in words], num_threads=1)
        return (array("i", ids).tobytes() for ids in found)

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """A row of ``COUNTS`` and ``MEASURES`` for each text in UTF-8."""
        rows, at = [], 0
        while at < len(texts):
            end, held = at, 0
            while end < len(texts) and (end == at or held + len(texts[end]) <= GROUP_BYTES):
                held += len(texts[end])
                end += 1
            rows.append(self._measure_group(texts[at:end]))
            at = end
        return np.concatenate(rows) if rows else np.zeros((0, len(COUNTS) + len(MEASURES)))

    def _measure_group(self, texts: list[bytes]) -> np.ndarray:
        counts = np.zeros((len(texts), len(COUNTS)), np.int64)
        numbers, tokens, fresh, parts = array("q"), [], count(), []

        def settle() -> None:
            known = self.tokens.of(set().union(*(words for _, _, words in parts)))
            for row, number, words in parts:
                numbers.extend(map(number.__getitem__, words))
                tokens.append(b"".join(map(known.__getitem__, words)))
                counts[row, 0] += len(words)
                counts[row, 5] += len(tokens[-1]) // 4
            parts.clear()

        for row, text in enumerate(texts):
            number = defaultdict(fresh.__next__)
            for words in word_parts(text):
                parts.append((row, number, words))
                if len(text) > PART_BYTES:
                    settle()
            lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
            solid = text.translate(None, SPACES)
            counts[row, 1:4] = len(solid.decode()), len(solid) - len(solid.translate(None, SYMBOLS)), len(lines) - len(set(lines))
        settle()
        by_word = np.repeat(np.arange(len(texts)), counts[:, 0])
        counts[:, 4] = repeated_words(np.frombuffer(numbers, np.int64), by_word, len(texts))
        return np.hstack([counts, self._token_measures(np.frombuffer(b"".join(tokens), np.int32), counts[:, 5])])

    def _token_measures(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``MEASURES`` of texts whose tokens follow each other in ``ids``; 0 for a text without any."""
        text, some = np.repeat(np.arange(len(sizes)), sizes), np.maximum(sizes, 1)
        kinds, copies = np.unique(text * self.size + ids, return_counts=True)
        spread = np.bincount(kinds // self.size, copies * np.log2(copies), len(sizes))
        digits = self.is_digits[ids]
        numbers = np.bincount(text[digits], minlength=len(sizes))
        chars = np.bincount(text[~digits], self.chars[ids[~digits]], len(sizes)) / np.maximum(sizes - numbers, 1)
        return np.column_stack([chars, np.bincount(text[self.is_byte[ids]], minlength=len(sizes)) / some,
                                np.log2(some) - spread / some, numbers / some])


@lru_cache(maxsize=2)
def _meter(model: bytes) -> FertilityMeter:
    return FertilityMeter(model)


def measure_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id, lang`` and all ``COUNTS`` and ``MEASURES`` of every row of ``docs``.

    ``model_file`` is a sentencepiece vocabulary with byte fallback on the driver, a
    megabyte or less that is sent to the executors.  Words are runs of characters
    other than ASCII white space; null texts count as empty ones, which have zeros
    everywhere.  Repeated rows are measured each.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        meter = _meter(model.value)
        for batch in batches:
            found = meter.measure(batch.column(2).to_pylist())
            columns = [pa.array(column.astype(np.int64) if name in COUNTS else column) for name, column in zip(COUNTS + MEASURES, found.T)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "lang", *COUNTS, *MEASURES])

    text = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    fields = [f"id {docs.schema[id_col].dataType.simpleString()}", "lang string", *(f"{name} long" for name in COUNTS), *(f"{name} double" for name in MEASURES)]
    return docs.select(docs[id_col].alias("id"), docs[lang_col].alias("lang"), text.alias("text")).mapInArrow(run, ", ".join(fields))


def language_bands(measured: DataFrame) -> DataFrame:
    """For each language the least and greatest accepted value of each measure.

    Bands are set around the middle half of the texts, however few a language has.  Texts
    that measure alike count once, so that copies don't shift them, however many there are.
    """
    columns = []
    for name in MEASURES:
        low, high = F.percentile_approx(name, 0.25), F.percentile_approx(name, 0.75)
        reach = REACH * F.greatest(high - low, F.lit(LEAST_WIDTH[name]))
        columns += [(low - reach).alias(f"least_{name}"), (high + reach).alias(f"most_{name}")]
    texts = measured.select("lang", "n_words", *MEASURES).distinct()
    return texts.groupBy("lang").agg(*columns)


def judge_texts(measured: DataFrame, base_failed) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``measure_texts``.

    A text is kept when it passes the base rule and all its measures lie in the bands
    of its language, which come from all texts that pass the base rule.  No language
    counts as a language too.
    """
    judged = measured.withColumn("base_failed", base_failed)
    bands = language_bands(judged.where("NOT base_failed")).withColumnRenamed("lang", "band_lang")
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.coalesce(F.col(name).between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(True))
    return (judged.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select(*(judged[name] for name in judged.columns), (~F.col("base_failed") & inside).alias("kept")))


def document_quality(spark: SparkSession, sf_dir: str, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Whether each document is worth keeping, with the counts that decide it.

    Fails at once: under 50 words, or over half of the words in repeated runs of three.
    """
    folder = f"{work_dir(spark, 'fertility')}/measured"
    measure_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).write.parquet(folder)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return judge_texts(spark.read.parquet(folder), base_failed).select(
        F.col("id").alias("doc_id"), *COUNTS[:5], "base_failed", "kept", *COUNTS[5:], *MEASURES)
