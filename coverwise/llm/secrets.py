"""Secrets in texts, also where they are wrapped in encodings."""

from __future__ import annotations

import binascii
import re
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of secrets in the order in which equal starts are listed: pattern, the
# group whose length counts, and its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# One code of each kind of escape.  An escape sign that was itself escaped, any number
# of times, counts as part of the code, so deep nesting is undone in one step.
CODES = {"%": r"%(?:25)*([0-9A-Fa-f]{2})", "\\u": r"\\(?:u005[cC])*u([0-9A-Fa-f]{4})", "\\x": r"\\(?:x5[cC])*x([0-9A-Fa-f]{2})",
         "\\U": r"\\(?:U0000005[cC])*U([0-9A-Fa-f]{8})"}
ESCAPES = re.compile("|".join([r"\\u\{[0-9A-Fa-f]{1,6}\}", *(f"(?:{code})+" for code in CODES.values())]))
# Base64 may be wrapped: a line break, also one written as \\n, with any indentation joins two lines.
WRAP = r"[ \t]*+(?:[\r\n]|\\[rn])++[ \t]*+"
DIGITS = "[A-Za-z0-9+/_-]"
BASE64 = re.compile(f"(?<!{DIGITS})(?:{DIGITS}{{16,}}+|{DIGITS}++{WRAP}{DIGITS}++)(?:{WRAP}{DIGITS}++)*+")
WRAPS = re.compile(WRAP)
STANDARD = str.maketrans("-_", "+/")
# How gzip and zlib data begin.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
# Compressed data are expanded and scanned in pieces of this size.  Each piece begins
# with the end of the one before, so that what crosses a border is whole in one of them.
LAYER_BYTES, OVERLAP = 1 << 26, 1 << 16
# Compressed data are read in steps, so that what precedes a damaged place is kept.
STEP = 1 << 12


@dataclass
class Layer:
    """A text and, for each of its characters, the span of the whole text it came from.

    ``starts`` and ``ends`` are None where every character stands for itself,
    and plain numbers where the layer as a whole stands for one span.  ``data``
    holds the bytes of a layer that was decoded from base64 or decompressed; its
    text has one character for each byte, whatever the bytes mean.  ``cut`` tells
    that the layer goes on in another piece; ``rest`` reads the bytes that follow.
    """

    text: str
    starts: Sequence[int] | int | None = None
    ends: Sequence[int] | int | None = None
    data: bytes | None = None
    cut: bool = False
    rest: Callable[[], Iterator[bytes]] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        if isinstance(self.starts, int):
            return self.starts, self.ends
        return int(self.starts[start]), int(self.ends[end - 1])


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, kind's rank and end of every secret written plainly in ``text``."""
    found = []
    for rank, (pattern, group, least) in enumerate(KINDS.values()):
        found += [(hit.start(), rank, hit.end()) for hit in pattern.finditer(text) if hit.end(group) - hit.start(group) >= least]
    return found


def _escaped(run: str) -> list[tuple[str, int, int]]:
    """The characters that a run of URL or Unicode escapes stands for, each with its span in the run."""
    if run.startswith(("\\u{", "\\U")):  # one number for each letter
        numbers = re.finditer(r"\\u\{([0-9A-Fa-f]+)\}" if run[1] == "u" else CODES["\\U"], run)
        return [(chr(int(hit[1], 16)) if int(hit[1], 16) < 0x110000 else "\ufffd", *hit.span()) for hit in numbers]
    codes = list(re.finditer(CODES["%" if run[0] == "%" else run[:2]], run))
    data, wide = bytes.fromhex("".join(code[1] for code in codes)), run.startswith("\\u")
    letters, at = [], 0
    for letter in data.decode("utf-16-be", "surrogatepass") if wide else data.decode("utf-8", "surrogateescape"):
        broken = "\ud800" <= letter <= "\udfff"  # a code that is no character by itself
        width = 1 + (letter > "\uffff") if wide else 1 if broken else len(letter.encode())
        letters.append(("\ufffd" if broken else letter, codes[at].start(), codes[at + width - 1].end()))
        at += width
    return letters


def _unescape(layer: Layer) -> Layer | None:
    """The layer with all URL and Unicode escapes replaced, or None if it has none."""
    if isinstance(layer.starts, int):
        text = ESCAPES.sub(lambda hit: "".join(letter for letter, _, _ in _escaped(hit[0])), layer.text)
        return Layer(text, layer.starts, layer.ends, cut=layer.cut) if text != layer.text else None
    pieces, starts, ends, at = [], array("q"), array("q"), 0

    def copy(start: int, end: int) -> None:
        pieces.append(layer.text[start:end])
        if layer.starts is None:
            starts.extend(range(start, end))
            ends.extend(range(start + 1, end + 1))
        else:
            starts.extend(layer.starts[start:end])
            ends.extend(layer.ends[start:end])

    for hit in ESCAPES.finditer(layer.text):
        copy(at, hit.start())
        for letter, start, end in _escaped(hit[0]):
            first, last = layer.span(hit.start() + start, hit.start() + end)
            pieces.append(letter)
            starts.append(first)
            ends.append(last)
        at = hit.end()
    if not pieces:
        return None
    copy(at, len(layer.text))
    return Layer("".join(pieces), starts, ends)


def _steps(data: bytes, start: int) -> Iterator[bytes]:
    view = memoryview(data)
    return (view[at:at + STEP] for at in range(start, len(data), STEP))


def _bytes_from(layer: Layer, start: int) -> Iterator[bytes]:
    """The bytes of a layer from ``start`` on, also those that lie in later pieces."""
    yield from _steps(layer.data, start)
    if layer.rest:
        yield from layer.rest()


def _inflate(data: Iterator[bytes]) -> Iterator[tuple[bytes, int, bool]]:
    """Pieces of decompressed gzip or zlib data, each with the number of bytes read so far and whether the data ended."""
    stream, held, left, read = zlib.decompressobj(zlib.MAX_WBITS | 32), bytearray(), b"", 0
    try:
        while not stream.eof and (left or (left := next(data, b""))):
            read += len(left)
            held += stream.decompress(left, OVERLAP)
            left = stream.unconsumed_tail
            read -= len(left)
            if len(held) >= LAYER_BYTES:
                yield bytes(held), read, False
                del held[:-OVERLAP]
        held += stream.flush()
    except zlib.error:
        pass
    yield bytes(held), read - len(stream.unused_data), stream.eof


def _pieces_after(number: int, data: Callable[[], Iterator[bytes]]) -> Iterator[bytes]:
    """What compressed data expand to after piece ``number``; they are expanded anew, so that no piece has to be kept."""
    for at, (plain, _, _) in enumerate(_inflate(data())):
        if at > number:
            yield from _steps(plain, OVERLAP)


def _decompressed(layer: Layer) -> Iterator[Layer | None]:
    """What all compressed data in a layer of bytes expand to, in pieces; None where such data go on out of reach."""
    at = 0
    while found := COMPRESSED.search(layer.data, at):
        start, waiting = found.start(), None
        data = partial(_bytes_from, layer, start)
        for number, (plain, size, ended) in enumerate(_inflate(data())):
            if waiting:
                waiting.cut, waiting.rest = True, partial(_pieces_after, number - 1, data)
                yield waiting
            size = min(size, len(layer.data) - start)
            waiting = Layer(plain.decode("latin-1"), *layer.span(start, start + size), plain) if plain else None
        if waiting:
            yield waiting
        if layer.cut and not layer.rest and not ended and start + size == len(layer.data):
            yield None
        at = start + (size if ended else 1)


def _decoded(layer: Layer, start: int, end: int) -> Iterator[Layer]:
    """The bytes that a base64 run stands for, read from each of its first four characters.

    Letters that precede base64 directly look like a part of it, so only one of
    the four readings is in step with what was encoded.  Readings that hold
    neither secrets nor further layers are left out.
    """
    breaks = [hit.span() for hit in WRAPS.finditer(layer.text, start, end)]
    lines = list(zip([start, *(b for _, b in breaks)], [*(a for a, _ in breaks), end]))
    code, places = "".join(layer.text[a:b] for a, b in lines).translate(STANDARD), None
    for skipped in range(4):
        size = len(code) - skipped
        size -= size % 4 == 1
        if size < 16:
            break
        data = binascii.a2b_base64(code[skipped:skipped + size] + "=" * (-size % 4))
        text = data.decode("latin-1")
        if not (COMPRESSED.search(data) or BASE64.search(text) or ESCAPES.search(text) or find_secrets(text)):
            continue
        if isinstance(layer.starts, int):
            yield Layer(text, layer.starts, layer.ends, data, layer.cut)
            continue
        if places is None:
            places = np.concatenate([np.arange(a, b) for a, b in lines])
        at = 4 * np.arange(len(data))
        first, last = places[skipped + at // 3], places[skipped + (at + 3) // 3]
        yield Layer(text, first if layer.starts is None else np.asarray(layer.starts)[first],
                    last + 1 if layer.ends is None else np.asarray(layer.ends)[last], data)


def _opened(layer: Layer) -> Iterator[Layer | None]:
    """The layers directly inside ``layer``, one at a time; None for each whose rest is out of reach."""
    if layer.data is not None:
        yield from _decompressed(layer)
    if ("%" in layer.text or "\\" in layer.text) and (plain := _unescape(layer)):
        yield plain
    for hit in BASE64.finditer(layer.text):
        if hit.end() - hit.start() >= 16:
            yield from _decoded(layer, *hit.span())


def scan_text(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]], int]:
    """Plain secrets, all secrets, and the number of compressed layers not read to their end.

    The text is scanned, then its URL and Unicode escapes are replaced, its
    base64 runs are decoded and compressed data expanded, which gives new layers
    to treat alike.  A layer seen before at the same place is not taken again,
    so the search ends.  Secrets found in a layer are reported at the characters
    of the whole text that they were decoded from; for compressed data that is
    all that was read up to there.
    """
    plain = find_secrets(text)
    found, closed, seen, work = set(plain), 0, set(), [iter([Layer(text)])]
    while work:
        try:
            layer = next(work[-1])
        except StopIteration:
            work.pop()
            continue
        if layer is None:
            closed += 1
            continue
        where = layer.span(0, len(layer.text)) if layer.text else (0, 0)
        mark = where, blake2b(layer.data or layer.text.encode("utf-8", "surrogatepass")).digest()
        if mark in seen:
            continue
        seen.add(mark)
        if layer.starts is not None:
            for start, rank, end in find_secrets(layer.text):
                a, b = layer.span(start, end)
                found.add((a, rank, b))
        work.append(_opened(layer))
    return sorted(plain), sorted(found), closed


def _written(spans: list[tuple[int, int, str]]) -> str:
    names = [*KINDS]
    return ",".join(f"{names[rank]}:{start}:{end}" for start, rank, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, plain_spans, spans, unopened`` of every row of ``docs``.

    Spans are written ``kind:start:end``, joined by commas and ordered by start,
    then kind; positions count code points and the end is exclusive.
    ``plain_spans`` holds secrets written openly, ``spans`` also those inside
    encoded layers.  ``unopened`` counts compressed layers not read to their
    end: those that are base64 inside other compressed data of over 64 MB, where a
    piece of 64 MB ends within them.  Null and empty texts have no spans; repeated rows are
    scanned each; an empty table gives an empty result.
    """

    def run(batches):
        for batch in batches:
            plain, spans, unopened = [], [], []
            for text in batch.column(1):
                openly, everywhere, closed = scan_text(text.as_py() or "")
                plain.append(_written(openly))
                spans.append(_written(everywhere))
                unopened.append(closed)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plain, pa.string()), pa.array(spans, pa.string()),
                                              pa.array(unopened, pa.int64())], ["id", "plain_spans", "spans", "unopened"])

    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, plain_spans string, spans string, unopened long")


def mask_text(text: str | None) -> str | None:
    """``text`` with every secret replaced by its kind in brackets; spans that overlap count as one."""
    if text is None:
        return None
    parts, at = [], 0
    for start, rank, end in scan_text(text)[1]:
        if start >= at:
            parts += [text[at:start], f"[{[*KINDS][rank]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(text: Column) -> Column:
    """Each text with its secrets masked; texts without secrets, null included, stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask_text)

    return masked(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.regexp_count("plain_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2("plain_spans", 256).alias("base_sha256"), "spans", "unopened")
