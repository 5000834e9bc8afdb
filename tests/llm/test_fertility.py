"""Quality rules by tokens against plain counts, and the verdicts on clean and broken texts."""

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from coverwise.llm import fertility
from coverwise.llm.fertility import FertilityMeter, document_quality


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tools(model_file):
    with open(model_file, "rb") as file:
        return FertilityMeter(file.read()), sentencepiece.SentencePieceProcessor(model_file=model_file)


def plainly_measured(pieces, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {at + step for at, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ids = [i for word in words for i in pieces.encode(word)]
    n = max(1, len(ids))
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(ids).values())
    numbers = [i for i in ids if re.fullmatch("\u2581?[0-9]+", pieces.id_to_piece(i))]
    letters = sum(map(len, words)) - sum(len(pieces.id_to_piece(i).replace("\u2581", "")) for i in numbers)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), len(ids),
            letters / max(1, len(ids) - len(numbers)), sum(map(pieces.is_byte, ids)) / n, entropy, len(numbers) / n]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab07 \n\t\x0b#|é語 🙂\xa0"), max_size=40), max_size=5), st.sampled_from([5, 1 << 18]))
def test_measures(tools, texts, part):
    meter, pieces = tools
    before, fertility.PART_BYTES = fertility.PART_BYTES, part
    try:
        got = meter.measure([text.encode() for text in texts])
    finally:
        fertility.PART_BYTES = before
    assert len(got) == len(texts)
    for row, text in zip(got, texts):
        assert row.tolist() == pytest.approx(plainly_measured(pieces, text), abs=1e-9)


def test_verdicts(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = "the river runs past old stone houses where people sell bread fruit and paper flowers every single morning before work begins".split()
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    varied = " ".join(rng.choice(vocabulary) + rng.choice(vocabulary) for _ in range(40_000))
    docs = [(i, prose(rng.randrange(60, 300)), "en") for i in range(300)]
    docs += [(1_000 + i, docs[0][1], "en") for i in range(300)]  # copies must not narrow the bands
    broken = {2_000: "".join(chr(rng.randrange(0x1200, 0x1300)) + " " for _ in range(200)), 2_001: prose(20), 2_002: "again " * 100, 2_003: "", 2_004: None}
    docs += [(i, text, "en") for i, text in broken.items()] + [(3_000, broken[2_000], "am"), (3_001, prose(90), None), (3_002, varied, "fr")]
    spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, lang string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in document_quality(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs) and {i for i, row in got.items() if not row.kept} == broken.keys()
    assert {i for i, row in got.items() if row.base_failed} == broken.keys() - {2_000}
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_quality(spark, f"{tmp_path}/none").count() == 0


def test_numbers_and_rare_languages_are_judged(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = "the river runs past old stone houses where people sell bread fruit and paper flowers every single morning".split()
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60, 300))), "en" if i < 150 else "sv") for i in range(170)]
    # Made up for the test: a text with one number, a table of numbers and garbled characters.
    docs += [(1_000, f"{docs[0][1]} call 555-0100", "en"), (1_001, " ".join(f"row {rng.randrange(10**9)}" for _ in range(100)), "en"),
             (1_002, "".join(chr(rng.randrange(0x1200, 0x1300)) + " " for _ in range(200)), "sv")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row.doc_id: row for row in document_quality(spark, str(tmp_path)).collect()}
    assert {i for i, row in got.items() if not row.kept} == {1_001, 1_002}
    assert got[1_000].n_tokens >= got[0].n_tokens + 9
