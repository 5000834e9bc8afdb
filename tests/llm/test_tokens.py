"""Token counts and byte-pair coding against the tokenizers library."""

import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverwise.llm.bpe import BytePairCodec, encode_and_decode
from coverwise.llm.token_counts import TokenCounter, count_tokens, safe_parts

# Made up for these tests: white space of every kind, contractions, marks of
# special tokens, words without breaks.
ODD = ["", " ", "a\t  b", "$\x1c $", "$\x1c", "it's  we'll 'd", "x<|endoftext|> y <|endoftext|>", "　a　 b", "ab" * 3000,
       "é́ 日本語 12٣ ½", "a \n\n b\r\n\tc  ", "<|endof text|>", "🙂🙂 ok"]
TEXTS = st.text(st.sampled_from(" \n\t\r\x0b\x1c\x1f\x85\xa0 ab'sé$1½٣日🙂<|>"), max_size=40)


@pytest.fixture(scope="module")
def tools(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    return Tokenizer.from_file(tokenizer_file), TokenCounter(spec), BytePairCodec(spec)


def unpack(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_odd_texts(tools):
    library, counter, codec = tools
    expected = [library.encode(text, add_special_tokens=False).ids for text in ODD]
    assert counter.count(ODD) == [len(ids) for ids in expected]
    assert [unpack(codec.encode(text)) for text in ODD] == expected
    assert [codec.decode(codec.encode(text)) for text in ODD] == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_endless_white_space(tools):
    library, counter, _ = tools
    for text in (" " * 700_000, "a" + "\n" * 700_000 + "b"):
        assert counter.count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_any_text(tools, text):
    library, counter, codec = tools
    ids = library.encode(text, add_special_tokens=False).ids
    assert counter.count([text]) == [len(ids)]
    assert unpack(codec.encode(text)) == ids
    assert "".join(safe_parts(text, 3)) == text
    assert sum(counter.count(list(safe_parts(text, 3)))) == len(ids)


def test_tables(spark, tools, tokenizer_file):
    library = tools[0]
    rows = [(i, text, i) for i, text in enumerate([*ODD, None, ODD[5]])] + [(5, ODD[5], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = sorted((r.id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_file).collect())
    assert got == sorted((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    coded = {r.id: r for r in encode_and_decode(docs, tokenizer_file, batch_chars=10).collect()}
    assert all(coded[i].decoded == (t or "") for i, t, _ in rows)
    assert hashlib.sha256(bytes(coded[5].token_ids)).hexdigest()
    assert count_tokens(docs.limit(0), tokenizer_file).count() == encode_and_decode(docs.limit(0), tokenizer_file).count() == 0
