"""Importance resampling against plain counting and sorting."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coverwise.llm import resampling
from coverwise.llm.resampling import resample_documents, span_checksums, text_features


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@settings(deadline=None)
@given(st.binary(min_size=1, max_size=400), st.data())
def test_checksums(data, pick):
    places = st.tuples(st.integers(0, len(data) - 1), st.integers(1, len(data))).filter(lambda span: span[0] < span[1])
    spans = pick.draw(st.lists(places, max_size=8))
    starts, ends = np.array(spans, int).reshape(-1, 2).T
    assert list(span_checksums(np.frombuffer(data, np.uint8), starts, ends)) == [zlib.crc32(data[a:b]) for a, b in spans]


@settings(deadline=None)
@given(st.lists(st.text(st.sampled_from("aB9é語 -\n"), max_size=30), max_size=6), st.sampled_from([(1, 1), (1, 2), (2, 3)]), st.sampled_from([20, 1 << 20]))
def test_features(texts, runs, size):
    before, resampling.SLICE_BYTES = resampling.SLICE_BYTES, size
    try:
        found, counted = Counter(), np.zeros(len(texts), int)
        for first, last, words, text, bucket in text_features(pa.array(["?", *texts], pa.binary())[1:], runs, 10_000):
            found.update(zip((text + first).tolist(), bucket.tolist()))
            counted[first:last] += words
    finally:
        resampling.SLICE_BYTES = before
    lists = [words_of(text) for text in texts]
    expected = Counter((i, zlib.crc32(" ".join(words[at:at + n]).encode()) % 10_000)
                       for i, words in enumerate(lists) for n in range(runs[0], runs[1] + 1) for at in range(len(words) - n + 1))
    assert found == expected and list(counted) == list(map(len, lists))


def plainly_resampled(docs, target):
    count = lambda texts: Counter(zlib.crc32(word.encode()) % 10_000 for text in texts for word in words_of(text))
    source, target = count(text for _, text in docs), count(target)
    s_all, t_all = sum(source.values()), sum(target.values())
    rows = []
    for i, text in docs:
        words = words_of(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
                 for b in (zlib.crc32(word.encode()) % 10_000 for word in words)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    drawn = {row[0]: rank for rank, row in enumerate(able[:10 * len(able) // 100], 1)}
    return {(*row, drawn.get(row[0])) for row in rows}


def test_resampled_documents(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = [rng.choice(["Sea", "sun", "été", "x1", "moon"]) + str(i) for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary[i % 3 * 100:], k=rng.randrange(10, 60)))) for i in range(900)]
    docs += [(1_000 + i, docs[4][1]) for i in range(400)]  # one text with a third of all rows
    docs += [(5_000, None), (5_001, ""), (5_002, "-- ?"), (5_003, "a" * 200_000), (5_004, "word " * 50_000)]
    target = [" ".join(vocabulary[:60]), None, " ".join(vocabulary[20:40])]
    spark.createDataFrame([(*row, 3) for row in docs], "doc_id long, text string, weight int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [tuple(row) for row in resample_documents(spark, str(tmp_path)).collect()]
    assert len(got) == len(docs) and set(got) == plainly_resampled(docs, target)


def test_no_documents(spark, tmp_path):
    for name, key in (("documents", "doc_id"), ("benchmark", "item_id")):
        spark.createDataFrame([], f"{key} long, text string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert resample_documents(spark, str(tmp_path)).count() == 0
