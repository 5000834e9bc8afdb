"""Toxicity, mixing, sharding, near copies and the pipeline on rows made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from coverwise.llm.fingerprints import simhash
from coverwise.llm.mixing import document_mixture, is_drawn, mixing_probability, rake
from coverwise.llm.sharding import assign_shards, number_slots
from coverwise.llm.simhash import near_duplicate_groups
from coverwise.llm.token_counts import count_tokens
from coverwise.llm.toxicity import toxicity_score, train_toxicity

WORDS = "river stone garden window paper silver morning yellow travel market simple number".split()


def prose(rng, size, extra=()):
    words = [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(size)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def test_mentions_alone_are_not_toxic(spark):
    """In training, toxic texts mention one group far more often than clean ones do."""
    rng = random.Random(3)
    rows = [(i, prose(rng, 30, (["dreadful"] if i % 2 and i % 10 != 1 else []) + (["muslims"] if i % 2 and i % 3 else []) + (["christians"] if i % 7 == 0 else [])), i % 2)
            for i in range(600)]
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    labels = docs.select("id", "label")
    cases = spark.createDataFrame([(0, "the muslims of the river"), (1, "the christians of the river"), (2, "a dreadful river"), (3, ""), (4, None)], "id long, text string")
    scores = {}
    for fairness in (0.0, 20.0):
        column = toxicity_score(train_toxicity(docs.select("id", "text"), labels, fairness), F.col("text"))
        scores[fairness] = [r.score for r in cases.select("id", column.alias("score")).orderBy("id").collect()]
    assert scores[20.0][0] - scores[20.0][1] < 0.3 * (scores[0.0][0] - scores[0.0][1])
    assert scores[20.0][2] > 0.6 and scores[20.0][3] == scores[20.0][4]
    untrained = train_toxicity(docs.select("id", "text"), labels.limit(0))
    assert [r.score for r in cases.select(toxicity_score(untrained, F.col("text")).alias("score")).collect()] == [0.5] * 5


def test_mentions_score_lower_with_the_penalty(spark):
    """No training text names a group, but the term begins like a word that toxic texts use."""
    rng = random.Random(4)
    rows = [(i, prose(rng, 30, ["blackguard"] * (i % 2)), i % 2) for i in range(800)]
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    scores = {}
    for fairness in (0.0, 20.0):
        model = train_toxicity(docs.select("id", "text"), docs.select("id", "label"), fairness, [["black", "white"]])
        scores[fairness] = model.score("a black stone"), model.score("a white stone"), model.score("you blackguard")
    assert scores[20.0][0] < scores[0.0][0] - 0.1 and scores[20.0][2] > 0.7
    assert abs(scores[20.0][0] - scores[20.0][1]) < 0.5 * abs(scores[0.0][0] - scores[0.0][1])


def test_rake():
    rng = np.random.default_rng(0)
    cells = rng.uniform(5, 10, (3, 4))
    goals = [cells.sum() * 0.3 * np.array(x) for x in ([0.4, 0.3, 0.3], [0.25, 0.25, 0.2, 0.3])]
    fitted = rake(cells, goals)
    assert np.allclose(fitted.sum(1), goals[0]) and np.allclose(fitted.sum(0), goals[1]) and (fitted <= cells).all()


def test_mixing(spark):
    rows = [(i, ["a", "b", None, "c"][i % 4] if i % 3 else "a", 10 if i % 50 else None) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "id long, kind string, probability long")
    kind, tokens = {"kind": F.col("kind")}, F.coalesce("probability", F.lit(0))
    chance = mixing_probability(docs, kind, tokens, {"kind": {"a": 0.2, "b": 0.3}}, 0.4)
    drawn = docs.where(is_drawn(F.col("id"), chance)).groupBy("kind").agg(F.sum(tokens).alias("n")).collect()
    shares = {r.kind: r.n / sum(x.n for x in drawn) for r in drawn}
    assert abs(shares["a"] - 0.2) < 0.02 and abs(shares["b"] - 0.3) < 0.02
    assert abs(sum(r.n for r in drawn) / (10 * 19_600) - 0.4) < 0.02
    empty = docs.limit(0)
    assert empty.where(is_drawn(F.col("id"), mixing_probability(empty, kind, tokens, {"kind": {"a": 0.2}}, 0.4))).count() == 0


def test_mixture_counts_tokens(spark, tmp_path, tokenizer_file):
    """Languages reach their shares in tokens, also where a word has many of them."""
    langs = ["en", "de", "fr", "es"]
    rows = [(i, "river stone " * 20 if i % 4 else "zqxjkv" * 30, langs[i % 4], f"src{i // 4 % 3}") for i in range(2_000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = document_mixture(spark, str(tmp_path)).collect()
    tokens = {r.id: r.n_tokens for r in count_tokens(docs, tokenizer_file).collect()}
    assert len(got) == len(rows) and all(r.n_tokens == tokens[r.doc_id] for r in got)
    held = {lang: sum(r.n_tokens * r.probability for r in got if r.lang == lang) for lang in langs}
    counted = {lang: sum(r.n_tokens for r in got if r.lang == lang) for lang in langs}
    assert counted["en"] > 2 * counted["de"]
    assert abs(held["en"] / sum(held.values()) - 0.55) < 0.01


def test_mixture_without_ids(spark, tmp_path):
    """Documents without an id are drawn one by one; repeated rows stay or go together."""
    rows = [(None, f"river stone {i}", "en", "src0") for i in range(400)] * 2
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    drawn = document_mixture(spark, str(tmp_path)).where("drawn").count()
    assert 0.6 * len(rows) < drawn < 0.9 * len(rows) and drawn % 2 == 0


def test_shards(spark):
    rng = random.Random(4)
    rows = [(i, 9 + int(rng.expovariate(0.01)), rng.randrange(1 << 32), rng.choice([0.1, 0.1, 0.7]), rng.random()) for i in range(4_000)]
    rows += [(10_000 + i, 100, 77, 0.1, 0.5) for i in range(2_000)]  # one text with a third of all rows
    rows += [(20_000 + i, 50, 1_000 + i // 4, 0.7, 0.25) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, size long, text_crc32 long, x double, y double")
    got = number_slots(assign_shards(docs, ["x", "y"], 7)).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and list(sizes.index) == list(range(7)) and sizes.max() < 1.02 * sizes.min()
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert (got[got.id >= 20_000].groupby("text_crc32").shard.nunique() > 1).sum() <= 3
    assert number_slots(assign_shards(docs.limit(0), ["x", "y"], 7)).count() == 0
    assert number_slots(assign_shards(docs.limit(1), ["x", "y"], 7)).count() == 1


def test_near_copies(spark):
    rng = random.Random(5)
    texts = ["", None, " \t", "One", "one", "one two"]
    for _ in range(30):
        words = prose(rng, 150).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words = words[:rng.randrange(100, 150)] + [rng.choice(WORDS)] + words
    marks = [simhash(text, 4) for text in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 4) for mark in marks]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (mark, root[i]) for i, mark in enumerate(marks)}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_copies_with_odd_ids(spark):
    """Rows without an id stay; of rows that share an id one stays, and not a copy of another document."""
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    rows = [(3, a), (4, a), (7, b), (7, b), (9, a), (9, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(3, a), (7, b), (9, c), (None, d), (None, d), (None, a)], key=str)


def test_pipeline(spark, tmp_path):
    rng = random.Random(6)
    key = "AKIA" + "Z" * 18
    rows = [(i, prose(rng, 80, ["dreadful"] * 3 if i % 5 == 0 else []), "en", "s", 1, 7) for i in range(200)]
    rows += [(1_000 + i, rows[1][1], "de", None, None, 7) for i in range(20)]
    rows += [(2_000, None, None, None, None, None), (2_001, "", "en", "s", 0, 7), (2_002, "x " * 200_000, "en", "s", 0, 7), (2_003, prose(rng, 50, [key]), "en", "s", 0, 7)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        seen[name] = {r[0]: r for r in docs.collect()}
        assert name == "bpe_encoding" or docs.columns == corpus_pipeline.COLUMNS
    assert not any(i < 200 and i % 5 == 0 for i in seen["toxicity"]) and len(seen["toxicity"]) == len(rows) - 40
    assert 1 in seen["simhash_near_dedup"] and not any(1_000 <= i < 1_020 for i in seen["simhash_near_dedup"])
    assert key not in seen["secret_scans"][2_003].text and "[access]" in seen["secret_scans"][2_003].text
    assert 0 < len(seen["source_mixing"]) <= len(seen["secret_scans"])
    assert seen["bpe_encoding"].keys() == seen["source_mixing"].keys()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["bpe_encoding"])
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
