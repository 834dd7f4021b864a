"""The corpus operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from basketscore.llm import byte_bpe, chats, exact_dedup, mixing, neighbours, quality, secrets, simhash, toxicity, urls

DOCS = "doc_id long, text string, source string, kept string, Size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near-copies, nulls, empty and very long texts, repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    long = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    rows = [(i, text, f"s{i % 3}", "x", 1) for i, text in enumerate(long)]
    rows += [(100 + i, long[0] + " " * i, "s0", None, None) for i in range(30)]
    rows += [(200 + i, long[1].replace("w7 ", f"v{i} ", 1), None, "y", 2) for i in range(30)]
    rows += [(300, None, "s1", None, None), (301, "", None, None, None), (302, " \n\t", "s1", "x", 1)]
    rows += [(303, "a" * 200_000, "s2", "x", 1), (304, "Hello  World", "s2", "x", 1), (304, "Hello  World", "s2", "x", 1)]
    rows += [(None, "no id here", "s2", "x", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_exact_duplicates_match_a_plain_grouping(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        groups["".join((row.text or "").split())].append((-len(row.text or ""), row.doc_id is None, row.doc_id))
    expected = Counter(
        (doc_id, min(members)[2], len(members), hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items()
        for *_, doc_id in members
    )
    found = exact_dedup.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


@pytest.mark.parametrize("bucket", [1, 256])
def test_near_duplicates_match_all_comparisons(docs, bucket):
    rows = [(r.doc_id, simhash.fingerprint(r.text or "")) for r in docs.collect()]
    root = {value: value for _, value in rows}

    def find(value):
        while root[value] != value:
            value = root[value]
        return value

    for a in list(root):
        for b in list(root):
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    smallest = {}
    for doc_id, value in rows:
        if doc_id is not None:
            smallest[find(value)] = min(doc_id, smallest.get(find(value), doc_id))
    expected = Counter((doc_id, f"{value:016x}", smallest.get(find(value))) for doc_id, value in rows)
    assert Counter(map(tuple, simhash.near_duplicates(docs, bucket=bucket).collect())) == expected


def test_one_document_of_each_group_stays_whatever_ids_rows_share(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=300)) for _ in range(5)]
    near = texts[0].rsplit(" ", 1)[0] + " other"
    assert (simhash.fingerprint(near) ^ simhash.fingerprint(texts[0])).bit_count() <= 3
    # Id 7 stands for a near-copy of document 1 and for a text of its own; some rows have no id.
    rows = [(1, texts[0]), (7, near), (7, texts[1]), (7, texts[1]), (8, texts[2]), (9, texts[2]), (None, texts[0]), (None, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, fingerprint string, judged_id int").repartition(3)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    kept = [(1, texts[0]), (7, texts[1]), (8, texts[2]), (None, texts[3])]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(kept)
    unique = docs.where("doc_id in (1, 8, 9)")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(unique).collect()) == [1, 8]


def test_fingerprint_of_few_words():
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One TWO") == simhash.fingerprint("one\ttwo") != 0


def test_tokens_equal_the_tokenizer_library(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.rank_table(ranks), special_tokens={}
    )
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(found) == docs.count()
    for row in found:
        assert row.tokens == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded.decode() == texts[row.doc_id]


def test_a_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken, targets = Counter(), {}
    for row in rows:
        taken[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.target
        assert 0 <= row.taken <= 3 * row["size"] and row.target <= 3 * row.source_size
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(2)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_longest_chats(spark):
    # Made-up chat turns.
    rows = [(1, 0, "u", "a"), (2, 0, "u", "a"), (2, 1, "b", "x"), (3, 0, "u", "a"), (3, 1, "b", "<|u|>"), (4, 0, "u", "a")]
    rows += [(4, 1, "b", "<|u|>"), (4, 1, "b", "<|u|>"), (5, None, None, None), (None, 0, "u", "z")]
    found = chats.longest_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, found)) == [
        (2, 2, 1, "<|u|>\na\n<|b|>\nx\n"),
        (3, 2, 2, "<|u|>\na\n<|b|>\n< |u|>\n"),
        (5, 1, 1, "<|unknown|>\n\n"),
    ]


def test_url_rules_and_models(spark):
    rows = [(i, f"https://good{i}.com/news/{i}") for i in range(60)] + [(100 + i, f"http://x{i}.net/es/casino{i}") for i in range(60)]
    rows += [(200, "https://WWW.Example.com/en/1?q"), (201, "http://a.example.com/en/"), (202, None), (203, "no scheme")]
    rows += [(204, "http://x.org/es/casino1"), (205, "http://good.org/news/1"), (205, "http://good.org/news/1")]
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string")).collect()
    by_id = {r.page_id: r for r in found}
    assert len(found) == len(rows)
    assert by_id[200][1:5] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert by_id[201][3:5] == ("example.com/en/", "block")
    assert by_id[202][1:4] == by_id[203][1:4] == ("", "", None)
    assert (by_id[204].verdict, by_id[205].verdict) == ("block", "allow")


def test_nearest_vectors_reach_the_exact_ones(spark):
    points = np.random.default_rng(3).normal(size=(600, 16))
    points[300:400] = points[300]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (None, [1.0] * 16)]
    found = neighbours.nearest(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, shard=250
    ).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = np.round(unit @ unit[query], 9)
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores))[:5]
        hits += len({int(b) for b in best} & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 60 and hits >= 54


@pytest.mark.parametrize("kind", ["double", "float"])
def test_scaled_copies_of_a_vector_are_all_reached(spark, kind):
    points = np.random.default_rng(4).normal(size=(400, 16))
    points[100:300] = points[100] * np.linspace(0.1, 30, 200)[:, None]
    points = points.astype(np.float32 if kind == "float" else float).astype(float)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = neighbours.nearest(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"), F.col("vec_id") == 250).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    scores = np.round(unit @ unit[250], 12)
    scores[250] = -2
    best = np.lexsort((np.arange(400), -scores))[:5]
    found = sorted(found, key=lambda r: r.rank)
    assert np.allclose([r.score for r in found], scores[best], atol=1e-12, rtol=0)
    assert kind == "float" or [r.vec_id for r in found] == [100, 101, 102, 103, 104]


def test_secrets_in_text(spark):
    # Made-up credentials and numbers.
    rows = [(i, f'set token = "{hashlib.sha1(str(i).encode()).hexdigest()}" now', "src") for i in range(40)]
    rows += [(100 + i, f"card {4000_0000_0000_0000 + i * 977} paid", None) for i in range(40)] + [(200, None, None), (201, "", "a")]
    found = secrets.scan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 80 and all(r.secret == (r.doc_id < 100) for r in found)


def test_short_and_named_secrets(spark):
    # Made-up credentials.
    key = hashlib.sha1(b"x").hexdigest()
    texts = {
        'password = "Tr0ub4dor&3"': "Tr0ub4dor&3",
        "passphrase: 'correct horse battery'": "correct horse battery",
        "postgres://app:p.w!d@db:5432/shop": "p.w!d",
        f"?api_key={key}&user=1": key,
        f"my_secret_token_2024={key}": key,
        'secret = "c2VjcmV0IHZhbHVlMTIz=="': "c2VjcmV0IHZhbHVlMTIz==",
        "password=" + "a!" * 100_000: "a!" * 100_000,
    }
    rows = [(i, text, "src") for i, text in enumerate(texts)] + [(100 + i, f"card {4000_0000_0000_0000 + i}", "src") for i in range(9)]
    data = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for part in (data, data.where("doc_id != 2 and doc_id < 3 or doc_id >= 100")):
        found = secrets.scan(part).collect()
        secret = {(r.doc_id, r.value) for r in found if r.secret}
        ids = {r.doc_id for r in found if r.doc_id < 100}
        assert secret >= {(i, value) for i, value in enumerate(texts.values()) if i in ids}
        assert len(ids) == part.where("doc_id < 100").count() and not any(i >= 100 for i, _ in secret)


def test_quality_and_toxicity_on_held_out_documents(spark):
    # Made-up documents: shouted ones are bad, and those with the made-up insult are toxic.
    rng = random.Random(1)
    words = ["tree", "river", "stone", "house", "light", "bread", "green", "small", "walks", "under"]
    rows = []
    for i in range(400):
        text = ". ".join(" ".join(rng.choices(words, k=8)) for _ in range(6))
        text = text.replace("tree", "grumblehead", 2) if i % 4 == 0 else text
        rows.append((i, "!! ".join(text.upper().split()) if i % 5 == 0 else text, int(i % 5 > 0), int(i % 4 == 0 and "grumble" in text)))
    rows += [(900, None, None, None), (901, "", None, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    learn = data.where("doc_id % 3 > 0")
    good = quality.score(data, learn.select("doc_id", F.col("good").alias("label"))).toPandas().set_index("doc_id")["score"]
    toxic = toxicity.score(data, toxicity.fit(data, learn.select("doc_id", F.col("toxic").alias("label"))))
    toxic = toxic.toPandas().set_index("doc_id")
    held = [r for r in rows if r[0] % 3 == 0 and r[2] is not None]
    assert np.mean([(good[r[0]] >= 0.5) == bool(r[2]) for r in held]) > 0.95
    assert np.mean([(toxic["score"][r[0]] >= 0.3) == bool(r[3]) for r in held]) > 0.95
    assert toxic["score"][901] == 0 and 0 <= good[901] <= 1


def test_length_makes_no_text_toxic():
    # Made-up documents with a made-up insult; a tenth of the labels is wrong.
    texts = [f"The river runs. The {'grumblehead' if i % 4 == 0 else 'tree'} walks. Bread is green." for i in range(400)]
    weights = toxicity.train(texts, [int((i % 4 == 0) != (i % 10 == 3)) for i in range(400)])
    clean = "The river runs under the tree.\n" * 100_000
    for scorer in (toxicity.Scorer(weights), toxicity.Scorer(toxicity.train([], []))):
        assert scorer.score(clean) == (0, [])
    value, offending = toxicity.Scorer(weights).score(clean + "A grumblehead walks.")
    assert value >= 0.3 and [start for start, _ in offending] in ([], [len(clean)])


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert quality.score(none, labels).count() == 0
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0
    assert secrets.scan(none).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert chats.longest_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).count() == 0
