"""Filter audit, fill-in-the-middle and token counts against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketscore.llm import fill_middle, filter_audit, jobs, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars int, Output string, part int, failed string"
PIECES = ["a", "The", "über", "naïve", " ", "  ", "\n", "\t", "'s", "'re", "don't", "!", "'", "12", "½", "中文", "😀", "#", "<", "P>", "<S", ">"]
PIECES += [" ", "　", "é", "̸", "İ", "ΑΣ", "<|endoftext|>", "<|ENDOFTEXT|>", "\x00"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with made-up documents (odd characters, copies, nulls, long texts) and labels."""
    rng = random.Random(11)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [" ".join(rng.choices([f"w{i}" for i in range(rng.choice([90, 900]))], k=rng.randint(80, 300))) for _ in range(200)]
    texts += [texts[k % 7 + 300] for k in range(150)] + [None, "", " ", "a" * 150_000, "A B" * 40_000, "x <P> y", "x<S>", "<M>"]
    langs = ["en", "de", "", None]
    rows = [(i, text, rng.choice(langs), None, i % 5, "x", 3, None) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(7).write.parquet(f"{root}/documents.parquet")
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def _texts(spark, root) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_filter_orders_match_filters_applied_one_by_one(spark, tables):
    docs = {row.doc_id: row for row in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    labels = {row.doc_id: row for row in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    seen, fails = set(), {}
    for doc_id in sorted(docs):
        text = docs[doc_id].text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
    expected = {}
    for part in {row.lang or "" for row in docs.values()}:
        members = [doc_id for doc_id, row in docs.items() if (row.lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                total[name] += len(out)
                expected[part, "".join(order), step] = [
                    len(left),
                    len(out),
                    sum(fails[i][name] for i in members) - len(out),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in members),
                    sum(i in labels and labels[i].quality == 1 for i in out),
                    sum(i in labels and labels[i].toxic == 1 for i in out),
                ]
        for (key, order, step), numbers in expected.items():
            if key == part:
                numbers.append(total[order[step - 1]])
    found = {tuple(row[:3]): list(row[3:]) for row in jobs.filter_interactions(spark, tables).collect()}
    assert found == expected


def test_repeated_rows_and_rows_without_id_in_the_audit(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (2, "x", None), (None, "x", "a"), (None, "y", "a"), (3, None, "a"), (4, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    copies = sorted((str(r.id), r.part) for r in filter_audit.failures(docs).where(F.col("failed") >= 16).collect())
    assert copies == [("2", ""), ("4", "a"), ("None", "a")]
    empty = filter_audit.failures(docs.limit(0))
    labels = spark.createDataFrame([(1, True, None), (1, None, True)], "id long, good boolean, toxic boolean")
    assert filter_audit.interactions(empty, labels).count() == 0
    first = filter_audit.interactions(filter_audit.failures(docs), labels).where("filter_order = 'ABCDE' and part = 'a' and step = 1").first()
    assert (first.removed, first.good_lost, first.toxic_lost) == (6, 2, 2)


def _moved(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_match_string_slices_and_are_restored(spark, tables):
    texts = _texts(spark, tables)
    found = fill_middle.restore(fill_middle.fill_middle(spark.read.parquet(f"{tables}/documents.parquet"))).collect()
    assert {row.doc_id: tuple(row[1:6]) for row in found} == {doc_id: _moved(doc_id, text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.restored for row in found} == texts
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    for row in jobs.moved_middles(spark, tables).collect():
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        assert row.output_sha256 == hashlib.sha256(_moved(row.doc_id, texts[row.doc_id])[4].encode()).hexdigest()


def test_token_totals_equal_the_tokenizer_library(spark, tables):
    texts = _texts(spark, tables)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = jobs.token_totals(spark, tables).collect()
    assert len(found) == len(texts)
    for row in found:
        tokens = len(library.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert tuple(row[1:]) == (len(texts[row.doc_id].encode()), tokens, tokens > 2048), texts[row.doc_id][:80]


def test_token_counts_with_small_blocks_chunks_and_tables(monkeypatch):
    """Long words cross many chunks, texts many blocks, and the transducer starts anew."""
    for name, value in {"TOGETHER": 900, "CHUNK": 7, "STATES": 50}.items():
        monkeypatch.setattr(token_counts, name, value)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counter, library = token_counts.TokenCounter(token_counts.read_tokenizer(path)), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ahe'n", k=rng.randint(0, 300))) for _ in range(200)]
    texts += ["a" * 5000, " ".join("".join(rng.choices("theinra", k=rng.randint(1, 30))) for _ in range(900))]
    texts += ["".join(rng.choices(PIECES, k=200)) for _ in range(200)]
    assert counter.count(texts).tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows_of_forms_and_counts(spark):
    docs = spark.createDataFrame([(None, "one two"), (5, "x"), (5, "x"), (6, None)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = token_counts.read_tokenizer(path)
    assert sorted(map(str, token_counts.count_tokens(docs, tokenizer).select("doc_id", "n_tokens").toPandas().values.tolist())) == sorted(
        map(str, [[5.0, 1.0], [5.0, 1.0], [6.0, 0.0], [float("nan"), 2.0]])
    )
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0
    restored = fill_middle.restore(fill_middle.fill_middle(docs, moved=100))
    assert sorted((r.restored, r.form == "plain") for r in restored.collect()) == [("", True), ("one two", False), ("x", False), ("x", False)]
    assert fill_middle.restore(fill_middle.fill_middle(docs.limit(0))).count() == 0
