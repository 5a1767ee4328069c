from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, sentence_spans, token_totals


def removed_by_hand(rows):
    """Walk the corpus in order of id and drop every span that was seen before."""
    seen = {}
    for doc, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        gone = set()
        for start, end, value in sentence_spans.spans(text):
            if seen.setdefault(value, (doc, start)) != (doc, start):
                gone.update(range(start, end))
        yield doc, "".join(c for k, c in enumerate(text) if k not in gone)


def test_spans_are_removed_as_by_hand(spark, odd_docs, documents, no_docs):
    for docs in (odd_docs, documents):
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        got = sentence_spans.remove_repeated_spans(spark, docs)
        assert got.columns == [*docs.columns, "n_removed"]
        texts = {r["doc_id"]: r["text"] for r in got.collect()}
        assert len(texts) == len(rows)
        assert {d: t for d, t in texts.items() if t is not None} == dict(removed_by_hand(rows))
    assert sentence_spans.remove_repeated_spans(spark, no_docs).count() == 0


def test_a_shared_passage_stays_once(spark):
    """Invented passage of over 50 words in two documents."""
    passage = " ".join(f"Sentence number {k} has some ten words that are all invented." for k in range(6))
    docs = spark.createDataFrame([(1, f"One begins. {passage} One ends."), (2, f"Two begins here.\n{passage}\nTwo ends.")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in sentence_spans.remove_repeated_spans(spark, docs).collect()}
    assert got == {1: f"One begins. {passage} One ends.", 2: "Two begins here.\nTwo ends."}


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_totals_follow_signed_batches_and_ignore_repeats(spark, tmp_path, vocabulary, odd_docs, no_docs):
    import tiktoken

    encoding = tiktoken.Encoding("t", pat_str=token_totals.SPLIT, mergeable_ranks=token_totals.read_ranks(vocabulary), special_tokens={})
    store = str(tmp_path / "store")
    rows = odd_docs.select("source", "lang", "text", "doc_id").collect()
    commit = lambda batch, changes: token_totals.commit(spark, store, batch, changes, vocabulary, "v1")
    assert token_totals.totals(spark, store).count() == 0
    assert commit("insert", odd_docs.withColumn("sign", F.lit(1)))
    assert not commit("insert", odd_docs.withColumn("sign", F.lit(1)))
    revised = odd_docs.where("doc_id >= 30").select("source", "lang", "text")
    assert commit("revise", revised.withColumn("sign", F.lit(-1)).union(revised.withColumn("text", F.lit("new text")).withColumn("sign", F.lit(1))))
    assert commit("delete", odd_docs.where("doc_id = 0").withColumn("sign", F.lit(-1)))
    assert commit("nothing", no_docs.withColumn("sign", F.lit(1)))
    # Sums of an attempt that never reached the log don't count.
    spark.createDataFrame([("a", "en", "v1", 5, 5, "insert", "broken")], token_totals.SUMS).write.mode("append").parquet(f"{store}/sums")
    docs, tokens = Counter(), Counter()
    for r in rows:
        if r["doc_id"]:
            docs[r["source"], r["lang"]] += 1
            tokens[r["source"], r["lang"]] += len(encoding.encode_ordinary("new text" if r["doc_id"] >= 30 else r["text"] or ""))
    got = {(r["source"], r["lang"]): (r["docs"], r["tokens"]) for r in token_totals.totals(spark, store).collect()}
    assert got == {k: (docs[k], tokens[k]) for k in docs}


def test_long_texts_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(token_totals, "PIECE_CHARS", 10)
    text = "ab cd  efg\n\nhi jklmnopqrstuvwxyz and more"
    parts = list(token_totals.pieces(text))
    assert "".join(parts) == text and len(parts) > 3


def test_held_out_languages_are_right(documents):
    docs = documents.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = language.identify(docs, language.fit(docs.where("not held_out"))).where("held_out")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_mixed_text_has_spans_and_scripts_narrow(spark, odd_docs, no_docs):
    """Invented labelled texts in three languages, one of them in another script."""
    en, fr, ru = "the water and this house with that", "les eaux dans une maison avec cette", "это дом и вода там где они"
    model = language.fit(spark.createDataFrame([(en, "en"), (fr, "fr"), (ru, "ru"), (None, "en"), ("x", None)], "text string, lang string"))
    texts = [f"{en} {en} {fr} {fr} {fr}", "вода", "123 ...", None, "", "漢字"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert [(s["lang"], s["n_words"]) for s in got[0]["spans"]] == [("en", 14), ("fr", 21)]
    assert got[0]["lang_pred"] == "fr" and 0.5 < got[0]["score"] < 0.8
    assert got[1]["lang_pred"] == "ru"
    assert [got[k]["lang_pred"] for k in (2, 3, 4)] == ["und"] * 3
    assert got[5]["lang_pred"] in model.languages
    assert language.identify(odd_docs, model).count() == odd_docs.count()
    assert language.identify(no_docs, model).count() == 0
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.fit(no_docs)).collect()} == {"und"}


def test_rare_languages_are_learned_and_copies_count_once(spark):
    """Invented texts: 3,000 in one language and 5 in another script."""
    rows = [(f"the water and this house number {k}", "en") for k in range(3000)] + [(f"это дом и вода там {k}", "ru") for k in range(5)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit(docs, 50)
    assert language.identify(docs.where("lang = 'ru'"), model).where("lang_pred != 'ru'").isEmpty()
    copies = docs.where("text like '%7'").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("_copy")
    assert (language.fit(docs.union(copies), 50).scores == model.scores).all()


def test_more_than_127_languages(spark):
    """Invented languages, each with words of its own."""
    word = lambda k, n: "".join(chr(97 + (k * 7919 + n * 104729) // 26**j % 26) for j in range(5)) + chr(97 + k % 26) + chr(97 + k // 26)
    rows = [(k, " ".join(word(k, n) for n in range(12)), f"l{k:03}") for k in range(130)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert language.identify(docs, language.fit(docs)).where("lang_pred != lang or score < 1").isEmpty()


def test_viterbi_against_all_labellings():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    first = np.array([0, 0, 5, 6, 12])
    scores = rng.normal(0, 2, (12, 3)).astype(np.float32)
    got = language.viterbi(scores, first, penalty=1.5)
    value = lambda s, path: sum(s[k, p] for k, p in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(first, first[1:]):
        best = max(value(scores[a:b], p) for p in itertools.product(range(3), repeat=int(b - a)))
        assert value(scores[a:b], got[a:b]) == pytest.approx(best, abs=1e-4)
