from __future__ import annotations

import tracemalloc
from collections import Counter

import pyarrow as pa

from ledgerline.llm import repeated_strings
from ledgerline.llm.repeated_strings import LENGTH, remove_repeated_strings


def brute_force(rows):
    data = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(b[i : i + LENGTH] for _, b in data for i in range(len(b) - LENGTH + 1))
    for d, b in data:
        gone = bytearray(len(b) + 1)
        upto = 0
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i : i + LENGTH]] > 1:
                upto_new = i + LENGTH
                gone[max(upto, i) : upto_new] = b"\1" * (upto_new - max(upto, i))
                upto = upto_new
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(b)))
        yield d, len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)


def check(spark, docs):
    got = remove_repeated_strings(spark, docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    want = sorted(brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()]))
    assert sorted((*tuple(r)[:4], bytes(r["kept"])) for r in got) == want


def test_odd_texts(spark, odd_docs, no_docs):
    check(spark, odd_docs)
    check(spark, no_docs)


def test_edges_of_200_bytes(spark):
    """Invented strings that share 199, 200 and 201 bytes, at many offsets, and one that overlaps itself."""
    shared = "".join(chr(97 + (k * k * 7 + k // 3) % 26) for k in range(230))
    texts = [f"{'<' * k}{shared[a : a + n]}{k}>" for k, (a, n) in enumerate([(0, 199), (0, 200), (3, 201), (29, 201), (30, 199), (10, 205)])]
    texts += ["z" * 200, "q" * 201, "ab" * 100 + "a", "ab" * 101]
    check(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_corpus(spark, documents):
    check(spark, documents)


def test_a_common_line_does_not_fill_one_task(spark, monkeypatch):
    """Invented line of 150 bytes in 60 texts with other text around it, some of which is shared."""
    compare = repeated_strings._compare

    def compare_few(batches):
        batches = list(batches)
        assert max(Counter(a for b in batches for a in b.column("anchor").to_pylist()).values(), default=0) <= 20
        yield from compare(iter(batches))

    monkeypatch.setattr(repeated_strings, "_compare", compare_few)
    monkeypatch.setattr(repeated_strings, "TASK_RUNS", 20, raising=False)
    line = "".join(chr(97 + (k * k * 7 + k // 3) % 26) for k in range(150))
    texts = [f"{k:03}" * 40 + line + f"{k // 2:03}" * 40 for k in range(60)]
    check(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_rows_of_a_common_line_grow_with_its_texts(spark, monkeypatch):
    """Invented line of 150 bytes in 300 texts, each with other text around it. Its strings aren't listed one by one."""
    stored, materialize = {}, repeated_strings.materialize

    def count(spark, table, name):
        table = materialize(spark, table, name)
        stored.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(repeated_strings, "materialize", count)
    monkeypatch.setattr(repeated_strings, "TASK_RUNS", 20)
    line = "".join(chr(97 + (k * k * 7 + k // 3) % 26) for k in range(150))
    texts = [f"{k:03}" * 40 + line + f"{k // 2:03}" * 40 for k in range(300)]
    check(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(stored) > 4 and max(map(max, stored.values())) == stored["runs"][0]


def test_halving_until_whole_strings(spark, monkeypatch):
    """Invented passages of 180 to 260 bytes that many texts share in part, so that long anchors are common too."""
    monkeypatch.setattr(repeated_strings, "TASK_RUNS", 2)
    line = "".join(chr(97 + (k * k * 7 + k // 3) % 26) for k in range(260))
    texts = [f"{k:02}" * (k % 9) + line[k % 31 : 260 - k * 7 % 43] + f"{k % 5}" * (k % 13 * 20) for k in range(90)] + ["ab" * 150, "ab" * 151 + "c", None, line]
    check(spark, spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string"))


def test_memory_does_not_grow_with_the_partition():
    """A partition of 40 MB in 20 batches: what is compared at once stays small, and no anchor is divided."""
    batches = [pa.record_batch({"anchor": [(k * 8000 + i) // 7 for i in range(8000)], "part": [b"x" * 250] * 8000}) for k in range(20)]
    groups = list(repeated_strings._whole_anchors(iter(batches)))
    assert max(sum(b.nbytes for b in g) for g in groups) < 1.2 * repeated_strings.HELD_BYTES
    anchors = [{a for b in g for a in b.column("anchor").to_pylist()} for g in groups]
    assert sum(map(len, anchors)) == len(set().union(*anchors)) and sum(len(b) for g in groups for b in g) == 160_000


def test_sampling_needs_little_memory():
    """One invented text of 8 MB, of which only a part is worked on at once."""
    text = pa.array(["".join(chr(97 + (k * k) % 23) for k in range(1 << 16)) * 128])
    chunk = next(repeated_strings.W.chunks(text))
    for _ in repeated_strings.sample(chunk):
        break
    tracemalloc.start()
    total = sum(int(n.sum()) for _, _, n, _, _ in repeated_strings.sample(chunk))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == len(chunk.data) - LENGTH + 1
    assert peak < 40 << 20


def test_listing_strings_needs_little_memory():
    """Invented parts of 2 MB, whose strings are listed a part at a time."""
    n = 8000
    batch = pa.record_batch({"doc": range(n), "start": pa.array([0] * n, pa.int32()), "part": [b"x" * 250] * n})
    next(repeated_strings._strings(iter([batch])))
    tracemalloc.start()
    total = sum(len(value) for _, _, value in repeated_strings._strings(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total == n * (250 - LENGTH + 1)
    assert peak < 20 << 20
