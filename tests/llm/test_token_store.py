"""The token store, vector whitening and tokenizer alignment against plain computations on small rows."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tunetap.llm import token_store, tokenizer_alignment, whitening
from tunetap.llm.token_store import PerfectHash
from tunetap.llm.vocabularies import tokenizer_file, word_encoder

WORDS = tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Random strings, made up for the test, with odd white space, scripts and special tokens' strings."""
    rng = random.Random(5)
    parts = ["The ", "cat", "s", "'ll", " ", "\n", "\t", "\x85", "\x1c", " ", "é", "é", "ΣΑΣ", "中文", "😀", "12", "##", "<|endoftext|>",
             "<s>", "<0x41>", "aaaa", "ing", "\x00", "-----", " ", " "]
    return [None, "", " ", "a" * 3000, "long text " * 3000, "a ▁ b", *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200))]


def test_slots_are_minimal_and_perfect():
    values = np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64)
    index = PerfectHash.build(values)
    assert sorted(index.slots(values)) == list(range(len(values)))
    assert len(index.bits) * 64 < 6 * len(values)
    assert len(PerfectHash.build(values[:0]).slots(values[:3])) == 3


@pytest.mark.parametrize("kind", ["long", "string"])
def test_stored_ids_are_found_again(spark, scratch_dir, texts, kind, monkeypatch):
    monkeypatch.setattr(token_store, "INDEX_KEYS", 50)
    library = Tokenizer.from_file(WORDS)
    library.encode_special_tokens = True
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    keys = [None if i in (3, 9) else 7 if i in (7, 8) else 3 * i - 90 for i in range(len(texts))]  # no key twice, one key twice
    rows = [(k if k is None or kind == "long" else f"{k:+06d}", t, i) for i, (k, t) in enumerate(zip(keys, texts, strict=True))]
    table = spark.createDataFrame(rows, f"doc_id {kind}, text string, ids int").repartition(4)
    store = token_store.write_store(table, lambda: word_encoder(WORDS, 1), f"file://{scratch_dir}/store-{kind}", 49_408)
    asked = table.select("doc_id").distinct()
    unknown = spark.createDataFrame([(None if kind == "long" else "x",), (10**9 if kind == "long" else "y",)], f"doc_id {kind}").where("doc_id is not null")
    found = store.find(asked.union(unknown), "doc_id").collect()
    want = sorted((("" if r[0] is None else r[0]) if kind == "string" else (-(10**6) if r[0] is None else r[0]), own) for r, own in zip(rows, ids, strict=True))
    got = sorted(((("" if kind == "string" else -(10**6)) if r["doc_id"] is None else r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in found)
    assert got == want
    at = 0
    for r in sorted(found, key=lambda r: r["start"]):  # ascending keys, without a gap
        assert r["start"] == at
        at += r["n_tokens"]
    ordered = [r["doc_id"] for r in sorted(found, key=lambda r: r["start"])]
    assert ordered[:2] == [None, None] and ordered[2:] == sorted(ordered[2:])
    assert store.shards().agg({"tokens": "sum"}).first()[0] == at


def test_an_empty_store(spark, scratch_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    store = token_store.write_store(none, lambda: word_encoder(WORDS, 1), f"file://{scratch_dir}/none")
    assert store.find(spark.range(3).withColumnRenamed("id", "doc_id"), "doc_id").count() == 0


def test_forgotten_words_are_encoded_again(texts):
    often, never = word_encoder(WORDS, 1), word_encoder(WORDS, 1, remembered=0)
    given = [(t or "").encode() for t in texts] + ["Ab.c,'s 'Sx a's» d»,f é,g (h)i5*6½ º ª. ʰ; ǅ!".encode()]
    assert often(given) == [never([t])[0] for t in given]
    library = Tokenizer.from_file(WORDS)
    assert np.frombuffer(often(given)[-1], "<u4").tolist() == [*library.encode(given[-1].decode(), add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), np.repeat([5.0, 2.0, 1.0], 10), 1 + 1e-9 * np.arange(20), np.geomspace(1e-7, 1e5, 30),
    np.concatenate((np.full(6, 3.0), 3 + 1e-8 * np.arange(6), [0, 0, 1])),
])
def test_eigenvectors_to_double_precision(values):
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = turned * values @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.refined_eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * values.max() * len(values))
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * values.max() * len(values)


def test_whitening_equals_a_plain_computation(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 1e4
    bad = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate([*x.tolist(), *bad, x[0].tolist()])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(3)
    by = whitening.fit(table, 4)
    x = np.concatenate((x, x[:1]))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert by.count == 301 and np.allclose(by.variances, values[::-1][:4])
    found = {r["vec_id"]: r["whitened"] for r in whitening.whiten(table, by).collect()}
    assert set(found) == {*range(300), 306}
    want = (x - x.mean(0)) @ (axes / np.sqrt(values))[:, ::-1][:, :4]
    assert np.allclose(np.abs([found[i] for i in [*range(300), 306]]), np.abs(want), atol=1e-6)
    assert whitening.fit(whitening.whiten(table, by), vector_column="whitened").distance_from_white() < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]])
def test_vectors_without_variance_have_no_component(spark, vectors):
    table = spark.createDataFrame([(v,) for v in vectors], "embedding array<double>")
    by = whitening.fit(table)
    assert len(by.variances) == 0
    assert [r["whitened"] for r in whitening.whiten(table, by).collect()] == [[] for v in vectors if v]


def plain_groups(a, b):
    """Groups of token ids by one walk over both sequences."""
    out, i, j, left, right = [], 0, 0, 0, 0
    while i < len(a):
        first, second = [], []
        while not first or left != right:
            if left <= right:
                first.append(a[i][0])
                left += len(a[i][1])
                i += 1
            else:
                second.append(b[j][0])
                right += len(b[j][1])
                j += 1
        out.append((first, second))
    return out


def test_alignment_equals_one_walk(spark, texts, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "LISTED", 20)
    monkeypatch.setattr(tokenizer_alignment, "GATHERED", 100)
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = [(None if i == 6 else i, t, 0) for i, t in enumerate([*texts, *texts[20:30]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, pairs int").repartition(3)
    found = tokenizer_alignment.align(table, lambda: tokenizer_alignment.byte_level(ranks), lambda: tokenizer_alignment.pieces(model)).cache()
    sentences = SentencePieceProcessor(model_file=model)
    first, second = tokenizer_alignment.byte_level(ranks), tokenizer_alignment.pieces(model)
    want = {}
    for name, text, _ in rows:
        want[name] = []
        if text:
            a = library.encode(" " + text, add_special_tokens=False).ids
            b = sentences.encode(text)
            if b"".join(second.tokens[i] for i in b) == b" " + text.encode():
                want[name] = plain_groups([(i, first.tokens[i]) for i in a], [(i, second.tokens[i]) for i in b])
    got = {r["doc_id"]: r["groups"] for r in found.collect()}
    assert got == {k: ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups) for k, groups in want.items()}
    assert 0 < sum(not g for g in want.values()) < len(want) / 2

    links = {k: [(a, b) for one, other in groups for a in one for b in other] for k, groups in want.items()}
    counts = {}
    for own in links.values():
        for pair in set(own):
            counts[pair] = counts.get(pair, 0) + 1
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    result = {r["doc_id"]: tuple(r)[1:] for r in tokenizer_alignment.link_counts(found, ["doc_id"]).collect()}
    assert result == {k: (len(own), sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own)) for k, own in links.items()}


def test_cuts_far_from_the_middle_are_found():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randrange(1, 60)
        a, b = (np.array(sorted({*rng.sample(range(1, n), rng.randrange(n)), n})) for _ in range(2))
        found = tokenizer_alignment.shared_groups(a, b, np.array([[0, len(a), 0, len(b)]]))
        shared = sorted(set(a.tolist()) & set(b.tolist()))
        assert [(a[g[1] - 1], b[g[3] - 1]) for g in found] == [(s, s) for s in shared]


def test_aligning_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    found = tokenizer_alignment.align(none, lambda: tokenizer_alignment.byte_level(path), lambda: tokenizer_alignment.pieces(model))
    assert tokenizer_alignment.link_counts(found, ["doc_id"]).count() == 0
