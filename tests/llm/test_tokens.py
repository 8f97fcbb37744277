"""Token operators against the public tokenizer libraries and plain computations."""

import random

import numpy as np
import pytest

from tunetap.llm import byte_bpe, fertility, packing, unigram_counts
from tunetap.llm.vocabularies import _encoding, byte_bpe_encoder, tokenizer_file

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
PIECES = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Random strings, made up for the test, with odd white space, scripts and repetitions."""
    rng = random.Random(3)
    parts = ["the ", "cat", "s", "'ll", " ", "\n", "\t", "é", "中文", "😀", "12", "##", " ", "A", "aaaa", "ing", "\x00"]
    return [None, "", " ", "a" * 3000, *("".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(150))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 5 else None, t, "en", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids int").repartition(3).cache()


def test_encoding_equals_the_library_and_decodes_back(docs, texts):
    library = _encoding(RANKS)
    found = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[5 if row["doc_id"] is None else row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_packing_keeps_every_id_once(docs, texts):
    encode = byte_bpe_encoder(RANKS, 1)
    pieces = packing.pack(docs, lambda: byte_bpe_encoder(RANKS, 1), length=64, windows=3).collect()
    by_text, by_sequence = {}, {}
    for p in pieces:
        by_text.setdefault(5 if p["doc_id"] is None else p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for i, text in enumerate(texts):
        own = sorted(by_text[i], key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in own) == encode(text or "").tobytes()
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        ends = np.cumsum([0, *(p["length"] for p in own)])
        assert [p["offset"] for p in own] == ends[:-1].tolist()
        assert ends[-1] <= 64 and bin(ends[-1]).count("1") == 1


def test_unigram_counts_equal_plain_dynamic_programming(docs, texts):
    pieces, byte = unigram_counts.piece_scores(PIECES)

    def tokens(word):
        word = unigram_counts.MARK + word
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            ways = [(best[end - 1][0] + size * byte, best[end - 1][1] + size)]
            ways += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            best.append(max(ways, key=lambda w: w[0]))
        return best[-1]

    short = docs.where("length(text) < 500 or text is null")
    for row in unigram_counts.token_counts(short, PIECES).collect():
        found = [w.decode() for w in (texts[5 if row["doc_id"] is None else row["doc_id"]] or "").encode().split()]
        assert (row["n_words"], row["n_tokens"]) == (len(found), sum(tokens(w)[1] for w in found))


def test_quality_counts_equal_plain_ones(spark):
    lines = ["a b c", "a b c", " ", "", "x # y", "a b c ", "é|ü", "a b c"]
    rng = random.Random(8)
    texts = [None, "", "\n\n", "a b c d e " * 3, *("\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in fertility.fertility(docs, RANKS, kind=None).collect():
        text = texts[row["doc_id"]] or ""
        found = text.encode().split()
        grams = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        again = {k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(i, i + 5)}
        worded = [line for line in text.split("\n") if line.split()]
        assert row["n_words"] == len(found)
        assert row["word_chars"] == sum(len(w.decode()) for w in found)
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(worded) - len(set(worded))
        assert row["n_repeat_words"] == len(again)
        assert row["base_failed"] == (len(found) < 10 or 100 * len(again) > 20 * len(found))


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(9)
    said = "the people of this city have long known that water and work make a good life for all who stay here".split()
    plain = [(i, " ".join(rng.choices(said, k=100)), "en") for i in range(80)]
    shouted = [(100, " ".join(rng.choices(said, k=100)).upper(), "en")]
    found = fertility.fertility(spark.createDataFrame(plain + shouted, "doc_id long, text string, lang string"), RANKS)
    kept = {r["doc_id"]: r["kept"] for r in found.where("not base_failed").collect()}
    assert not kept[100]
    assert sum(kept.values()) >= 0.95 * (len(kept) - 1)


def test_short_long_and_rare_texts_are_judged_too(spark):
    # All texts are made up for the test, the faulty ones on purpose.
    rng = random.Random(10)
    said = "the people of this city have long known that water and work make a good life for all who stay here".split()

    def plain(n):
        return " ".join(rng.choices(said, k=n))

    rows = [(i, plain(100), "en") for i in range(80)] + [(i, plain(100), "sv") for i in range(80, 90)] + [(90, plain(30), "en")]
    short, long = "x9 $ # q7 | zz & % 4k * ~ @ 8 j2", plain(1000).upper()
    ruled = " ".join("-" * (40 + i) for i in range(12))
    poor = [(200, short, "en"), (201, long, "en"), (202, ruled, "sv")]
    found = fertility.fertility(spark.createDataFrame(rows + poor, "doc_id long, text string, lang string"), RANKS)
    verdicts = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in found.collect()}
    assert [verdicts[i] for i, _, _ in poor] == [(False, False)] * 3
    sound = [verdicts[i][1] for i, _, _ in rows if not verdicts[i][0]]
    assert sum(sound) >= 0.95 * len(sound) > 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert byte_bpe.encode(none, RANKS).count() == 0
    assert packing.pack(none, lambda: byte_bpe_encoder(RANKS, 1)).count() == 0
    assert unigram_counts.token_counts(none, PIECES).count() == 0
    assert fertility.fertility(none, RANKS).count() == 0
