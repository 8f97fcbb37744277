"""Archives, preferences, vectors, toxicity and word scores against plain computations on small rows."""

import hashlib
import math
import random
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tunetap.llm import bilinear_lm, toxicity, vector_join, warc, words
from tunetap.llm.preferences import format_preferences
from tunetap.llm.tables import shared_folder


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>" + "word " * 400
    pages = [(1, "http://a/ b", page), (2, None, page), (3, "http://c", page + "é"), (4, "http://d", None), (5, "http://e", "x"), (6, "http://f", "x"), (None, "http://g", page)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(table, f"file://{scratch_dir}/archives")
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert archives.agg(F.sum("records")).first()[0] == len(found) == len(pages)
    for page_id, _, html in pages:
        body = (html or "").encode()
        row = found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        again = html == page and page_id != 2
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if again else ("response", None))
        assert row["payload"] is None if again else bytes(row["payload"]) == body
    assert warc.write_archives(table.limit(0), f"file://{scratch_dir}/none").count() == 0


def test_preferences_share_their_first_turns(spark):
    # The turns are made up for this test.
    said = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", "more")]
    rows = [(1, c, i, r, t) for c in (True, False) for i, (r, t) in enumerate(said)]
    rows += [(1, True, 3, "assistant", "good"), (1, False, 3, "assistant", "bad"), (1, False, 3, "assistant", "bad"), (1, False, 4, None, None)]
    rows += [(2, True, 0, "user", "only chosen"), (3, True, 0, "user", "same"), (3, False, 0, "user", "same"), (None, True, 0, "user", "x")]
    found = {r["conv_id"]: r for r in format_preferences(spark.createDataFrame(rows, "conv_id long, chosen boolean, turn long, role string, text string")).collect()}
    one = found[1]
    assert one["prompt"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <| im_end |><|im_end|>\n<|im_start|>user\nmore<|im_end|>\n"
    assert "".join(p["text"] for p in one["chosen"]) == "<|im_start|>assistant\ngood<|im_end|>\n"
    assert [p["text"] for p in one["rejected"] if p["learn"]] == ["bad<|im_end|>"]
    assert "".join(p["text"] for p in one["rejected"]).endswith("<|im_start|>user\n<|im_end|>\n")
    assert (found[2]["prompt"], found[2]["n_prompt_turns"], found[2]["rejected"]) == ("", 0, [])
    assert (found[3]["n_prompt_turns"], found[3]["chosen"], found[3]["rejected"]) == (1, [], [])
    assert set(found) == {1, 2, 3}


def test_vectors_link_as_all_pairs_do(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "LEAF", 8)
    monkeypatch.setattr(vector_join, "BLOCK", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 12))
    data = [(centres[i % 40] + rng.normal(scale=0.12, size=12)).tolist() for i in range(400)]
    data += [data[0], data[0], [0.0] * 12, [float("nan")] * 12, None, [None] * 12, [1e-300] * 12]
    rows = [(i, v, None if i == 7 else i % 2) for i, v in enumerate(data)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    sound = [i for i, v, g in rows if g is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(data[i]) / max(map(abs, data[i])) for i in sound}
    unit = {i: x / np.linalg.norm(x) for i, x in unit.items()}
    near = {i: [j for j in sound if j != i and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93] for i in sound}
    part = {i: i for i in range(len(rows))}
    for _ in rows:
        part |= {i: min([part[i], *(part[j] for j in near[i])]) for i in sound}
    found = vector_join.near_vectors(table).collect()
    assert {(r[0], r[1], r[2], r[3]) for r in found} == {(i, len(near.get(i, [])), part[i], part[i] == i) for i in part}
    assert vector_join.near_vectors(table.limit(0)).count() == 0


def test_few_and_short_vectors_are_compared(spark):
    rng = np.random.default_rng(12)
    x = [rng.normal(size=size).round(1) + 0.01 for size in (1, 2, 3, 5) for _ in range(size + 1)]
    for count in (1, 3, 5, len(x)):
        some = x[-count:]
        rows = [(i, v.tolist(), 1) for i, v in enumerate(some)]
        found = vector_join.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
        want = {i: sum(j != i and len(v) == len(w) and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w) for j, w in enumerate(some)) for i, v in enumerate(some)}
        assert {r["vec_id"]: r["n_links"] for r in found} == want


def test_toxic_words_are_found_in_disguise(spark):
    rng = random.Random(6)
    plain = [f"w{c}rd" + rng.choice("abcdefgh") * 2 for c in "aeiou" * 8]

    def text(extra):
        found = rng.choices(plain, k=40)
        return " ".join([*found[:20], *extra, *found[20:]])

    rows = [(text([rng.choice(["zounderel", "zounderels"])]), 1) for _ in range(60)] + [(text([]), 0) for _ in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    given = [text(["z0under3l"]), text(["zоunderelish"]), text(["Z­ounderel!"]), text([]), "", None]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in toxicity.toxicity(docs, lexicon).collect()}
    assert [found[i] >= 0.7 for i in range(6)] == [True, True, True, False, False, False]
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int")).weights == {}


def test_exception_phrases_excuse_a_word():
    lexicon = toxicity.Lexicon({" scum ": 8.0}, [" pond scum "])
    assert lexicon.score("the pond scum grows")[2] == 0
    assert lexicon.score("you scum")[2] == 1


def test_word_scores(spark, monkeypatch):
    for name, value in {"LISTED": 30, "STRIDE": 1, "PASSES": 4}.items():
        monkeypatch.setattr(bilinear_lm, name, value)
    rng = random.Random(7)
    kinds = [[f"{a}{b}" for b in "abcdefghij"] for a in ("La", "mo", "zu")]
    texts = [" ".join(rng.choices(kinds[i % 3], k=60)) + f" rare{rng.randrange(50)}" for i in range(300)] + ["", None, "unseen words"]
    rows = [(i, t, i % 5 != 0 and i < 300) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in bilinear_lm.word_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(2), "learn").collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for (_, _, learn), own in zip(rows, tokens, strict=True) if learn for w in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert abs(found[i]["base_score"] - base) < 1e-6
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
    held = [i for i in range(0, 300, 5)]
    assert sum(found[i]["score"] for i in held) > sum(found[i]["base_score"] for i in held)


def test_listed_words_are_the_most_frequent_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(bilinear_lm, "LISTED", 3)
    # The second word is about as frequent as the third, so that a part of the texts may order them wrongly.
    texts = spark.range(40_000).selectExpr("concat('All ', if(id < 20001, 'more', 'less'), if(id % 4 = 0, ' some', ''), ' own', id) AS text")
    found = bilinear_lm._listed(texts)
    hashes = words.split(pa.array(["all more less"])).hashes()
    assert dict(zip(found.hashes.tolist(), found.counts.tolist())) == dict(zip(hashes.tolist(), [40_000, 20_001, 19_999]))
    assert [found.classes[found.find(hashes[i : i + 1])[0]] for i in range(3)] == [0, 1, 2]


def test_every_training_text_is_learned_from_once(spark, monkeypatch, scratch_dir):
    def note(model, near, far, target, noise, seed):
        with tempfile.NamedTemporaryFile("w", dir=scratch_dir, suffix=".n", delete=False) as out:
            out.write(str(len(target)))
        return model

    monkeypatch.setattr(bilinear_lm, "learn_batches", note)
    rows = [(i, " ".join(["word"] * (1 + i % 7)) + f" own{i}", i % 4 > 0) for i in range(200)]
    bilinear_lm.word_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3), "learn")
    learned = sum(int(p.read_text()) for p in Path(scratch_dir).glob("*.n"))
    assert learned == sum(len(t.split()) + 1 for _, t, learn in rows if learn)


def test_class_probabilities_add_up():
    model = bilinear_lm.Vectors.fresh(np.arange(bilinear_lm.CLASSES))
    rows = model.log_probabilities(np.arange(5), np.arange(5, 10))
    assert np.allclose(np.exp(rows).sum(axis=1), 1)


def test_shared_folder_is_new_each_time(spark):
    assert shared_folder(spark, "x") != shared_folder(spark, "x")
