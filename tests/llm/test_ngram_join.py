"""The n-gram join against all pairs compared one by one."""

import random
import re
import tempfile
from pathlib import Path

from tunetap.llm.ngram_join import may_link, ngram_components
from tunetap.llm.tables import grouped


def brute_force(texts, size=5, percent=80):
    """Component and set size per id, from every pair of texts."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} or ({tuple(found)} if found else set())
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in texts}


def edited(rng, words, changes):
    out = list(words)
    for _ in range(changes):
        out[rng.randrange(len(out))] = rng.choice("abcdefgh") * 3
    return " ".join(out)


def test_components_match_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = ["", None, " \n", "one two", "ONE\ttwo", "one two three four five", "one two three four five"]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([12, 40, 150]))
        texts.append(" ".join(base + passage) if rng.random() < 0.3 else " ".join(base))
        texts += [edited(rng, base, rng.randrange(4)) for _ in range(rng.randrange(4))]
    chain = rng.choices(vocabulary, k=100)
    for i in range(0, 60, 3):  # each close to the next, the ends far apart
        texts.append(" ".join(chain[i : i + 60]))
    given = dict(enumerate(texts))
    rows = [(i, t, "x") for i, t in given.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    found = {r[0]: (r[1], r[2]) for r in ngram_components(docs, order_sample=50).collect()}
    assert found == brute_force(given)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame(
        [(7, "a b c d e f"), (7, "a b c d e f"), (3, "A b c d e f"), (7, "p q r s t"), (9, "p q r s t"), (None, "a b c d e f"), (8, None)],
        "doc_id long, text string",
    )
    found = sorted(ngram_components(docs).collect(), key=str)
    assert [tuple(r) for r in found] == sorted(
        [(7, 2, 3), (7, 2, 3), (3, 2, 3), (7, 1, 3), (9, 1, 3), (None, 2, None), (8, 0, 8)], key=lambda t: f"Row(doc_id={t[0]}, n_shingles={t[1]}, component_id={t[2]})"
    )


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_group_is_dealt_over_several_trees(spark, monkeypatch):
    monkeypatch.setattr("tunetap.llm.ngram_join.TREE_SETS", 8)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    given = {i: edited(rng, base, 1) for i in range(60)}
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in ngram_components(docs).collect()}
    assert found == brute_force(given)


def test_copies_of_a_set_reach_a_tree_once(spark, monkeypatch, scratch_dir):
    def noted(batches, *keys):
        for group in grouped(batches, *keys):
            if "tree" in keys:
                with tempfile.NamedTemporaryFile("w", dir=scratch_dir, suffix=".n", delete=False) as out:
                    out.write(f"{group.num_rows} {len(set(group.column('set').to_pylist()))}")
            yield group

    monkeypatch.setattr("tunetap.llm.ngram_join.grouped", noted)
    monkeypatch.setattr("tunetap.llm.ngram_join.ID_BITS", 1)  # every document falls on a marked bit
    rng = random.Random(6)
    base = [f"w{i}" for i in range(80)]
    given = {i: edited(rng, base, 1) if i < 5 else " ".join(base) for i in range(60)}
    found = {r[0]: (r[1], r[2]) for r in ngram_components(spark.createDataFrame(list(given.items()), "doc_id long, text string")).collect()}
    assert found == brute_force(given)
    sizes = [p.read_text().split() for p in Path(scratch_dir).glob("*.n")]
    assert sizes and all(many == distinct for many, distinct in sizes)


def test_sketches_of_a_large_group_are_compared_in_several_tasks(spark, monkeypatch, scratch_dir):
    def noted(n, *others):
        with tempfile.NamedTemporaryFile("w", dir=scratch_dir, suffix=".n", delete=False) as out:
            out.write(str(len(n)))
        return may_link(n, *others)

    monkeypatch.setattr("tunetap.llm.ngram_join.may_link", noted)
    monkeypatch.setattr("tunetap.llm.ngram_join.SKETCH_SETS", 6)
    rng = random.Random(7)
    base, passage = [f"w{i}" for i in range(80)], [f"p{i}" for i in range(30)]
    texts = [edited(rng, base, 1) for _ in range(90)]
    for k in range(25):  # pairs that share a passage with all others
        own = passage + [f"k{k}x{i}" for i in range(20)]
        texts += [" ".join(own), " ".join([*own, "end"])]
    given = dict(enumerate(texts))
    found = {r[0]: (r[1], r[2]) for r in ngram_components(spark.createDataFrame(list(given.items()), "doc_id long, text string")).collect()}
    assert found == brute_force(given)
    assert 0 < max(int(p.read_text()) for p in Path(scratch_dir).glob("*.n")) < 40
