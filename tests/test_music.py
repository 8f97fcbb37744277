"""Reports on shared music and on accounts against row-at-a-time computations."""

import collections
import fractions
import os
import re
import sys

import numpy as np
import pytest

from tests import brute_force as ref
from tests.test_reports import SCALES, decoded, rows
from tunetap.operators import related
from tunetap.operators.influence import influence
from tunetap.plans import music

ITEM = re.compile(re.escape(f"https://{ref.HOST}/") + r"(?:intl-[^/]*/)?(track|album|playlist|artist)/([A-Za-z0-9]+)")


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def item(url):
    found = ITEM.match(url or "")
    return found.groups() if found else None


def shared(folder):
    """url, post id and account id of every record."""
    for rec in rows(folder, "topic_records"):
        fields = ref.post_fields(decoded(rec))
        yield ref.longest(decoded(rec)), fields["tweet_id"], fields["user_id"]


def test_music_catalog(spark, folder):
    want = collections.defaultdict(lambda: [set(), set(), set()])
    for values in shared(folder):
        if item(values[0]):
            for held, value in zip(want[item(values[0])], values):
                held.update([value] if value is not None else [])
    pages = {}
    for f in rows(folder, "track_pages"):
        if item(f["url"]) and ref.fetch_ok(f["status"], f["content_type"], f["html"]):
            pages[item(f["url"])] = max(pages.get(item(f["url"]), ()), (f["fetched_at"], f["fetch_id"], f["html"]))
    expected = set()
    for key, held in want.items():
        title, artist, length = ref.read_page(pages[key][2], ["og:title", ref.ARTIST, "music:duration"])[1] if key in pages else (None, None, None)
        expected.add((*key, title, artist, ref.strict_int(length), *map(len, held)))
    got = [tuple(r) for r in music.music_catalog(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def best(sharers, k=10):
    out = []
    for a in sharers:
        found = []
        for b in sharers:
            common = len(sharers[a] & sharers[b])
            if a != b and common >= 2:
                found.append((-fractions.Fraction(common, len(sharers[a] | sharers[b])), -common, b.encode(), b))
        out += [(a, rank, b, -common, float(-s)) for rank, (s, common, _, b) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_related_tracks(spark, folder):
    sharers = collections.defaultdict(set)
    for url, _, user in shared(folder):
        if item(url) and item(url)[0] == "track" and user is not None:
            sharers[item(url)[1]].add(user)
    assert sorted(tuple(r) for r in music.related_tracks(spark, folder).collect()) == best(sharers)


def test_an_account_with_many_items_is_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(related, "ITEMS_PER_TASK", 7)
    held = [("bot", f"t{i}") for i in range(60)] + [(f"u{i % 9}", f"t{i * i % 60}") for i in range(90)]
    rows = [(t, u) for u, t in held] * 2 + [(None, "u1"), ("t1", None)]
    sharers = collections.defaultdict(set)
    for user, track in held:
        sharers[track].add(user)
    got = related.related_items(spark.createDataFrame(rows, "item_id string, user_id string")).collect()
    assert sorted(tuple(r) for r in got) == best(sharers)
    assert related.related_items(spark.createDataFrame([], "item_id string, user_id string")).count() == 0


def solved(edges):
    """Scores by a dense solution of the equations as they are stated."""
    names = sorted({x for e in edges for x in e})
    at = {name: i for i, name in enumerate(names)}
    n = len(names)
    flow = np.zeros((n, n))
    for reposter, author in edges:
        flow[at[author], at[reposter]] += 1
    made = flow.sum(0)
    flow = np.where(made > 0, flow / np.where(made > 0, made, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def check_influence(found, edges):
    want = solved(edges)
    assert {r["user_id"]: r["reposts"] for r in found} == {name: sum(a == name for _, a in edges) for name in want}
    assert all(abs(r["score"] / want[r["user_id"]] - 1) < 1e-4 for r in found)
    assert abs(sum(r["score"] for r in found) - 1) < 1e-9


def test_repost_influence(spark, folder):
    reposts = set()
    for rec in rows(folder, "topic_records"):
        doc = ref.strict_object(decoded(rec)) or {}
        again = doc.get("retweeted_status")
        users = [d.get("user") if isinstance(d, dict) else None for d in (doc, again)]
        values = (doc.get("id_str"), *(u.get("id_str") if isinstance(u, dict) else None for u in users))
        if all(isinstance(v, str) for v in values) and values[1] != values[2]:
            reposts.add(values)
    check_influence(music.repost_influence(spark, folder).collect(), [r[1:] for r in reposts])


def test_influence_in_circles_and_at_ends(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("a", "d"), ("e", "f"), ("g", "a"), *((f"h{i}", "f") for i in range(40))]
    table = spark.createDataFrame([*edges, ("x", "x"), (None, "a")], "reposter string, author string")
    check_influence(influence(table).collect(), edges)
    assert influence(table.limit(0)).count() == 0


def test_influence_over_many_edges_broadcasts_none(spark, monkeypatch):
    module = sys.modules[influence.__module__]
    monkeypatch.setattr(module, "BROADCAST_EDGES", 0)
    plans, keep = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df))
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), *((f"h{i}", "a") for i in range(40))]
    check_influence(influence(spark.createDataFrame(edges, "reposter string, author string")).collect(), edges)
    steps = [p for p in plans if "Union" in p and "share" in p]
    assert steps and all("ShuffledHashJoin" in p and "Broadcast" not in p for p in steps)
