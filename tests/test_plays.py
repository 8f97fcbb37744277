"""Listening sessions, coordinated accounts and recovered posts against row-at-a-time computations."""

import collections
import itertools
import os
import random

import pytest

from tests import brute_force as ref
from tests.test_music import item
from tests.test_reports import SCALES, decoded, rows
from tunetap.operators import plays
from tunetap.plans import music, records

GAP = 1_800_000
PLAYS = "user_id string, item_id string, millis long"


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def shared(folder):
    """Account, item and time of every record that has all three."""
    found = set()
    for rec in rows(folder, "topic_records"):
        fields, named = ref.post_fields(decoded(rec)), item(ref.longest(decoded(rec)))
        time = fields["timestamp_ms"] or ""
        if named and fields["user_id"] is not None and time.isascii() and time.isdigit() and int(time) <= 253_402_300_799_999:
            found.add((fields["user_id"], named, int(time)))
    return found


def sessions_of(held):
    own = collections.defaultdict(set)
    for user, track, time in held:
        own[user].add((time, track))
    out = []
    for user, played in own.items():
        parts = []
        for time, track in sorted(played):
            if not parts or time - parts[-1][-1][0] > GAP:
                parts.append([])
            parts[-1].append((time, track))
        out += [(user, p[0][0], p[-1][0], len(p), len({t for _, t in p})) for p in parts]
    return sorted(out)


def sessions_found(frame):
    found = frame.selectExpr("user_id", "unix_millis(started_at)", "unix_millis(ended_at)", "plays", "tracks")
    return sorted(tuple(r) for r in found.collect())


def tied_accounts(held):
    times = collections.defaultdict(lambda: collections.defaultdict(list))
    for user, name, time in held:
        times[name][user].append(time)
    met = collections.defaultdict(set)
    for name, users in times.items():
        for a, b in itertools.combinations(sorted(users), 2):
            if any(abs(s - t) <= GAP for s in users[a] for t in users[b]):
                met[a, b].add(name)
    met = {pair: names for pair, names in met.items() if len(names) >= 2}
    group = {user: user for pair in met for user in pair}
    for _ in group:
        for a, b in met:
            group[a] = group[b] = min(group[a], group[b])
    out = []
    for user in group:
        ties = {pair: names for pair, names in met.items() if user in pair}
        out.append((user, group[user], len(ties), len(set().union(*ties.values()))))
    return sorted(out)


def test_listening_sessions(spark, folder):
    held = {(u, i, t) for u, (kind, i), t in shared(folder) if kind == "track"}
    assert sessions_found(music.listening_sessions(spark, folder)) == sessions_of(held)


def test_coordinated_accounts(spark, folder):
    assert sorted(tuple(r) for r in music.coordinated_accounts(spark, folder).collect()) == tied_accounts(shared(folder))


def test_plays_a_gap_apart(spark, monkeypatch):
    monkeypatch.setattr(plays, "ACCOUNTS_PER_TASK", 3)
    rng = random.Random(11)
    held = [("a", "x", 0), ("a", "x", GAP), ("a", "y", 2 * GAP + 1), ("b", "x", 2 * GAP), ("b", "y", 3 * GAP + 2)]
    held += [(f"u{rng.randrange(25)}", f"t{rng.randrange(6)}", rng.randrange(60) * GAP // 2 + rng.randrange(2)) for _ in range(260)]
    table = spark.createDataFrame([*held, *held[:50], (None, "x", 1), ("a", None, 1), ("a", "x", None)], PLAYS)
    assert sessions_found(plays.sessions(table)) == sessions_of(set(held))
    want = tied_accounts(held)
    assert want and sorted(tuple(r) for r in plays.coordinated(table).collect()) == want
    none = table.limit(0)
    assert plays.sessions(none).count() == plays.coordinated(none).count() == 0


def recovered(recs):
    """`recs` are (order, message); the fields of a reposted post are read one by one."""
    own, carried = set(), collections.defaultdict(list)

    def text(doc, *path):
        for key in path:
            doc = doc.get(key) if isinstance(doc, dict) else None
        return doc if isinstance(doc, str) else None

    for order, message in recs:
        doc = ref.strict_object(message) or {}
        own.add(text(doc, "id_str"))
        if text(doc, "retweeted_status", "id_str") is not None:
            carried[text(doc, "retweeted_status", "id_str")].append((order, text(doc, "id_str"), doc["retweeted_status"]))
    out = set()
    for name, held in carried.items():
        if name in own:
            continue
        post = max(held, key=lambda h: h[0])[2]
        user = post.get("user") if isinstance(post.get("user"), dict) else {}
        entities = post.get("entities") if isinstance(post.get("entities"), dict) else {}
        urls = entities.get("urls") if isinstance(entities.get("urls"), list) else []
        links = [u for u in (text(x, "expanded_url") for x in urls) if item(u)]
        out.add((name, text(post, "created_at"), text(post, "lang"), text(post, "text"), ref.device(text(post, "source")), text(user, "screen_name"),
                 text(user, "id_str"), ref._follower(user.get("followers_count")) or 0, text(user, "location"), max(links, key=len, default=None),
                 len({h[1] for h in held} - {None})))
    return out


def test_reposted_posts_are_recovered(spark, folder):
    want = recovered(((r["timestamp"], r["partition"], r["offset"]), decoded(r)) for r in rows(folder, "topic_records"))
    got = [tuple(r) for r in records.recover_reposted_posts(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
