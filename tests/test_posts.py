import json

from hypothesis import given, settings, strategies as st

from tunetap.operators.posts import with_post_fields
from tests import brute_force as ref

BASE = {
    "id_str": "1",
    "lang": "en",
    "text": "Now playing #Soundshelf",
    "timestamp_ms": "1704067207179",
    "source": '<a href="https://example.com" rel="nofollow">App click</a>',
    "user": {"screen_name": "listener", "id_str": "9", "followers_count": 7, "location": "Lima"},
}
COLS = ["tweet_id", "language", "text_status", "timestamp_ms", "device", "user", "user_id", "follower", "location",
        "first_bad", "good_fields"]
FULL = ("1", "en", "Now playing #Soundshelf", "1704067207179", "App click", "listener", "9", 7, "Lima", None, 10)


def variant(**changes):
    doc = json.loads(json.dumps(BASE))
    for k, v in changes.items():
        if k.startswith("user_"):
            doc["user"][k[5:]] = v
        elif v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


CASES = [
    (json.dumps(BASE), FULL),
    (variant(lang=None), ("1", None, None, None, None, None, None, 0, None, "lang", 1)),
    (variant(timestamp_ms=5), ("1", "en", "Now playing #Soundshelf", None, None, None, None, 0, None, "timestamp_ms", 3)),
    (variant(source="web"), FULL[:4] + (None,) + FULL[5:]),
    (variant(user=...), FULL[:5] + (None, None, 0, None, "user", 5)),
    (variant(user=[1]), FULL[:5] + (None, None, 0, None, "user", 5)),
    (variant(user_followers_count="n/a"), FULL[:7] + (0, None, "user.followers_count", 8)),
    (variant(user_followers_count=True), FULL[:7] + (0, None, "user.followers_count", 8)),
    (variant(user_followers_count="12"), FULL[:7] + (12,) + FULL[8:]),
    (variant(user_followers_count=" 12 "), FULL[:7] + (12,) + FULL[8:]),
    (variant(user_followers_count=12.7), FULL[:7] + (12,) + FULL[8:]),
    (variant(user_followers_count=-12.7), FULL[:7] + (-12,) + FULL[8:]),
    (variant(user_followers_count=2**31), FULL[:7] + (0, None, "user.followers_count", 8)),
    (variant(user_location=None), FULL[:8] + (None, "user.location", 9)),
    (variant(user_location="  "), FULL[:8] + ("  ",) + FULL[9:]),
    (json.dumps(BASE)[:-1], (None,) * 7 + (0, None, "json", 0)),
    (json.dumps(BASE)[:-1] + ',"lang":"es"}', (None,) * 7 + (0, None, "json", 0)),
    (json.dumps(BASE) + " x", (None,) * 7 + (0, None, "json", 0)),
    (json.dumps(BASE) + "] x", (None,) * 7 + (0, None, "json", 0)),
    (json.dumps(BASE) + "\r", FULL),
    ("{'id_str':'1'}", (None,) * 7 + (0, None, "json", 0)),
    ('{"limit":{"track":3}}', (None,) * 7 + (0, None, "id_str", 0)),
    ('{"id_str":1}', (None,) * 7 + (0, None, "id_str", 0)),
    ("[1]", (None,) * 7 + (0, None, "json", 0)),
    (None, (None,) * 7 + (0, None, "json", 0)),
]


def test_fail_stop_cases(spark):
    df = spark.createDataFrame([(m,) for m, _ in CASES], "message string")
    got = [tuple(r) for r in with_post_fields(df).select(*COLS).collect()]
    for (msg, want), row in zip(CASES, got):
        assert row == want, msg


def test_only_top_level_text_counts(spark):
    doc = dict(BASE, extended_tweet={"full_text": "long"}, retweeted_status={"text": "rt"})
    row = with_post_fields(spark.createDataFrame([(json.dumps(doc),)], "message string")).first()
    assert row.text_status == BASE["text"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60), st.just(json.dumps(BASE))), min_size=1, max_size=12))
def test_any_input_gives_one_row_with_defaults(spark, messages):
    df = spark.createDataFrame([(m,) for m in messages], "message string")
    rows = with_post_fields(df).select(*COLS).collect()
    assert len(rows) == len(messages)
    for m, r in zip(messages, rows):
        want = ref.post_fields(m)
        assert r.follower is not None
        assert r.first_bad == want["first_bad"]
        assert r.tweet_id == want["tweet_id"]
