"""Posts that reposts carry in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tunetap.config import DEFAULT_SITE, SiteConfig
from tunetap.functions.device import device_name_sql
from tunetap.functions.items import item_pattern
from tunetap.functions.links import longest_sql
from tunetap.functions.sql import quote
from tunetap.operators.daily_posts import DELIVERY_ORDER
from tunetap.operators.posts import follower_sql, strict_object_sql, string_sql
from tunetap.session import materialize

_TEXTS = {
    "created_at": "created_at", "language": "lang", "text_status": "text", "user": "user.screen_name",
    "user_id": "user.id_str", "location": "user.location",
}
COLUMNS = ["created_at", "language", "text_status", "device", "user", "user_id", "follower", "location", "url"]


def _link_sql(site: SiteConfig) -> str:
    """The longest of the reposted post's expanded links that names an item; the first wins a tie."""
    links = "try_variant_get(__v, '$.retweeted_status.entities.urls', 'array<variant>')"
    link = "variant_get(x, '$.expanded_url', 'variant')"
    texts = f"transform({links}, x -> CASE WHEN schema_of_variant({link}) = 'STRING' THEN try_variant_get({link}, '$', 'string') END)"
    return longest_sql(f"filter({texts}, x -> x RLIKE {quote(item_pattern(site.host))})")


def missing_posts(records: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One row per post that some message reposts and none delivers itself.

    ``records`` has the message and the columns of ``DELIVERY_ORDER``.  Returns tweet_id, ``COLUMNS`` as
    the latest record tells them, and ``reposts``, the distinct ids of the posts that repost it.  Each
    field fails alone: a missing or ill-typed one is null (0 for follower) and blanks no other.

    Records are combined in each task first, so a post reposted very often is no hot spot.
    """
    told = {name: string_sql(f"$.retweeted_status.{path}") for name, path in _TEXTS.items()}
    told["device"] = device_name_sql(string_sql("$.retweeted_status.source"))
    told["follower"] = f"coalesce({follower_sql('$.retweeted_status.user.followers_count')}, 0)"
    told["url"] = _link_sql(site)
    parsed = records.selectExpr(*DELIVERY_ORDER, f"{strict_object_sql('message')} AS __v")
    found = materialize(parsed.selectExpr(
        *DELIVERY_ORDER, f"{string_sql('$.id_str')} AS own_id", f"{string_sql('$.retweeted_status.id_str')} AS tweet_id",
        *(f"{told[name]} AS {name}" for name in COLUMNS),
    ))
    reposted = found.where("tweet_id is not null").groupBy("tweet_id").agg(
        F.max_by(F.struct(*COLUMNS), F.struct(*DELIVERY_ORDER)).alias("post"), F.count_distinct("own_id").alias("reposts"))
    delivered = found.select(F.col("own_id").alias("tweet_id")).where("tweet_id is not null").distinct()
    return reposted.join(delivered, "tweet_id", "left_anti").select("tweet_id", "post.*", "reposts")
