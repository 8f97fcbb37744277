"""Page fetching: each distinct link once per batch, from the stored fetches or a live fetcher.

A live fetcher contacts only the music host over https, follows redirects only to that host, and
treats a malformed link, a timeout, an error status or an unparseable content type as a failed
fetch (null body).  Requests run inside Python tasks over the distinct links, so the number of
partitions caps the concurrency, and the fetched pages are materialized once so a retry or a second
use in the batch does not repeat requests.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T

from tunetap.config import DEFAULT_HOST
from tunetap.operators.pages import fetch_succeeded, latest_fetch_per_url
from tunetap.session import materialize

FETCH_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("html", T.StringType())])

TIMEOUT_SECONDS = 10.0


def stored_fetches(urls: DataFrame, pages: DataFrame) -> DataFrame:
    """url, html for each distinct url of ``urls`` from its latest stored fetch.

    The latest fetch is chosen, and matched to the wanted links, on narrow columns; page bodies
    move once, in the final join by fetch id.
    """
    latest = latest_fetch_per_url(pages.select("fetch_id", "url", "fetched_at", "status"))
    wanted = urls.select("url").join(latest.select("url", "fetch_id"), "url", "left")
    bodies = pages.where(fetch_succeeded(pages)).select("fetch_id", "html")
    return wanted.join(bodies, "fetch_id", "left").select("url", "html")


def allowed(url: str | None, host: str = DEFAULT_HOST) -> bool:
    """An https link to exactly the music host (case-insensitive)."""
    if not url:
        return False
    try:
        parts = urlsplit(url)
        return parts.scheme == "https" and (parts.hostname or "") == host.lower() and parts.port in (None, 443)
    except ValueError:
        return False


def urllib_get(url: str, host: str = DEFAULT_HOST) -> str | None:
    """GET one whole page; None on any failure.  Redirects are followed until one repeats."""
    import urllib.error
    import urllib.request

    class _Guard(urllib.request.HTTPRedirectHandler):
        max_redirections = sys.maxsize  # a loop ends by max_repeats

        def redirect_request(self, req, fp, code, msg, headers, newurl):
            if not allowed(newurl, host):
                raise urllib.error.URLError("redirect off the music host")
            return super().redirect_request(req, fp, code, msg, headers, newurl)

    if not allowed(url, host):
        return None
    opener = urllib.request.build_opener(_Guard())
    try:
        with opener.open(url, timeout=TIMEOUT_SECONDS) as resp:
            if resp.status != 200:
                return None
            base = resp.headers.get("Content-Type", "").split(";")[0].strip().lower()
            if not (base.startswith("text/") or base in ("application/xml", "application/xhtml+xml")
                    or ("/" in base and base.endswith("+xml"))):
                return None
            body = resp.read()
            charset = resp.headers.get_content_charset() or "utf-8"
            return body.decode(charset, errors="replace")
    except Exception:
        return None


def live_fetches(urls: DataFrame, fetch: Callable[[str], str | None] | None = None,
                 host: str = DEFAULT_HOST, partitions: int | None = None) -> DataFrame:
    """url, html for each distinct url, requested once through ``fetch`` (default: HTTPS GET).

    Links off the music host are never requested.  The result is materialized.
    """
    getter = fetch or (lambda u: urllib_get(u, host))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = []
            for u in batch["url"]:
                if not allowed(u, host):
                    bodies.append(None)
                    continue
                try:
                    bodies.append(getter(u))
                except Exception:
                    bodies.append(None)
            yield pd.DataFrame({"url": batch["url"], "html": bodies})

    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions, "url")
    return materialize(distinct.mapInPandas(run, FETCH_SCHEMA))

