"""tunetap: a PySpark engine that ingests and enriches a stream of music-sharing social posts.

A keyword-tracked post feed lands as JSON-lines files, is published to a message topic, archived
unchanged as Avro and flattened into a 16-column Parquet table of post, author and device fields
joined with metadata of the music page each post links to.  Every step is a DataFrame transform, so
batch backfills and Structured Streaming share the same code.

Packages:

* ``functions``  -- ``Column -> Column`` helpers (device name, link candidates, duration parsing,
  term patterns, UTF-8 decoding) and the small per-page HTML reader used inside Arrow batches.
* ``operators``  -- ``DataFrame -> DataFrame`` steps: fail-stop post extraction, page parsing and
  reduction, link enrichment, keyword matching.
* ``sources`` / ``sinks`` -- landed feed files, topic records, the stored page table, the raw Avro
  archive and the per-batch clean Parquet folders.
* ``plans``      -- whole jobs over a folder of tables, one function per report.
* ``streaming``  -- the producer (feed to topic) and consumer (topic to both sinks) queries.
"""

from tunetap.config import SiteConfig, DEFAULT_SITE

__all__ = ["SiteConfig", "DEFAULT_SITE"]
