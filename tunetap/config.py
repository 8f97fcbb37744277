"""Job parameters: the music site, the topic and the page properties read for enrichment."""

from __future__ import annotations

from dataclasses import dataclass, field

# Host of the music site whose links are followed, and the only host a live fetcher may contact.
DEFAULT_HOST = "open.soundshelf.example"
# Topic the producer publishes to and the consumer subscribes to.
DEFAULT_TOPIC = "social.posts.music"
# Meta property holding the artist name on the site's track pages (an audio-card property).
DEFAULT_ARTIST_PROPERTY = "audio:artist_name"

# Micro-batch interval of the consumer.
DEFAULT_TRIGGER_INTERVAL = "5 seconds"
# Data files written per sink per batch.
DEFAULT_FILES_PER_BATCH = 1


@dataclass(frozen=True)
class SiteConfig:
    """Where links point and which page properties become clean columns.

    ``properties`` maps each clean column to the ``<meta property=...>`` it is read from, in the
    order the job reads them; the artist property is a parameter because sites name it
    differently.
    """

    host: str = DEFAULT_HOST
    artist_property: str = DEFAULT_ARTIST_PROPERTY
    properties: tuple[tuple[str, str], ...] = field(default=())

    def page_properties(self) -> tuple[tuple[str, str], ...]:
        """(column, property) pairs: song title, artist, type, description, duration text."""
        if self.properties:
            return self.properties
        return (
            ("song_title", "og:title"),
            ("artist", self.artist_property),
            ("type", "og:type"),
            ("description", "og:description"),
            ("duration_text", "music:duration"),
        )


DEFAULT_SITE = SiteConfig()
