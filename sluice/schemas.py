"""Record shapes of the three feeds and of the two current-state indexes."""

from __future__ import annotations

# Feed names and the topic each one is published to.
FEED_TOPICS = {"movie": "films", "tvseries": "films", "sport_ranking": "sports"}
FEEDS = tuple(FEED_TOPICS)
TITLE_FEEDS = ("movie", "tvseries")

# Film record fields, as the now-playing feed sends them.
MOVIE_FIELDS = [
    ("adult", "boolean"),
    ("backdrop_path", "string"),
    ("genre_ids", "array<int>"),
    ("id", "bigint"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("overview", "string"),
    ("popularity", "double"),
    ("poster_path", "string"),
    ("release_date", "string"),
    ("title", "string"),
    ("video", "boolean"),
    ("vote_average", "double"),
    ("vote_count", "bigint"),
]

# Series record fields, as the airing-today feed sends them.
TV_FIELDS = [
    ("adult", "boolean"),
    ("backdrop_path", "string"),
    ("genre_ids", "array<int>"),
    ("id", "bigint"),
    ("origin_country", "array<string>"),
    ("original_language", "string"),
    ("original_name", "string"),
    ("overview", "string"),
    ("popularity", "double"),
    ("poster_path", "string"),
    ("first_air_date", "string"),
    ("name", "string"),
    ("vote_average", "double"),
    ("vote_count", "bigint"),
]

# Columns of the title index: the key, the feed type, then the union of both shapes.
TITLE_INDEX_FIELDS = [
    ("id", "bigint"),
    ("type", "string"),
    ("adult", "boolean"),
    ("backdrop_path", "string"),
    ("genre_ids", "array<int>"),
    ("original_language", "string"),
    ("original_title", "string"),
    ("overview", "string"),
    ("popularity", "double"),
    ("poster_path", "string"),
    ("release_date", "string"),
    ("title", "string"),
    ("video", "boolean"),
    ("vote_average", "double"),
    ("vote_count", "bigint"),
    ("origin_country", "array<string>"),
    ("original_name", "string"),
    ("first_air_date", "string"),
    ("name", "string"),
]
TITLE_COLUMNS = [name for name, _ in TITLE_INDEX_FIELDS]
TITLE_RECORD_FIELDS = [f for f in TITLE_INDEX_FIELDS if f[0] != "type"]

# Fields the title index refreshes on every load; all others keep their first value.
TITLE_METRICS = ["popularity", "vote_average", "vote_count"]
# Date fields whose empty value is replaced by a default date.
TITLE_DATE_FIELDS = ["release_date", "first_air_date"]
# Top-level string fields whose empty value is replaced by a placeholder.
TITLE_TEXT_FIELDS = [
    "title",
    "original_title",
    "name",
    "original_name",
    "overview",
    "original_language",
    "backdrop_path",
    "poster_path",
]
# Replacements for empty strings, as the index has always stored them.
DEFAULT_EMPTY_DATE = "2024-01-01"
DEFAULT_EMPTY_TEXT = "N/A"

# Flat team-ranking row, as published on the sports topic.
RANKING_FIELDS = [
    ("name", "string"),
    ("nameCode", "string"),
    ("current_ranking", "int"),
    ("current_points", "double"),
    ("previous_ranking", "int"),
    ("previous_points", "double"),
    ("growth_point", "double"),
]
RANKING_METRICS = [
    "current_ranking",
    "current_points",
    "previous_ranking",
    "previous_points",
    "growth_point",
]
RANKING_INDEX_FIELDS = [
    ("nameCode", "string"),
    ("name", "string"),
    ("current_ranking", "int"),
    ("current_points", "double"),
    ("previous_ranking", "int"),
    ("previous_points", "double"),
    ("growth_point", "double"),
    ("type", "string"),
]
RANKING_COLUMNS = [name for name, _ in RANKING_INDEX_FIELDS]

# Index names used in bulk update requests.
TITLE_INDEX_NAME = "tmdb-index"
RANKING_INDEX_NAME = "sport-ranking"


def ddl(fields) -> str:
    """Render (name, type) pairs as a Spark DDL schema string."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)
