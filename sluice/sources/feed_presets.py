"""The three feeds: where their pages are, which headers they need, and how often they are polled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Feeds are polled every six hours, counted from 2024-09-01 00:00 UTC.
SWEEP_ORIGIN_S, SWEEP_HOURS = 1_725_148_800, 6

#: Options of the ``sluice_feed`` and ``sluice_poll`` sources. Add ``token_env``, the executors' environment variable
#: that holds the access token; tokens themselves are never options.
FEED_OPTIONS = {
    "movie": {
        "url": "https://api.themoviedb.org/3/movie/now_playing?language=en-US&page={page}",
        "pages": "1-5",
        "header.accept": "application/json",
        "token_header": "Authorization",
    },
    "tvseries": {
        "url": "https://api.themoviedb.org/3/tv/airing_today?language=en-US&page={page}",
        "pages": "1-5",
        "header.accept": "application/json",
        "token_header": "Authorization",
    },
    "sport_ranking": {
        "url": "https://footapi7.p.rapidapi.com/api/rankings/fifa",
        "pages": "1",
        "token_header": "x-rapidapi-key",
        "token_prefix": "",
        "header.x-rapidapi-host": "footapi7.p.rapidapi.com",
    },
}
#: Names of the headers that a request of each feed carries.
FEED_HEADERS = {
    "movie": ["accept", "Authorization"],
    "tvseries": ["accept", "Authorization"],
    "sport_ranking": ["x-rapidapi-key", "x-rapidapi-host"],
}


def sweep_of(timestamp: Column | str) -> Column:
    """The polling sweep that a moment falls in; negative before the first of September 2024."""
    since = F.unix_micros(timestamp) - F.lit(SWEEP_ORIGIN_S * 1_000_000)
    return F.floor(since / F.lit(SWEEP_HOURS * 3_600_000_000)).cast("int")
