"""Equi-joins of plays to the song catalogue and of sensor feeds to customers.

No join here forces a broadcast: the catalogue and the customer table can both
be large.  Catalyst broadcasts a side by its measured size, and AQE splits
skewed keys (hot songs, the hot customer) of the sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SONG_KEY = ("song", "artist", "length")
CATALOGUE_KEY = ("title", "artist_name", "duration")


def catalogue_keyed(songs: DataFrame, *extra: str) -> DataFrame:
    """Catalogue rows renamed to the play log's key names, plus ``extra`` columns."""
    return songs.select(*[F.col(c).alias(k) for c, k in zip(CATALOGUE_KEY, SONG_KEY)], *extra)


def match_songs(plays: DataFrame, songs: DataFrame, how: str = "inner",
                extra: tuple[str, ...] = ("song_id", "artist_id")) -> DataFrame:
    """Pair plays with catalogue songs on exact title, artist name and duration.
    NULL keys never match; a play matching ``k`` songs yields ``k`` rows."""
    return plays.join(catalogue_keyed(songs, *extra), list(SONG_KEY), how)


def song_is_known(plays: DataFrame, songs: DataFrame, flag: str = "matched") -> DataFrame:
    """Add a boolean ``flag``: some catalogue row matches the play exactly.
    Each play stays one row (the catalogue keys are made distinct first)."""
    keys = catalogue_keyed(songs).distinct().withColumn(flag, F.lit(True))
    return (plays.join(keys, list(SONG_KEY), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
