"""Row filters of the play log and the customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"
# Pages that carry no user activity worth a user row in the script variant.
NAVIGATION_PAGES = ["Login", "Home", "About", "Help"]


def song_plays(events: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows whose page is exactly ``'NextSong'``."""
    return events.where(F.col(page_col) == PLAY_PAGE)


def outside_navigation(events: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows whose page is known and is not a login/home/about/help page; a NULL
    page is dropped, as ``NOT IN`` does in SQL."""
    return events.where(~F.col(page_col).isin(NAVIGATION_PAGES))


def known_user(events: DataFrame, user_col: str = "userId") -> DataFrame:
    """Rows with a user id that is neither NULL nor empty."""
    return events.where(F.col(user_col).isNotNull() & (F.col(user_col) != ""))


def consent_filter(customers: DataFrame, column: str = "sharewithresearchasofdate",
                   keep_null: bool = False) -> DataFrame:
    """Customers who agreed to share: the consent date is set and not 0.
    ``keep_null=True`` keeps records never asked (drops only explicit refusals)."""
    c = F.col(column)
    return customers.where(~c.eqNullSafe(0) if keep_null else (c != 0))


def non_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text column is neither NULL nor ``''``."""
    return df.where(F.col(column) != "")
