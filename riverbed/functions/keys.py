"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.timefns import start_time_text


def md5_surrogate_key(session_col, start_time_col) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed directly by
    the start time as ``yyyy-MM-dd HH:mm:ss``.  ``concat`` keeps the NULL when
    either part is NULL.  The key is not unique: plays in one session and second
    share it."""
    s = F.col(session_col) if isinstance(session_col, str) else session_col
    return F.md5(F.concat(s.cast("string"), start_time_text(start_time_col)))
