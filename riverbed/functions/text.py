"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def state_codes(location_col) -> Column:
    """Array of US state codes from a ``'Town, ST'`` location: the text after the
    last ``', '``, split on ``'-'`` so ``'NY-NJ'`` yields both.  A NULL location
    or one without ``', '`` yields ``[NULL]`` so the row is kept under a NULL state."""
    loc = F.col(location_col) if isinstance(location_col, str) else location_col
    tail = F.substring_index(loc, ", ", -1)
    has_sep = F.instr(loc, ", ") > 0
    return F.when(loc.isNotNull() & has_sep, F.split(tail, "-", -1)).otherwise(
        F.array(F.lit(None).cast("string")))
