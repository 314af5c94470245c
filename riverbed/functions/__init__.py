"""Column expressions used across jobs (all JVM-side, codegen friendly)."""

from riverbed.functions.timefns import (calendar_parts, epoch_ms_to_date, epoch_ms_to_hour_start,
                                        epoch_ms_to_second, int_div, start_time_text)
from riverbed.functions.keys import md5_surrogate_key
from riverbed.functions.text import state_codes

__all__ = ["calendar_parts", "epoch_ms_to_date", "epoch_ms_to_hour_start", "epoch_ms_to_second",
           "int_div", "start_time_text", "md5_surrogate_key", "state_codes"]
