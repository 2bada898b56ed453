"""Column expressions shared by the plans.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from aerowx.functions.parse import (
    strict_clock_minutes,
    strict_date,
    strict_long,
    strict_number,
)
from aerowx.functions.timefn import (
    epoch_ntz,
    epoch_seconds_to_ntz,
    local_date_time,
    micros_to_ntz,
    ntz_to_micros,
    whole_minutes_between,
)

__all__ = [
    "epoch_ntz", "epoch_seconds_to_ntz", "local_date_time", "micros_to_ntz",
    "ntz_to_micros", "strict_clock_minutes", "strict_date", "strict_long",
    "strict_number", "whole_minutes_between",
]
