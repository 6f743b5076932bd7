"""Column-level helpers shared by every operator.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python
per row.
"""

from shopflow.functions.numeric import (
    MONEY_DECIMAL,
    money_sum,
    round_half_away,
    round_half_even,
    safe_ratio,
)
from shopflow.functions.times import (
    AS_OF,
    as_of_date,
    as_of_timestamp,
    elapsed_days_floor,
    elapsed_days_trunc,
    epoch_seconds,
    parse_time,
    utc_ntz,
)

__all__ = [
    "MONEY_DECIMAL",
    "AS_OF",
    "as_of_date",
    "as_of_timestamp",
    "elapsed_days_floor",
    "elapsed_days_trunc",
    "epoch_seconds",
    "money_sum",
    "parse_time",
    "round_half_away",
    "round_half_even",
    "safe_ratio",
    "utc_ntz",
]
