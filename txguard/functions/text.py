"""Number-to-text formatting for report tables.

Texts are formatted with correct rounding of the exact binary value (round
half to even on exact ties), the way report readers and most SQL engines
print numbers. Java's formatter rounds the shortest decimal form half up
instead, which differs on ties such as 0.8125 to three places, so this one
step runs as an Arrow-batched pandas function over the few report rows.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_text(x: Column, decimals: int, suffix: str = "") -> Column:
    """x printed with ``decimals`` places and an optional suffix; NULL stays NULL."""

    @F.pandas_udf("string")
    def _fmt(v: pd.Series) -> pd.Series:
        return v.map(lambda a: None if pd.isna(a) else f"{float(a):.{decimals}f}{suffix}")

    return _fmt(x.cast("double"))
