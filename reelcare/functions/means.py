"""Sums and means of doubles that are independent of row order and partitioning.

Values are cast to their printed decimal representation with scale 18, so 0.1 + 0.2 + 0.3 equals 3 * 0.2.
Magnitudes of 1e6 or more use scale 8, and only those of 1e16 or more are summed as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for the sum of ten trillion values below a million.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_mean(column: str, frequency: str = "1") -> Column:
    """Return the mean of a column's non-null values weighted by ``frequency``, or null if there are none.

    Decimal arithmetic is slow, so pre-aggregate low-cardinality columns into value counts.
    """
    magnitude = f"abs({column})"
    count = f"sum(IF({column} IS NULL, NULL, {frequency}))"

    def build_decimal_sum(condition: str, scale: int) -> str:
        return f"sum(CAST(IF({condition}, {column}, NULL) AS decimal(24,{scale})) * CAST({frequency} AS decimal(13)))"

    small_sum = f"coalesce({build_decimal_sum(f'{magnitude} < 1e6', 18)}, 0)"
    large_sum = build_decimal_sum(f"{magnitude} >= 1e6 AND {magnitude} < 1e16", 8)
    double_sum = f"sum(IF({magnitude} >= 1e16, {column} * {frequency}, 0))"
    decimal_part = f"coalesce(double(({small_sum} + {large_sum}) / {count}), double({small_sum} / {count}))"
    return F.expr(f"{decimal_part} + {double_sum} / {count}")
