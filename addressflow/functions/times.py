"""Column expressions for timestamps without a time zone, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def month_label(timestamp: str) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return expr(f"substring_index(CAST(CAST({timestamp} AS DATE) AS STRING), '-', 2)")


def parse_strict_timestamp(text: str) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd HH:mm:ss`` timestamp; null for anything else."""
    return expr(
        f"if({text} RLIKE r'{_TIME_FORM}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )
