"""Size thresholds that select between an operator's small-data and fully distributed code paths.

No threshold drops or truncates data: above it, the operator uses a different execution strategy.
Each can be set per session, e.g. ``spark.conf.set("spark.steadyk.taskRows", 200_000)``.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Limit:
    """A size threshold read from the Spark session configuration."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum centre coordinates to collect and broadcast to every task (32 MB).
BROADCAST_VALUES = Limit("spark.steadyk.broadcastValues", 4_000_000)

# Maximum rows of a narrow key table in a broadcast join.
BROADCAST_ROWS = Limit("spark.steadyk.broadcastRows", 200_000)

# Maximum centre coordinates to inline in a query plan as literals.
LITERAL_VALUES = Limit("spark.steadyk.literalValues", 128)

# Maximum coordinates in one group of points for a single task to cluster (16 MB).
TASK_VALUES = Limit("spark.steadyk.taskValues", 2_000_000)

# Maximum narrow rows in one group for a single task to rank or link.
TASK_ROWS = Limit("spark.steadyk.taskRows", 1_000_000)

# Target average number of values per shuffle partition, across all its groups (128 MB).
PARTITION_VALUES = Limit("spark.steadyk.partitionValues", 16_000_000)

# Maximum connectivity matrix cells, summed over one group's runs, for a single task to count.
TASK_CELLS = Limit("spark.steadyk.taskCells", 20_000_000)

# Labels per tile side when a consensus matrix is too large for a single task.
TILE_LABELS = Limit("spark.steadyk.tileLabels", 32_768)


def collect_up_to(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).toArrow()
    return rows if len(rows) <= max_rows else None


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Return a narrow DataFrame with a broadcast hint, or None if it exceeds ``BROADCAST_ROWS``."""
    rows = collect_up_to(df, BROADCAST_ROWS.of(df))
    return None if rows is None else F.broadcast(df.sparkSession.createDataFrame(rows))
