"""Current state of every appeal across repeated exports.

The same appeal recurs in later exports.  The current row is the one from the latest export
(ties: greater file name, then greater row number).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def appeal_current_state(appeals: DataFrame) -> DataFrame:
    """One row per appeal: the winning row's status and position, first export time and row count.

    ``appeals`` are export rows, or the status rows kept of them (``sinks.write_status_rows``).
    """
    agg = appeals.groupBy("appeal_id").agg(
        F.max(F.struct("exported_at", "export_file", "row_no", "status")).alias("_w"),
        F.min("exported_at").alias("first_exported_at"), F.count(F.lit(1)).alias("n_rows"))
    return agg.select("appeal_id", F.col("_w.status").alias("status"), F.col("_w.export_file").alias("export_file"),
                      F.col("_w.row_no").alias("row_no"), F.col("_w.exported_at").alias("exported_at"),
                      "first_exported_at", "n_rows")
