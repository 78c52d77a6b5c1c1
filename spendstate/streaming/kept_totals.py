"""Archive totals that are added to day by day instead of being recomputed.

The running sums of all users lie in a table beside a log of the days they hold. Adding
days reads only those days of the archive, and a day in the log is not added again, so
a load can be repeated after a failure. Two copies take turns: a new one is complete
once its log is written, and until then the other one counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstate.operators.seeds import advance_totals
from spendstate.sources.tables import committed

SUMS = "uid string, price_sum double, prices bigint, n bigint"
LOG = "step bigint, day date"
DAY = dt.timedelta(days=1)


class KeptTotals:
    """Running sums per user below ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _newest(self, spark: SparkSession) -> tuple[int, list[dt.date | None]]:
        """The number of the last complete step, and the days added so far."""
        newest, days = 0, []
        for copy in (0, 1):
            path = f"{self.root}/copy-{copy}/days"
            if committed(spark, path):
                rows = spark.read.schema(LOG).parquet(path).collect()
                if rows and rows[0].step > newest:
                    newest, days = rows[0].step, [row.day for row in rows]
        return newest, days

    def sums(self, spark: SparkSession) -> DataFrame:
        """uid, price_sum, prices (how many rows had one) and n (rows with a uid)."""
        step, _ = self._newest(spark)
        if not step:
            return spark.createDataFrame([], SUMS)
        return spark.read.schema(SUMS).parquet(f"{self.root}/copy-{step % 2}/sums")

    def days(self, spark: SparkSession) -> list[dt.date | None]:
        """The days whose rows are in the sums; None stands for rows without a date."""
        return self._newest(spark)[1]

    def add_days(self, history: DataFrame, first: dt.date, last: dt.date) -> None:
        """Add the archive rows of the UTC days from ``first`` to ``last``, if not yet added."""
        done = set(self.days(history.sparkSession))
        days = [first + n * DAY for n in range((last - first).days + 1)]
        missing = [day for day in days if day not in done]
        if missing:
            # The bounds reach the Parquet reader; days in between that were added are left out.
            start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (missing[0], missing[-1] + DAY))
            rows = history.where((F.col("transaction_ts") >= F.lit(start)) & (F.col("transaction_ts") < F.lit(end)))
            added = [day for day in days if missing[0] < day < missing[-1] and day in done]
            self._add(rows.where(~F.to_date("transaction_ts").isin(added)) if added else rows, missing)

    def add_undated(self, history: DataFrame) -> None:
        """Add the archive rows without an event time, if not yet added."""
        if None not in self.days(history.sparkSession):
            self._add(history.where(F.col("transaction_ts").isNull()), [None])

    def _add(self, rows: DataFrame, days: list[dt.date | None]) -> None:
        spark = rows.sparkSession
        step, done = self._newest(spark)
        folder = f"{self.root}/copy-{(step + 1) % 2}"
        # An unfinished log must not make the old sums beneath it count.
        log = spark.createDataFrame([(step + 1, day) for day in done + days], LOG).coalesce(1)
        spark.createDataFrame([], LOG).write.mode("overwrite").parquet(f"{folder}/days")
        advance_totals(self.sums(spark), rows).write.mode("overwrite").parquet(f"{folder}/sums")
        log.write.mode("overwrite").parquet(f"{folder}/days")
