"""Change log tables that streams update by appending only the rows changed in each micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from gaugebook.operators.reach import split_by_batch_overlap
from gaugebook.sources.store import Store, TableSpec

# Drop superseded rows at this batch ID and each later power of two, keeping the amortized cost per batch constant.
FIRST_COMPACTION = 16


@dataclass(frozen=True)
class ChangeLog:
    """An append-only table where the current row for each ``key`` is the one with the highest ``precedence``.

    Reads deduplicate by key, so duplicate writes, such as retries after a crash, are harmless.
    """

    spec: TableSpec
    key: Sequence[str]
    precedence: Sequence[str] = ("batch_id",)

    def record(self, store: Store, changes: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's changed rows and compact the log when due."""
        log_df = store[self.spec].append(changes.withColumn("batch_id", lit(batch_id)))
        if batch_id >= FIRST_COMPACTION and batch_id.bit_count() == 1:
            store[self.spec].replace(self.latest(log_df))

    def current(self, store: Store) -> DataFrame:
        """Return the current row for each key."""
        return self.latest(store[self.spec].read()).drop("batch_id")

    def current_near(
        self, store: Store, batch_df: DataFrame, date_col: str
    ) -> DataFrame:
        """Return the current rows for the locations and dates in ``batch_df``. May include extra keys."""
        overlapping, _ = split_by_batch_overlap(
            store[self.spec].read(self.spec.partition.holding(batch_df)),
            batch_df,
            date_col,
        )
        return self.latest(overlapping).drop("batch_id")

    def latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence."""
        row_struct = struct(
            *self.precedence, *df.drop(*self.key, *self.precedence).columns
        )
        return (
            df.groupBy(*self.key)
            .agg(F.max(row_struct).alias("row"))
            .select(*self.key, "row.*")
            .select(df.columns)
        )
