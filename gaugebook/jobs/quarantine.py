"""Idempotent quarantine writes, so that a rerun neither loses nor duplicates rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from gaugebook.sources.store import Store, TableSpec

ROW_BUCKETS = 1 << 20


def append_to_quarantine(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Append the rows that are not already stored (``EXCEPT ALL`` semantics) and return the table.

    The comparison is limited to stored rows in the same partitions and hash buckets as the input.
    """
    table = store[spec]
    if not table.version():
        return table.append(df)
    existing = table.read(spec.partition.holding(df) if spec.partition else None)
    incoming = df.select(
        *(col(field.name).cast(field.dataType) for field in existing.schema)
    )
    bucket = pmod(xxhash64(*existing.columns), lit(ROW_BUCKETS))
    buckets = broadcast(incoming.select(bucket.alias("row_bucket")).distinct())
    return table.append(
        incoming.exceptAll(
            existing.join(buckets, bucket == col("row_bucket"), "left_semi")
        )
    )
