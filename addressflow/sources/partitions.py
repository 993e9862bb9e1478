"""Hash partitioning by key, to limit how much data updates rewrite and joins shuffle.

Each partition is a folder in Spark's native partition layout, such as ``address_key_hash_mod_64=7``,
so an update rewrites only the folders containing its keys. Each partition is also exactly one Spark
bucket, so a join on the key shuffles only the other side. Spark gets bucketing metadata only from
its catalog, so the data is registered as external tables; dropping one does not delete its files.
"""

import hashlib
import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, raise_error, when

from addressflow.functions.text import quoted
from addressflow.sources.folders import MARK_SUCCESS, PARTITION_INFIX, qualify_path

# Target maximum partition size. A table is repartitioned once partitions exceed GROWTH times this.
PARTITION_BYTES, GROWTH = 64 << 20, 4
MIN_PARTITIONS, MAX_PARTITIONS = 8, 65_536

_FOLDER = re.compile(rf".*/(\w+){PARTITION_INFIX}([0-9]+)=[0-9]+")


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning on column ``key`` into ``count`` partitions."""

    key: str
    count: int

    @classmethod
    def of(cls, folders: Sequence[str]) -> Self | None:
        """Infer the partitioning of a table's active folders; return None unless all share one."""
        layouts = {
            match and match.groups() for match in map(_FOLDER.fullmatch, folders)
        }
        if len(layouts) != 1 or None in layouts:
            return None
        key, count = layouts.pop()
        return cls(key, int(count))

    @classmethod
    def for_size(cls, key: str, n_bytes: int) -> Self:
        """Choose a partitioning for a table of ``n_bytes`` bytes."""
        count = MIN_PARTITIONS
        while count < MAX_PARTITIONS and count * PARTITION_BYTES < n_bytes:
            count *= 2
        return cls(key, count)

    def is_outgrown(self, n_bytes: int) -> bool:
        """Return whether a table of ``n_bytes`` bytes should be repartitioned."""
        return (
            self.count < MAX_PARTITIONS
            and n_bytes > GROWTH * self.count * PARTITION_BYTES
        )

    def touched_by(self, rows: DataFrame) -> set[int]:
        """Return the partition IDs of ``rows``. The key's type must match the table schema."""
        return {
            part_id for (part_id,) in rows.selectExpr(self._number).distinct().collect()
        }

    def save(self, rows: DataFrame, folder: str, only: Collection[int] = ()) -> None:
        """Write ``rows`` to a new ``folder``, with one subfolder per partition.

        If ``only`` is given, ``rows`` is the full content of those partitions: each gets a
        subfolder even if it is empty, and a row from any other partition fails the write.
        """
        spark = rows.sparkSession
        name = f"addressflow_{uuid.uuid4().hex}"
        column = f"{self.key}{PARTITION_INFIX}{self.count}"
        part_id = expr(self._number)
        self._declare(
            spark, name, rows.schema.toNullable().toDDL(), f"{column} INT", folder
        )
        try:
            if only:
                specs = " ".join(
                    f"PARTITION ({column} = {partition})" for partition in only
                )
                spark.sql(f"ALTER TABLE {name} ADD {specs}")
                error_expr = raise_error(
                    "a row lies outside the partitions that are rewritten"
                )
                part_id = when(part_id.isin(*only), part_id).otherwise(error_expr)
            # Rebalance so that a small partition goes to one task and a large one to many.
            rows.withColumn(column, part_id).hint("rebalance", column).write.insertInto(
                name
            )
        finally:
            spark.sql(f"DROP TABLE {name}")

    def read_buckets(
        self, spark: SparkSession, path: str, schema: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read ``folders`` of the table at ``path`` as a bucketed table.

        Each table has one catalog entry, with its folders registered as partitions.
        """
        name = f"addressflow_{hashlib.sha256(repr((self, path, schema)).encode()).hexdigest()[:32]}"
        self._declare(spark, name, schema, "_folder STRING", path)
        subdirs = [quoted(folder.removeprefix(f"{path}/")) for folder in folders]
        specs = " ".join(
            f"PARTITION (_folder = {folder}) LOCATION {folder}" for folder in subdirs
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")
        return (
            spark.table(name)
            .filter(f"_folder IN ({', '.join(subdirs)})")
            .drop("_folder")
        )

    @property
    def _number(self) -> str:
        """SQL expression for the partition ID, identical to Spark's bucket assignment."""
        return f"pmod(hash({self.key}), {self.count})"

    def _declare(
        self, spark: SparkSession, name: str, schema: str, by: str, location: str
    ) -> None:
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet
            OPTIONS ('{MARK_SUCCESS}' 'true') PARTITIONED BY ({by})
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS
            LOCATION {quoted(qualify_path(spark, location))}""")


def partition_of(folder: str) -> int:
    """Parse the partition ID from a folder path."""
    return int(folder.rpartition("=")[2])
