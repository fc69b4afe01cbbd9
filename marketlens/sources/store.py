"""The marketing store: campaign, lead and event tables at one storage location.

Layout under the store root::

    campaigns/v=000000/part-*.parquet   keyed tables: one folder per version,
    campaigns/v=000001/...               the largest version is current
    leads/v=000000/...
    events/part-*.parquet               append-only log

Opening a location creates each absent table empty with its fixed schema and
leaves present tables untouched.  A merge writes a new version instead of
overwriting the files it reads, so readers of the previous version are never
disturbed; nothing in the store is ever overwritten or deleted.  Paths go through Hadoop's FileSystem, so any Hadoop-supported store
(HDFS, S3, local disk) works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import STORE_SCHEMAS, conform

KEYED_TABLES = ("campaigns", "leads")
LOG_TABLES = ("events",)


class MarketingStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def _fs(self):
        return self._path("").getFileSystem(self._conf)

    def _exists(self, rel: str) -> bool:
        return self._fs().exists(self._path(rel))

    def versions(self, table: str) -> list[int]:
        if not self._exists(table):
            return []
        out = []
        for st in self._fs().listStatus(self._path(table)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v=") and self._fs().exists(
                self._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            ):
                out.append(int(name[2:]))
        return sorted(out)

    # -- public API ----------------------------------------------------------
    @classmethod
    def open(cls, spark: SparkSession, root: str, seed: dict[str, DataFrame] | None = None) -> "MarketingStore":
        """Open the store at ``root``, creating absent tables empty with their schemas.

        ``seed`` optionally gives the initial rows of absent keyed tables (conformed to
        the table schema); present tables are never touched."""
        store = cls(spark, root)
        for table in KEYED_TABLES:
            if not store.versions(table):
                initial = (seed or {}).get(table)
                store._write_version(table, initial if initial is not None else
                                     spark.createDataFrame([], STORE_SCHEMAS[table]), store._next_version(table))
        for table in LOG_TABLES:
            if not store._exists(f"{table}/_SUCCESS"):
                spark.createDataFrame([], STORE_SCHEMAS[table]).write.mode("append").parquet(f"{store.root}/{table}")
        return store

    def _next_version(self, table: str) -> int:
        """One past every version folder present, complete or not, so no folder is reused."""
        if not self._exists(table):
            return 0
        names = [st.getPath().getName() for st in self._fs().listStatus(self._path(table))]
        numbers = [int(n[2:]) for n in names if n.startswith("v=")]
        return max(numbers) + 1 if numbers else 0

    def _write_version(self, table: str, df: DataFrame, version: int) -> None:
        conform(df, STORE_SCHEMAS[table]).write.parquet(f"{self.root}/{table}/v={version:06d}")

    def path_of(self, table: str) -> str:
        if table in LOG_TABLES:
            return f"{self.root}/{table}"
        return f"{self.root}/{table}/v={self.versions(table)[-1]:06d}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMAS[table]).parquet(self.path_of(table))

    def write_new_version(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of a keyed table and return its number."""
        version = self._next_version(table)
        self._write_version(table, df, version)
        return version

    def append(self, table: str, df: DataFrame) -> None:
        conform(df, STORE_SCHEMAS[table]).write.mode("append").parquet(f"{self.root}/{table}")

    def max_event_id(self) -> int:
        value = self.read("events").agg(F.max("id")).collect()[0][0]
        return int(value or 0)

    def row_counts(self) -> DataFrame:
        counts = [
            self.read(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
            for t in ("campaigns", "leads", "events")
        ]
        return counts[0].unionByName(counts[1]).unionByName(counts[2])

    def register_views(self) -> None:
        for t in ("campaigns", "leads", "events"):
            self.read(t).createOrReplaceTempView(t)
