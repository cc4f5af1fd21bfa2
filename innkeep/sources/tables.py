"""Loading the hotel tables with declared schemas.

``Tables`` is an immutable bundle of lazily read DataFrames.  Nothing is
read until a job touches a table, and every read goes through the declared
schema so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.ALL[name]).parquet(table_path(data_dir, name))


class Tables:
    """The hotel tables of one folder, or of one snapshot of it.

    Attribute access (``t.bookings``) reads a table on first use.
    ``replace`` returns a new bundle with some tables swapped, which is how
    change jobs hand on their results without touching the inputs.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None, deduplicated: bool | None = None):
        self._spark = spark
        self._dir = data_dir
        self._frames = dict(frames or {})
        self._dedup = deduplicated

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def data_dir(self) -> str | None:
        return self._dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if name not in schemas.ALL or self._dir is None:
                raise AttributeError(name)
            self._frames[name] = read_table(self._spark, self._dir, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self._spark, self._dir, merged, False)

    @property
    def deduplicated(self) -> bool:
        """True for a folder whose manifest says that its tables hold no repeated rows."""
        if self._dedup is None:
            self._dedup = self._dir is not None and without_repeats(self._spark, self._dir)
        return self._dedup

    # Stored copies: bookings and audit_logs may hold exact repeated rows.
    # Rows equal in their key are copies, so keeping one row per key is the
    # same as dropping exact repeats, and it shuffles on the key only.  A
    # validated snapshot is already free of repeats and skips the shuffle.
    @property
    def bookings_once(self) -> DataFrame:
        return self.bookings if self.deduplicated else self.bookings.dropDuplicates(["booking_id"])

    @property
    def audit_once(self) -> DataFrame:
        return self.audit_logs if self.deduplicated else self.audit_logs.dropDuplicates(["log_id"])


SNAPSHOT_MANIFEST = "_manifest.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def without_repeats(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` is a snapshot from which repeated rows were removed."""
    path = f"{folder.rstrip('/')}/{SNAPSHOT_MANIFEST}"
    return path_exists(spark, path) and all(
        row["deduplicated"] for row in spark.read.parquet(path).select("deduplicated").collect())


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def read_jdbc_table(spark: SparkSession, url: str, name: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read one stored table from a live database with its declared schema.

    The read is split into ``partitions`` range queries on the numeric
    ``key`` between ``lower`` and ``upper`` so that executors read in
    parallel; the columns are then cast to the declared types.
    """
    df = spark.read.jdbc(url, name, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    declared = schemas.ALL[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
