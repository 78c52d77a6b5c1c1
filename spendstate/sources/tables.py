"""Batch reads of the input tables, each with its declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendstate import schemas

FOOTERS_AT_ONCE = 16


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a batch write to ``path`` finished (its success marker exists)."""
    try:
        spark.read.format("text").load(f"{path}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def _check_declared(spark: SparkSession, path: str, declared: StructType, every_file: bool) -> None:
    """Fail unless the stored columns carry exactly the declared types.

    Parquet readers fill a missing column with nulls and some type changes are
    silently widened; an archive read must fail instead. Only file footers are
    read: one file's, or with ``every_file`` those of all files, several at a time.
    """
    files = spark.read.parquet(path)
    parts = files.inputFiles() if every_file else []
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as readers:
        found = list(readers.map(lambda part: (part, spark.read.parquet(part).schema), parts))
    problems = []
    for part, schema in found or [(path, files.schema)]:
        stored = {f.name: f.dataType for f in schema.fields}
        for field in declared.fields:
            if field.name not in stored:
                problems.append(f"{part}: {field.name}: missing")
            elif stored[field.name] != field.dataType:
                problems.append(
                    f"{part}: {field.name}: stored {stored[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )
    if problems:
        raise ValueError(f"{path} does not match its declared schema: {problems}")


def read_history(spark: SparkSession, path: str, enforce: bool = True, every_file: bool = False) -> DataFrame:
    """The transaction archive, with its ten declared columns and types."""
    if enforce:
        _check_declared(spark, path, schemas.HISTORY, every_file)
    return spark.read.schema(schemas.HISTORY).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A batch view of the live topic: one row per delivery."""
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The keyed lookup table as ``(uid, total, cnt)`` with a 64-bit count."""
    stored = spark.read.schema(schemas.LOOKUP_STORED).parquet(path)
    return stored.select("uid", "total", F.col("cnt").cast("bigint").alias("cnt"))


def read_lookup_batches(spark: SparkSession, path: str) -> DataFrame:
    """Exported lookup rows with their numbers still as text."""
    return spark.read.schema(schemas.LOOKUP_BATCHES).parquet(path)


def read_lookup_calls(spark: SparkSession, path: str) -> DataFrame:
    """One row per seed lookup made by a streaming run."""
    return spark.read.schema(schemas.LOOKUP_CALLS).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The shared events table."""
    return spark.read.schema(schemas.EVENTS).parquet(path)


class Tables:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("txn_history"))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("txn_messages"))

    def lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.path("ltv_lookup"))

    def lookup_batches(self) -> DataFrame:
        return read_lookup_batches(self.spark, self.path("lookup_batches"))

    def lookup_calls(self) -> DataFrame:
        return read_lookup_calls(self.spark, self.path("lookup_calls"))

    def events(self) -> DataFrame:
        return read_events(self.spark, self.path("events"))
