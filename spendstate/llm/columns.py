"""Shared plumbing of the text operators: Arrow passes over whole columns."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendstate.config import ensure_checkpoint_dir, new_run_dir, ship_code_with_tasks

# Rows of one Arrow batch. Texts run to hundreds of kilobytes, so batches are
# kept small: a Python worker holds one batch at a time.
ROWS_PER_BATCH = 1000


def prepare_text_session(spark: SparkSession) -> SparkSession:
    """Settings the text operators rely on; returns the session."""
    ship_code_with_tasks()
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark


def add_columns(
    df: DataFrame,
    source: str,
    added: str,
    compute: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """``df`` with columns computed from the text column ``source``.

    ``added`` declares the new columns as a DDL string. A column of ``df`` that
    already has one of those names is replaced. ``compute`` is called once per
    task and returns the function from an Arrow column of ``source`` to the new
    columns' values. No row moves: the pass has no shuffle and streams batches.
    """
    prepare_text_session(df.sparkSession)
    new = T.StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in new.names]
    fed = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"))
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    types = [_arrow_type(f.dataType) for f in new.fields]
    names = schema.names

    def run(batches):
        function = compute()
        for batch in batches:
            columns = batch.columns
            values = function(columns[-1])
            made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays(columns[:-1] + made, names=names)

    return fed.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return {
        T.StringType(): pa.string(),
        T.BinaryType(): pa.binary(),
        T.BooleanType(): pa.bool_(),
        T.IntegerType(): pa.int32(),
        T.LongType(): pa.int64(),
        T.DoubleType(): pa.float64(),
    }[kind]


def shared(spark: SparkSession, value) -> Callable:
    """Send ``value`` to every executor once; the result returns it in a task.

    Objects of this package's classes travel with their code, so executors need
    no installed copy of the package.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(packed.value)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def stored(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later reads neither recompute it nor depend on the executors that made it.
    """
    folder = new_run_dir(df.sparkSession, step)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def share_of(rows: DataFrame, key: str, share: float) -> DataFrame:
    """A fixed share of ``rows``, chosen by a hash of ``key``; however small, it isn't rounded to nothing."""
    return rows.where(F.xxhash64(key) <= min(int(share * 2**64) - 2**63, 2**63 - 1))


def splittable(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out anew, so that a join on ``keys`` shuffles both its sides.

    An aggregate by ``keys`` is already partitioned by them. Joining it as it is
    saves a shuffle, but adaptive execution then cannot split a key that holds
    much of the other side.
    """
    return df.repartition(F.xxhash64(*keys))
