"""Building blocks shared by the jobs: the decoded topic, seeds and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstate.config import prepare_session
from spendstate.operators import messages as msg_ops
from spendstate.operators import seeds as seed_ops
from spendstate.operators import totals as total_ops
from spendstate.sources.tables import Tables


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    prepare_session(spark)
    return Tables(spark, tables_dir)


def decoded_topic(tables: Tables) -> DataFrame:
    return msg_ops.decode_messages(tables.messages())


def live_transactions(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    """Accepted messages, one row per message id."""
    return msg_ops.distinct_accepted(decoded_topic(tables), columns)


def archive_seed(tables: Tables) -> DataFrame:
    return seed_ops.seed_projection(tables.history())


def current_totals(tables: Tables) -> DataFrame:
    txns = live_transactions(tables, ["message_id", "uid", "price"])
    return total_ops.current_totals(archive_seed(tables), txns)
