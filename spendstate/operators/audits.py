"""Data-quality audits of the topic, the archive and the lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstate.functions.messages import with_decoded
from spendstate.functions.times import timestamp_to_millis
from spendstate.schemas import TRANSACTION_FIELDS

# JSON types the topic schema requires of each field of an accepted payload.
SCHEMA_TYPES = {
    "uid": ["STRING"],
    "item": ["STRING"],
    "price": ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"],
    "transaction_id": ["STRING"],
    "transaction_ts": ["BIGINT", "INT", "SMALLINT", "TINYINT"],
}


def _matches(type_col: str, allowed: list[str]):
    col = F.col(type_col)
    ok = col.isin([t for t in allowed if t != "DECIMAL"])
    if "DECIMAL" in allowed:
        ok = ok | col.startswith("DECIMAL")
    return F.coalesce(ok, F.lit(False))


def topic_contract(typed: DataFrame) -> DataFrame:
    """Violations of the topic schema per field over accepted payloads.

    ``typed`` holds accepted deliveries decoded with their field types
    (``with_decoded(..., field_types=True)``). A field violates when its value
    is null or not of the schema type: strings for ``uid``, ``item`` and
    ``transaction_id``, a number for ``price``, an integer for
    ``transaction_ts``. One row per field in declared order; one aggregate pass
    with a counter per field.
    """
    counts = typed.agg(
        *[F.count_if(~_matches(f"type_{f}", SCHEMA_TYPES[f])).alias(f) for f in TRANSACTION_FIELDS]
    )
    stacked = ", ".join(f"{i}, '{f}', `{f}`" for i, f in enumerate(TRANSACTION_FIELDS))
    return (
        counts.selectExpr(f"stack({len(TRANSACTION_FIELDS)}, {stacked}) as (pos, field, violations)")
        .orderBy("pos")
        .select("field", F.col("violations").cast("bigint").alias("violations"))
    )


def archive_consistency(history: DataFrame) -> DataFrame:
    """Archive rows whose raw payload disagrees with their typed columns.

    Over rows with a payload: ``undecodable`` when the payload is not one JSON
    object holding the five fields; otherwise the names of differing fields, in
    declared order, comma-joined. ``uid``, ``item`` and ``transaction_id``
    compare as text; ``price`` and ``transaction_ts`` (epoch milliseconds)
    compare as numbers, so a JSON value that is not a number differs; a JSON
    null equals a null column.
    """
    rows = history.where(F.col("data").isNotNull()).select(
        "message_id",
        F.col("transaction_id").alias("col_transaction_id"),
        F.col("uid").alias("col_uid"),
        F.col("item").alias("col_item"),
        F.col("price").alias("col_price"),
        timestamp_to_millis(F.col("transaction_ts")).alias("col_ts"),
        F.col("data").alias("value"),
    )
    decoded = with_decoded(rows, field_types=True).withColumn("_obj", F.try_parse_json("value"))

    def as_text(field: str):
        return F.expr(f"try_variant_get(_obj, '$.{field}', 'string')")

    def as_number(field: str, decoded_col: str):
        kind = F.col(f"type_{field}")
        number = _matches(f"type_{field}", SCHEMA_TYPES["price"])
        return F.when(number, F.col(decoded_col)), number | (kind == "VOID")

    price, price_comparable = as_number("price", "price")
    ts, ts_comparable = as_number("transaction_ts", "transaction_ts")
    undecodable = F.col("reason").isin("malformed", "missing_field")
    diffs = [
        F.when(~as_text("uid").eqNullSafe(F.col("col_uid")), F.lit("uid")),
        F.when(~as_text("item").eqNullSafe(F.col("col_item")), F.lit("item")),
        F.when(~price_comparable | ~price.eqNullSafe(F.col("col_price")), F.lit("price")),
        F.when(
            ~as_text("transaction_id").eqNullSafe(F.col("col_transaction_id")), F.lit("transaction_id")
        ),
        # A time beyond the 64-bit range decodes to null but equals no column.
        F.when(
            ~ts_comparable | F.col("reason").eqNullSafe("out_of_range") | ~ts.eqNullSafe(F.col("col_ts")),
            F.lit("transaction_ts"),
        ),
    ]
    mismatch = F.when(undecodable, F.lit("undecodable")).otherwise(F.concat_ws(",", *diffs))
    return (
        decoded.select("message_id", F.col("col_transaction_id").alias("transaction_id"), mismatch.alias("mismatch"))
        .where(F.col("mismatch") != "")
    )


def duplicate_transactions(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Transaction ids delivered under more than one message id.

    ``messages`` counts distinct message ids; ``in_archive`` says whether the
    archive also holds the id. Both sides are reduced to distinct ids first.
    """
    repeated = (
        transactions.where(F.col("transaction_id").isNotNull())
        .select("transaction_id", "message_id")
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("messages"))
        .where(F.col("messages") > 1)
    )
    archived = (
        history.where(F.col("transaction_id").isNotNull())
        .select("transaction_id")
        .distinct()
        .withColumn("in_archive", F.lit(True))
    )
    return repeated.join(archived, "transaction_id", "left").select(
        "transaction_id",
        F.col("messages").cast("bigint").alias("messages"),
        F.coalesce(F.col("in_archive"), F.lit(False)).alias("in_archive"),
    )


def late_arrivals(transactions: DataFrame, limit_ms: int = 60_000) -> DataFrame:
    """Messages published more than ``limit_ms`` after their event time.

    A lateness beyond the 64-bit range is reported as the largest value.
    """
    lateness = F.coalesce(
        F.try_subtract(timestamp_to_millis(F.col("publish_time")), F.col("transaction_ts")), F.lit(2**63 - 1)
    )
    return (
        transactions.select("message_id", "uid", lateness.alias("lateness_ms"))
        .where(F.col("lateness_ms") > limit_ms)
    )


def key_clashes(uids: DataFrame, max_length: int = 100) -> DataFrame:
    """User ids that clash when case is ignored, or exceed the key length.

    ``uids`` is one column ``uid``. ``case`` rows: one per lower-cased id shared
    by several exact ids, with their number; ``length`` rows: one per lower-cased
    id of an id longer than ``max_length`` characters. One aggregation over the
    distinct ids serves both, so the inputs are read once.
    """
    distinct = uids.where(F.col("uid").isNotNull()).distinct()
    per_fold = distinct.groupBy(F.lower("uid").alias("folded")).agg(
        F.count(F.lit(1)).alias("ids"),
        F.max((F.length("uid") > max_length).cast("int")).alias("too_long"),
    )
    findings = F.array(
        F.when(F.col("ids") > 1, F.struct(F.lit("case").alias("reason"), F.col("ids").alias("variants"))),
        F.when(
            F.col("too_long") == 1,
            F.struct(F.lit("length").alias("reason"), F.lit(1).cast("bigint").alias("variants")),
        ),
    )
    return (
        per_fold.select("folded", F.explode(findings).alias("_f"))
        .where(F.col("_f").isNotNull())
        .select("folded", "_f.reason", F.col("_f.variants").cast("bigint").alias("variants"))
    )


def lookup_drift(lookup: DataFrame, seed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Users whose lookup row differs from the seed recomputed from the archive.

    ``kind``: ``missing`` (seed, no row), ``extra`` (row, no seed), ``cnt``
    (count differs or is null), else ``total`` (null or off by more than
    ``tolerance``). Matching users are not returned.
    """
    left = lookup.select("uid", F.col("total").alias("lookup_total"), F.col("cnt").alias("lookup_cnt"))
    right = seed.select("uid", F.col("total").alias("seed_total"), F.col("cnt").alias("seed_cnt"))
    both = left.withColumn("_in_lookup", F.lit(True)).join(
        right.withColumn("_in_seed", F.lit(True)), "uid", "full_outer"
    )
    kind = (
        F.when(F.col("_in_lookup").isNull(), F.lit("missing"))
        .when(F.col("_in_seed").isNull(), F.lit("extra"))
        .when(F.col("lookup_cnt").isNull() | (F.col("lookup_cnt") != F.col("seed_cnt")), F.lit("cnt"))
        .when(
            F.col("lookup_total").isNull() | (F.abs(F.col("lookup_total") - F.col("seed_total")) > tolerance),
            F.lit("total"),
        )
    )
    return both.select(
        "uid",
        kind.alias("kind"),
        "lookup_total",
        F.col("lookup_cnt").cast("bigint").alias("lookup_cnt"),
        "seed_total",
        F.col("seed_cnt").cast("bigint").alias("seed_cnt"),
    ).where(F.col("kind").isNotNull())
