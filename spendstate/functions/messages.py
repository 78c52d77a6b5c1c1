"""Decoding and encoding of transaction messages as JVM-side column expressions.

Decoding rules (the producers' lenient JSON mapping):

* the payload must be exactly one JSON object in standard syntax -- double
  quotes, no array, nothing after the closing brace; a repeated key keeps its
  last value (``spark.sql.variant.allowDuplicateKeys``, see ``config``);
* the keys ``uid``, ``item``, ``price``, ``transaction_id`` and
  ``transaction_ts`` must be present and spelled exactly; other keys are ignored;
* ``uid`` must be a JSON string -- it is the grouping key;
* ``item`` and ``transaction_id``: the string, else null;
* ``price``: a JSON number as a double, anything else (text, true, null) 0.0;
* ``transaction_ts``: a JSON number truncated toward zero to 64-bit epoch
  milliseconds, anything else 0; a number outside the 64-bit range rejects.

A payload that breaks a rule gets a ``reason`` instead of failing the job,
checked in this order: ``malformed``, ``missing_field``, ``null_key``,
``out_of_range``. Accepted rows have a null ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstate.schemas import TRANSACTION_FIELDS

# Reasons a payload is rejected, in the order they are checked.
REJECT_REASONS = ["malformed", "missing_field", "null_key", "out_of_range"]

# Variant type names of JSON numbers as reported by schema_of_variant.
_NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]

# The payload is parsed as the first element of a two-element array whose second
# element is a hash of the payload. The JSON parser stops at the end of the first value and
# ignores what follows, so text after the object would otherwise go unnoticed;
# inside the array it breaks the syntax or displaces the hash, which no payload
# can contain of itself.
def _end_marker(value_col: str) -> Column:
    return F.md5(F.col(value_col).cast("binary"))


# The first double beyond the largest 64-bit integer.
_TOO_LARGE = 2.0**63


def _is_number(type_name: Column) -> Column:
    return type_name.isin(_NUMBER_TYPES) | type_name.startswith("DECIMAL")


def with_decoded(df: DataFrame, value_col: str = "value", field_types: bool = False) -> DataFrame:
    """Add the five decoded transaction fields and ``reason`` to ``df``.

    ``transaction_ts`` is epoch milliseconds (bigint). The parsed payload is
    dropped again, so only the added columns travel further. With
    ``field_types`` the JSON type name of each field is kept as
    ``type_<field>`` (null when absent, ``VOID`` for a JSON null).
    """
    marker = _end_marker(value_col)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit(',"'), marker, F.lit('"]')))
    staged = df.withColumn("_wrapped", wrapped)
    # Fields are read straight from the wrapped payload by path; a payload that
    # is not an object yields no fields at all.
    for field in TRANSACTION_FIELDS:
        staged = staged.withColumn(f"_v_{field}", F.expr(f"variant_get(_wrapped, '$[0].{field}')"))
    for field in TRANSACTION_FIELDS:
        staged = staged.withColumn(f"_t_{field}", F.expr(f"schema_of_variant(_v_{field})"))
    ends_cleanly = F.coalesce(
        (F.expr("try_variant_get(_wrapped, '$[1]', 'string')") == marker)
        & F.expr("variant_get(_wrapped, '$[2]')").isNull(),
        F.lit(False),
    )
    # Only payloads missing a key need the (costlier) object test.
    is_object = F.expr("schema_of_variant(variant_get(_wrapped, '$[0]'))").startswith("OBJECT")

    def text(field: str) -> Column:
        return F.when(
            F.col(f"_t_{field}") == "STRING", F.expr(f"variant_get(_v_{field}, '$', 'string')")
        )

    ts_number = _is_number(F.col("_t_transaction_ts"))
    # A double of 2^63 would be cast to the largest integer instead of failing.
    ts_fits = ~F.col("_t_transaction_ts").isin("DOUBLE", "FLOAT") | (
        F.expr("try_variant_get(_v_transaction_ts, '$', 'double')") < _TOO_LARGE
    )
    ts_value = F.when(ts_fits, F.expr("try_variant_get(_v_transaction_ts, '$', 'bigint')"))
    present = [F.col(f"_v_{f}").isNotNull() for f in TRANSACTION_FIELDS]
    all_present = present[0]
    for p in present[1:]:
        all_present = all_present & p
    reason = (
        F.when(~ends_cleanly, F.lit("malformed"))
        .when(~all_present, F.when(is_object, F.lit("missing_field")).otherwise(F.lit("malformed")))
        .when(F.col("_t_uid") != "STRING", F.lit("null_key"))
        .when(ts_number & ts_value.isNull(), F.lit("out_of_range"))
    )
    fields = F.struct(
        text("uid").alias("uid"),
        text("item").alias("item"),
        F.when(_is_number(F.col("_t_price")), F.expr("variant_get(_v_price, '$', 'double')"))
        .otherwise(F.lit(0.0))
        .alias("price"),
        text("transaction_id").alias("transaction_id"),
        F.when(ts_number, ts_value).otherwise(F.lit(0).cast("bigint")).alias("transaction_ts"),
        reason.alias("reason"),
        *([F.col(f"_t_{f}").alias(f"type_{f}") for f in TRANSACTION_FIELDS] if field_types else []),
    )
    # Generating the decoded fields (one row per input row) fences them off:
    # filters on ``reason`` stay above the generator instead of being pushed
    # down and re-parsing the payload once per use.
    decoded = staged.select(*df.columns, F.inline(F.array(fields)))
    return decoded


def encode_transaction(
    uid: str = "uid",
    item: str = "item",
    price: str = "price",
    transaction_id: str = "transaction_id",
    transaction_ts: str = "transaction_ts",
) -> Column:
    """Compact JSON of a transaction: fields in declared order, nulls written out.

    Doubles are written as the shortest text that reads back to the same value,
    always with a fraction digit (``10.0``); non-ASCII text is written as is.
    """
    record = F.struct(
        F.col(uid).alias("uid"),
        F.col(item).alias("item"),
        F.col(price).cast("double").alias("price"),
        F.col(transaction_id).alias("transaction_id"),
        F.col(transaction_ts).cast("bigint").alias("transaction_ts"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def encode_state(total: str = "total", cnt: str = "cnt") -> Column:
    """Compact JSON of a user state, ``{"total":T,"count":C}``."""
    record = F.struct(F.col(total).cast("double").alias("total"), F.col(cnt).cast("bigint").alias("count"))
    return F.to_json(record, {"ignoreNullFields": "false"})
