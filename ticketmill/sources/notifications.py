"""Parse the object store's event notifications for new objects. Supports batch and streaming DataFrames.

A `payload` looks like `{"Records": [{"eventTime", "s3": {"bucket": {"name"}, "object": {"key", "sequencer"}}}]}`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.object_keys import RAW_PREFIX, decode_key, in_zone
from ticketmill.functions.value_types import try_parse_as

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_message(payload: Column) -> Column:
    """Parse the payload into a `[message, sentinel]` array. Any other result means it isn't a single JSON object.

    The JSON parser stops after the first value, so the sentinel is needed to detect trailing text. It holds the
    payload's own hash, so the payload cannot forge it.
    """
    json_array = F.concat(
        F.lit("["), payload, F.lit(',{"closing mark":"'), F.md5(payload), F.lit('"}]')
    )
    return F.from_json(
        json_array,
        "array<struct<Records: variant, `closing mark`: string>>",
        _STRICT_JSON_OPTIONS,
    )


def _get_record_string(path: str) -> Column:
    return F.try_variant_get("record", f"$.{path}", "string")


def route_notifications(messages: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Explode messages into one row per record and assign each record an action.

    Replaces `payload` with `record_no`, `bucket`, `object_key` (still encoded), `sequencer`, `written_at` and
    `action`: `process` for a key under the prefix, `skip` for any other key, `invalid` if the bucket or key is
    missing. A malformed payload produces one `unreadable` row with `record_no` 0 and the raw text in
    `unreadable_payload`. A message without records produces no rows.
    """
    passthrough_cols = [name for name in messages.columns if name != "payload"]
    parsed = F.col("parsed")
    is_fully_parsed = (F.size(parsed) == 2) & (
        F.get(parsed, 1)["closing mark"] == F.md5("payload")
    )
    message = F.get(parsed, 0)
    record_array = message.Records.try_cast("array<variant>")
    has_no_records = message.Records.isNull() | F.is_variant_null(message.Records)
    is_readable = F.coalesce(
        is_fully_parsed
        & message.isNotNull()
        & (has_no_records | record_array.isNotNull()),
        F.lit(False),
    )
    exploded = messages.withColumn("parsed", _parse_message(F.col("payload"))).select(
        *passthrough_cols,
        F.when(~is_readable, F.col("payload")).alias("unreadable_payload"),
        F.posexplode(
            F.when(is_readable, record_array).otherwise(
                F.array(F.lit(None).cast("variant"))
            )
        ).alias("place", "record"),
    )
    is_unreadable = F.col("unreadable_payload").isNotNull()
    records = exploded.select(
        *passthrough_cols,
        F.when(is_unreadable, 0).otherwise(F.col("place") + 1).alias("record_no"),
        _get_record_string("s3.bucket.name").alias("bucket"),
        _get_record_string("s3.object.key").alias("object_key"),
        _get_record_string("s3.object.sequencer").alias("sequencer"),
        try_parse_as(_get_record_string("eventTime"), "timestamp").alias("written_at"),
        "unreadable_payload",
    )
    action = (
        F.when(is_unreadable, "unreadable")
        .when(F.col("bucket").isNull() | F.col("object_key").isNull(), "invalid")
        .when(in_zone(prefix), "process")
        .otherwise("skip")
    )
    return records.withColumn("action", action)


def notified_uploads(messages: DataFrame, prefix: str = RAW_PREFIX) -> DataFrame:
    """Return the records that trigger a load, with `object_key` decoded to match the stored file's key."""
    records = route_notifications(messages, prefix).where(F.col("action") == "process")
    return records.withColumn("object_key", decode_key(F.col("object_key"))).drop(
        "action", "unreadable_payload"
    )
