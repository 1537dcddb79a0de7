"""Parse object store event notifications for new files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.binding import evaluate_once
from footfall.functions.strict_json import JSON_OBJECT_TYPE, json_type, parse_strict
from footfall.functions.text import decode_url_key
from footfall.sources.landing import skip_quarantined


def explode_notice_records(notifications: DataFrame) -> DataFrame:
    """Return one row per record, including malformed records, with the key URL-decoded."""
    records = notifications.select(
        "delivery_id", "received_at", F.posexplode("records").alias("offset", "record")
    )
    return records.select(
        "delivery_id",
        (F.col("offset") + 1).alias("record_no"),
        "received_at",
        F.col("record.s3.bucket.name").alias("bucket"),
        decode_url_key(F.col("record.s3.object.key")).alias("object_key"),
        F.col("record.s3.object.size").alias("size"),
    )


def is_malformed() -> Column:
    """Return whether a record is missing its bucket or object key."""
    return F.col("bucket").isNull() | F.col("object_key").isNull()


def get_file_notifications(notifications: DataFrame) -> DataFrame:
    """Return well-formed records for files outside quarantine. ``size`` may be null."""
    return skip_quarantined(
        explode_notice_records(notifications).filter(~is_malformed())
    )


def parse_arrivals(notifications: DataFrame) -> DataFrame:
    """Return the files to validate, one row per record. A missing size defaults to 0."""
    return get_file_notifications(notifications).fillna(0, "size")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each JSON ``message``, adding its ``records`` and a ``readable`` flag.

    A message must be an object whose ``Records``, if present, is an array. Record values of the
    wrong type become null, so that one bad record does not invalidate the others.
    """

    def parse_record(record: Column) -> Column:
        def extract_field(path: str, expected_json_type: str, data_type: str) -> Column:
            value = F.try_variant_get(record, f"$.s3.{path}", "variant")
            typed_value = F.when(
                json_type(value) == expected_json_type, value.try_cast(data_type)
            )
            return typed_value.alias(path.partition(".")[2])

        bucket = F.struct(extract_field("bucket.name", "string", "string"))
        s3_object = F.struct(
            extract_field("object.key", "string", "string"),
            extract_field("object.size", "number", "long"),
        )
        return F.struct(
            F.struct(bucket.alias("bucket"), s3_object.alias("object")).alias("s3")
        )

    raw_records = F.col("members")["Records"]
    return (
        messages.withColumn(
            "members", evaluate_once(parse_strict(F.col("message"), JSON_OBJECT_TYPE))
        )
        .withColumns(
            {
                "records": F.transform(
                    raw_records.try_cast("array<variant>"), parse_record
                ),
                "readable": F.col("members").isNotNull()
                & json_type(raw_records).isin("array", "null"),
            }
        )
        .drop("members")
    )
