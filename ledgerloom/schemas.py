"""Schemas of the source feeds and published tables.

Source fields are read as strings, so the silver layer validates values exactly as they were sent.
"""

from collections.abc import Iterable, Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACCOUNT_FIELDS = (
    "account_id",
    "customer_ref",
    "account_type",
    "account_status",
    "open_date",
    "product_tier",
    "digital_channel",
    "credit_limit",
    "current_balance",
    "last_activity_date",
)
CUSTOMER_FIELDS = (
    "customer_id",
    "gender",
    "province",
    "income_band",
    "segment",
    "risk_score",
    "kyc_status",
    "dob",
)
CUSTOMER_FILE_FIELDS = (*CUSTOMER_FIELDS, "branch_note")
TRANSACTION_TEXT_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "transaction_time",
    "transaction_type",
    "merchant_category",
    "amount",
    "currency",
    "channel",
)

# The transaction channels supported by the bank.
CHANNELS = ("POS", "APP", "ATM", "EFT", "USSD", "INTERNAL")


def text_fields(names: Iterable[str]) -> list[StructField]:
    """Return nullable string fields with the given names."""
    return [StructField(name, StringType()) for name in names]


def text_paths(schema: StructType) -> Iterator[str]:
    """Yield the dotted path of every string field, including those nested in structs."""
    for field in schema:
        if isinstance(field.dataType, StringType):
            yield field.name
        elif isinstance(field.dataType, StructType):
            yield from (f"{field.name}.{path}" for path in text_paths(field.dataType))


SEQ_NO = StructField("seq_no", LongType())

_LOCATION = StructType(text_fields(["province", "city", "coordinates"]))
_METADATA = StructType(
    [
        *text_fields(["device_id", "session_id"]),
        StructField("retry_flag", BooleanType()),
    ]
)

TRANSACTION = StructType(
    [
        *text_fields(TRANSACTION_TEXT_FIELDS),
        StructField("location", _LOCATION),
        StructField("metadata", _METADATA),
    ]
)
RAW_TRANSACTION = StructType([SEQ_NO, *TRANSACTION])
RAW_ACCOUNT = StructType([SEQ_NO, *text_fields(ACCOUNT_FIELDS)])
RAW_CUSTOMER = StructType([SEQ_NO, *text_fields(CUSTOMER_FIELDS)])

# A streaming event is a transaction plus merchant_subcategory and source file metadata.
EVENT = StructType(
    [
        SEQ_NO,
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        *TRANSACTION,
        StructField("merchant_subcategory", StringType()),
    ]
)
ACCOUNT_UPDATE = StructType(
    [SEQ_NO, StructField("changed_at", TimestampType()), *text_fields(ACCOUNT_FIELDS)]
)

# Archived daily deliveries that follow the initial extract.
DELIVERY_NO = StructField("delivery_no", LongType())
DELIVERED_TRANSACTION = StructType(
    [*TRANSACTION, *text_fields(["merchant_subcategory"])]
)
DAILY_TRANSACTION = StructType([SEQ_NO, DELIVERY_NO, *DELIVERED_TRANSACTION])
DAILY_ACCOUNT = StructType([SEQ_NO, DELIVERY_NO, *text_fields(ACCOUNT_FIELDS)])
DAILY_CUSTOMER = StructType([SEQ_NO, DELIVERY_NO, *text_fields(CUSTOMER_FIELDS)])

LINE = StructType([SEQ_NO, *text_fields(["file_name", "line_text"])])
RULE = StructType(
    [
        StructField("rule_id", LongType()),
        *text_fields(["rule_set", "rule_kind", "field_name"]),
        StructField("allowed", ArrayType(StringType())),
        StructField("dq_flag", StringType()),
    ]
)

SILVER_ACCOUNT_COLUMNS = ("seq_no", *ACCOUNT_FIELDS, "ingestion_timestamp")
SILVER_CUSTOMER_COLUMNS = (
    "seq_no",
    *CUSTOMER_FIELDS,
    "age_band",
    "ingestion_timestamp",
)
SILVER_TRANSACTION_COLUMNS = (
    "seq_no",
    "transaction_id",
    "account_id",
    "transaction_date",
    "transaction_time",
    "transaction_timestamp",
    "transaction_type",
    "merchant_category",
    "amount",
    "currency",
    "currency_raw",
    "channel",
    "province",
    "city",
    "coordinates",
    "device_id",
    "session_id",
    "retry_flag",
    "dq_flag",
    "ingestion_timestamp",
)

# Added to the silver and fact tables by schema evolution on their first daily load or merge.
# Earlier rows have nulls.
EVOLVED_COLUMNS = ("merchant_subcategory", "origin")

DIM_ACCOUNT_COLUMNS = ("account_sk", "account_id", "customer_id", *ACCOUNT_FIELDS[2:])
DIM_CUSTOMER_COLUMNS = ("customer_sk", *CUSTOMER_FIELDS[:-1], "age_band")
FACT_COLUMNS = (
    "transaction_sk",
    "transaction_id",
    "account_sk",
    "customer_sk",
    "transaction_date",
    "transaction_timestamp",
    "transaction_type",
    "merchant_category",
    "merchant_subcategory",
    "amount",
    "currency",
    "channel",
    "province",
    "dq_flag",
    "ingestion_timestamp",
)
