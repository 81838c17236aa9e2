"""Explicit schemas. Schema inference is never used, so a faulty producer cannot change a table's schema."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BYTES = BinaryType()
TIME, DATE = TimestampType(), DateType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


WIRE_SCHEMA = schema(
    key=BYTES, value=BYTES, topic=TEXT, partition=INT, offset=LONG, timestamp=TIME
)

BRONZE_SCHEMA = schema(
    key=TEXT,
    raw_json=TEXT,
    topic=TEXT,
    partition=INT,
    offset=LONG,
    kafka_timestamp=TIME,
    ingestion_timestamp=TIME,
)

# Message send and ingestion timestamps, the leading columns of every Silver table.
ARRIVAL_SCHEMA = schema(kafka_timestamp=TIME, ingestion_timestamp=TIME)

# Message payload schemas for each topic.
AUTH_PAYLOAD_SCHEMA = schema(
    timestamp=TEXT,
    event_type=TEXT,
    source_ip=TEXT,
    username=TEXT,
    status=TEXT,
    port=INT,
    message=TEXT,
)
FIREWALL_PAYLOAD_SCHEMA = schema(
    timestamp=TEXT,
    event_type=TEXT,
    traffic_class=TEXT,
    action=TEXT,
    source_ip=TEXT,
    source_port=INT,
    destination_ip=TEXT,
    destination_port=INT,
    protocol=TEXT,
    threat_level=TEXT,
    bytes_transferred=LONG,
    rule_name=TEXT,
    firewall_id=TEXT,
)
API_PAYLOAD_SCHEMA = schema(
    timestamp=TEXT,
    event_type=TEXT,
    method=TEXT,
    endpoint=TEXT,
    status=INT,
    client_ip=TEXT,
    username=TEXT,
    response_time_ms=INT,
    user_agent=TEXT,
    request_id=TEXT,
)

# Schemas for the object store listing, the commit log and the threat intelligence feed of IP ranges.
FILE_LISTING_SCHEMA = schema(
    path=TEXT, layer=TEXT, topic=TEXT, size_bytes=LONG, modified_at=TIME
)
FILE_ACTIONS_SCHEMA = schema(
    path=TEXT, layer=TEXT, topic=TEXT, action=TEXT, committed_at=TIME
)
THREAT_RANGES_SCHEMA = schema(
    range_id=LONG,
    cidr=TEXT,
    category=TEXT,
    confidence=INT,
    listed_at=TIME,
    expires_at=TIME,
)
