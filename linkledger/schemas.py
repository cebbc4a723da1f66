"""Explicit schemas for the source tables and the report table.

Timestamps are timezone-naive and represent UTC. Campaign and participant IDs are scoped to a tenant.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
MONEY = DecimalType(38, 2)
SECONDS = DecimalType(14, 4)


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# One row per page view. ``view_r`` is the visitor's referral link.
PAGE_VIEWS = build_schema(
    tenant=STRING,
    campaign_id=LONG,
    view_r=STRING,
    participant_id=LONG,
    created=TIMESTAMP_NTZ,
)

# One row per sign-up, payment attempt or game entry, keyed by tenant and id.
PARTICIPANTS = build_schema(
    tenant=STRING,
    id=LONG,
    created=TIMESTAMP_NTZ,
    telephone=STRING,
    name=STRING,
    email=STRING,
    status=STRING,
    custom_text4=STRING,
    report_download_email=STRING,
    sms_parts=INT,
    coupon_send=INT,
    amount=AMOUNT,
    time_spent=INT,
    points_scored=STRING,
)

# Participant CDC events (inserts, updates and deletes), each with the full after-image of the row.
PARTICIPANT_CHANGES = build_schema(
    *build_schema(change_id=LONG, op=STRING, changed_at=TIMESTAMP_NTZ), *PARTICIPANTS
)

# The raw view feed. ``payload`` is expected to be a JSON object with the page view columns.
VIEW_MESSAGES = build_schema(
    message_id=LONG, tenant=STRING, received_at=TIMESTAMP_NTZ, payload=STRING
)

# The columns that dashboards read. They depend on the misspelled names ``recuring_leads`` and ``avarage_payment``.
DASHBOARD = build_schema(
    date=TIMESTAMP_NTZ,
    campaign_id=LONG,
    link=STRING,
    views=LONG,
    leads=LONG,
    paid_leads=LONG,
    unique_leads=LONG,
    recuring_leads=LONG,
    sms_parts=DOUBLE,
    conversion_rate=STRING,
    giftcards_sent=LONG,
    money_received=STRING,
    avarage_payment=STRING,
    engagement_time=STRING,
    answers_percentage=STRING,
    games_finished=STRING,
    created=TIMESTAMP_NTZ,
)
STORED_REPORTS = build_schema(*build_schema(tenant=STRING, report_day=DATE), *DASHBOARD)
REPORT = build_schema(*STORED_REPORTS, is_total=BOOLEAN)

TENANTS = build_schema(tenant=STRING, online=BOOLEAN)
TENANT_COLUMNS = build_schema(
    tenant=STRING, table_name=STRING, column_name=STRING, data_type=STRING
)
TENANT_LISTS = build_schema(list_name=STRING, body=STRING)
