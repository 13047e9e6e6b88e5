"""Schema definitions for the CRM tables, change logs, CSV uploads and the two persisted marts."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
HOURS = DecimalType(10, 6)

# Maximum length, in characters, of string columns in a persisted mart. Free-text columns are exempt.
LABEL_LENGTH = 255
FREE_TEXT_COLUMNS = ("text",)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CRM_SCHEMAS = {
    "leads": _build_schema(
        id=ID,
        user_id=ID,
        category=TEXT,
        store_format=TEXT,
        source=TEXT,
        brand_type=TEXT,
        rent_type=TEXT,
        size_range=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "deals": _build_schema(
        id=ID,
        lead_id=ID,
        user_id=ID,
        code=TEXT,
        group_id=ID,
        state=INT,
        loi_status=TEXT,
        loi_reference=TEXT,
        state_flows=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "areas": _build_schema(id=ID, lead_id=ID, type=TEXT, mall_id=ID, province=TEXT),
    "area_deals": _build_schema(area_id=ID, deal_id=ID),
    "deal_tasks": _build_schema(
        id=ID,
        deal_id=ID,
        group_id=ID,
        task_id=ID,
        task_group_id=ID,
        due_date=DATE,
        status=TEXT,
        task_status=TEXT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
    ),
    "deal_comments": _build_schema(
        id=ID,
        deal_id=ID,
        deal_task_id=ID,
        user_id=ID,
        text=TEXT,
        status=TEXT,
        loi_reference=TEXT,
        created_at=TIMESTAMP,
    ),
    "malls": _build_schema(
        id=ID,
        code=TEXT,
        name=TEXT,
        type=TEXT,
        region=TEXT,
        district=TEXT,
        province=TEXT,
        area_code=TEXT,
    ),
    "staff_groups": _build_schema(id=ID, name=TEXT, code=TEXT, type=TEXT),
    "staff_users": _build_schema(
        id=ID,
        username=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        role=TEXT,
        last_active_date=DATE,
        created_at=TIMESTAMP,
    ),
    "user_access": _build_schema(id=ID, user_id=ID, group_id=ID),
}

CHANGE_LOG_SCHEMA = _build_schema(
    change_id=ID,
    table_name=TEXT,
    op=TEXT,
    changed_at=TIMESTAMP,
    lead_id=ID,
    deal_id=ID,
    deal_task_id=ID,
    comment_id=ID,
    access_id=ID,
    user_id=ID,
    category=TEXT,
    store_format=TEXT,
    source=TEXT,
    brand_type=TEXT,
    rent_type=TEXT,
    size_range=TEXT,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    code=TEXT,
    group_id=ID,
    state=INT,
    loi_status=TEXT,
    loi_reference=TEXT,
    state_flows=TEXT,
    task_id=ID,
    task_group_id=ID,
    due_date=DATE,
    status=TEXT,
    task_status=TEXT,
    text=TEXT,
)

LOOKUP_LOG_SCHEMA = _build_schema(
    change_id=ID,
    table_name=TEXT,
    op=TEXT,
    changed_at=TIMESTAMP,
    area_id=ID,
    mall_id=ID,
    group_id=ID,
    user_id=ID,
    lead_id=ID,
    deal_id=ID,
    code=TEXT,
    name=TEXT,
    type=TEXT,
    region=TEXT,
    district=TEXT,
    province=TEXT,
    area_code=TEXT,
    username=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    role=TEXT,
    last_active_date=DATE,
    created_at=TIMESTAMP,
)

CSV_RECORD_SCHEMA = _build_schema(
    record_id=ID, mart=TEXT, header_line=TEXT, record_text=TEXT
)

INPUT_SCHEMAS = {
    **CRM_SCHEMAS,
    "source_changes": CHANGE_LOG_SCHEMA,
    "lookup_changes": LOOKUP_LOG_SCHEMA,
    "csv_records": CSV_RECORD_SCHEMA,
}

# Schemas of the two persisted marts, in the column order that dashboards and uploads expect.
LEAD_INSIGHT_SCHEMA = _build_schema(
    id=ID,
    lead_id=ID,
    deal_id=ID,
    state=INT,
    lead_sender=TEXT,
    category=TEXT,
    store_format=TEXT,
    source=TEXT,
    brand_type=TEXT,
    rent_type=TEXT,
    size_range=TEXT,
    lead_created_at=TIMESTAMP,
    deal_created_at=TIMESTAMP,
    type=TEXT,
    mall_id=ID,
    area_province=TEXT,
    mall_name=TEXT,
    mall_province=TEXT,
    mall_type=TEXT,
    mall_region=TEXT,
    mall_district=TEXT,
    province=TEXT,
    lead_created_day_of_week=TEXT,
    bin_size_range=TEXT,
    deal_task_id=ID,
    task_id=ID,
    status=TEXT,
    task_status=TEXT,
    deal_task_due_date=TEXT,
    deal_task_updated_at=TIMESTAMP,
    is_expired=FLAG,
    comment_id=ID,
    user_id=ID,
    text=TEXT,
    comment_status=TEXT,
    loi_reference=TEXT,
    comment_created_at=TIMESTAMP,
    deal_status_label=TEXT,
    deal_time_used=HOURS,
    first_contacted_time_used=HOURS,
    contacted_time_used=HOURS,
    time_first_activity=HOURS,
)

USER_PERFORMANCE_SCHEMA = _build_schema(
    id=ID,
    lead_id=ID,
    lead_created_at=TIMESTAMP,
    deal_id=ID,
    deal_code=TEXT,
    group_id=ID,
    state=INT,
    loi_status=TEXT,
    deal_created_at=TIMESTAMP,
    deal_updated_at=TIMESTAMP,
    deal_task_id=ID,
    assigned_group=ID,
    task_id=ID,
    task_group_id=ID,
    task_due_date=DATE,
    deal_task_status=TEXT,
    task_status=TEXT,
    task_created_at=TIMESTAMP,
    task_updated_at=TIMESTAMP,
    deal_comment_id=ID,
    deal_comment_user_id=ID,
    text=TEXT,
    status=TEXT,
    comment_created_at=TIMESTAMP,
    time_close_deal_task=HOURS,
    time_first_activity=HOURS,
    time_first_contacted=HOURS,
    time_doing_task=HOURS,
    is_recent_task_on_deal=FLAG,
    group_name=TEXT,
    code=TEXT,
    type=TEXT,
    region=TEXT,
    area_code=TEXT,
    province=TEXT,
    user_comment_last_active_date=DATE,
    first_name=TEXT,
    last_name=TEXT,
    user_comment_created_at=TIMESTAMP,
    user_comment_first_last=TEXT,
)
