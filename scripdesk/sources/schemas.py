"""Schema definitions for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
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

BIGINT = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(14, 2)


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ISSUER_COLUMNS = [*(f"issuer_{number:02}" for number in range(1, 25)), "issuer_other"]

VISITS = _build_struct(
    queue_no=BIGINT,
    daily_queue_no=BIGINT,
    daily_date=TIMESTAMP,
    enter_time=TEXT,
    callout_time=TEXT,
    wait_min=DoubleType(),
    serve_min=DoubleType(),
    week_date=TEXT,
    month_date=TEXT,
    resolved_time=TEXT,
    username=TEXT,
    user_id=BIGINT,
    **dict.fromkeys(ISSUER_COLUMNS, BIGINT),
    visit_ts=TEXT,
    details=TEXT,
    counter_no=BIGINT,
    visitor_name=TEXT,
)

SCHEMAS = {
    "registers": _build_struct(
        register_id=BIGINT, register_name=TEXT, keeps_method=BooleanType()
    ),
    "payment_methods": _build_struct(code=BIGINT, description=TEXT),
    "dividend_ledger": _build_struct(
        register_id=BIGINT,
        ledger_no=BIGINT,
        shareholder_no=BIGINT,
        dividend_no=BIGINT,
        amount=MONEY,
        payment_date=DateType(),
        method_code=BIGINT,
        paid=IntegerType(),
    ),
    "payments": _build_struct(
        batch_id=BIGINT,
        register_id=BIGINT,
        sno=BIGINT,
        divno=TEXT,
        pay_date=DateType(),
        matched_flag=IntegerType(),
        amount=MONEY,
        bank_account=TEXT,
    ),
    "payment_batches": _build_struct(
        batch_id=BIGINT, received_at=TIMESTAMP, method_code=BIGINT
    ),
    "workbooks": _build_struct(
        workbook_id=BIGINT,
        register_id=BIGINT,
        received_at=TIMESTAMP,
        file_name=TEXT,
        content=BinaryType(),
    ),
    "bank_workbooks": _build_struct(
        workbook_id=BIGINT, received_at=TIMESTAMP, file_name=TEXT, content=BinaryType()
    ),
    "agent_roster": _build_struct(username=TEXT),
    "visits": VISITS,
    "visit_extracts": _build_struct(
        extract_id=BIGINT, extract_name=TEXT, visit_rows=ArrayType(VISITS)
    ),
    "call_log": _build_struct(
        row_id=BIGINT,
        site_id=BIGINT,
        report_file=TEXT,
        call_time=TEXT,
        call_id=TEXT,
        caller=TEXT,
        callee=TEXT,
        direction=TEXT,
        status=TEXT,
        ringing=TEXT,
        talking=TEXT,
        charge=TEXT,
        details=TEXT,
        sentiment=TEXT,
        summary=TEXT,
        transcription=TEXT,
    ),
    "mail_messages": _build_struct(
        message_seq=BIGINT,
        mailbox_id=BIGINT,
        received_at=TIMESTAMP,
        subject=TEXT,
        body=TEXT,
        attachments=ArrayType(_build_struct(file_name=TEXT, content=BinaryType())),
    ),
}
