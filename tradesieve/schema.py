"""Table schemas and the status and reference codes used in them."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(38, 2)
PRICE = DecimalType(38, 6)

# The seven message dispositions.
VALID_CURRENT = "VALID_CURRENT"
SUPERSEDED = "SUPERSEDED_SAME_VERSION"
LOWER_VERSION = "REJECTED_LOWER_VERSION"
INVALID_NOTIONAL = "REJECTED_INVALID_NOTIONAL"
INVALID_CURRENCY = "REJECTED_INVALID_CURRENCY"
INVALID_DATES = "REJECTED_INVALID_DATES"
PAST_MATURITY = "REJECTED_PAST_MATURITY"
REJECTED_PREFIX = "REJECTED_"

# Lifecycle statuses of a valid trade.
ACTIVE = "ACTIVE"
EXPIRED = "EXPIRED"

# File load statuses.
LOADED = "LOADED"
QUARANTINED = "QUARANTINED"
ALREADY_LOADED = "ALREADY_LOADED"
IGNORED = "IGNORED"

# Codes accepted from booking systems.
CURRENCIES = ("USD", "EUR", "GBP", "JPY", "INR", "AUD", "CHF")
INSTRUMENTS = ("FX_FORWARD", "IRS", "BOND", "EQUITY_SWAP", "CDS")
BOOKING_STATUSES = ("NEW", "AMENDED")


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by ``columns`` as nullable fields."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


PAYLOAD = build_schema(
    trade_id=TEXT,
    version=INTEGER,
    trade_date=DATE,
    maturity_date=DATE,
    counterparty=TEXT,
    instrument_type=TEXT,
    notional=MONEY,
    currency=TEXT,
    price=PRICE,
    status=TEXT,
    source_system=TEXT,
    event_timestamp=TIMESTAMP,
)
LINEAGE = build_schema(source_file_name=TEXT, loaded_at=TIMESTAMP)
LANDING = build_schema(StructField("raw_payload", TEXT), *LINEAGE)
MESSAGE = build_schema(*PAYLOAD, *LINEAGE)

_FACT_FIELDS = [
    StructField("booking_status", TEXT) if field.name == "status" else field
    for field in MESSAGE
]
VALID_TRADE = build_schema(*_FACT_FIELDS, trade_status=TEXT, processed_at=TIMESTAMP)
REJECTION = build_schema(*_FACT_FIELDS, rejection_reason=TEXT, rejected_at=TIMESTAMP)

FILE_LISTING = build_schema(file_name=TEXT, arrived_at=TIMESTAMP)
FILE_LINE = build_schema(file_name=TEXT, line_no=INTEGER, line_text=TEXT)
FILE_OUTCOME = build_schema(
    file_name=TEXT,
    status=TEXT,
    rows_parsed=INTEGER,
    rows_loaded=INTEGER,
    errors=INTEGER,
    first_error_line=INTEGER,
)
LOAD_HISTORY = build_schema(*FILE_OUTCOME, settled_at=TIMESTAMP)

CHECK_RESULT = build_schema(
    relation=TEXT, check_name=TEXT, column_name=TEXT, failures=INTEGER, status=TEXT
)
CHECK_HISTORY = build_schema(*CHECK_RESULT, checked_at=TIMESTAMP)
RUN_HISTORY = build_schema(
    run_time=TIMESTAMP,
    status=TEXT,
    files_loaded=INTEGER,
    rows_loaded=INTEGER,
    problems=TEXT,
)
RUN_CHANGES = build_schema(
    run_at=TIMESTAMP,
    files_loaded=INTEGER,
    files_quarantined=INTEGER,
    rows_landed=INTEGER,
    new_rejections=INTEGER,
    inserted=INTEGER,
    updated=INTEGER,
    deleted=INTEGER,
    active_trades=INTEGER,
    expired_trades=INTEGER,
    active_notional=MONEY,
)

WITHDRAWN_FILE = build_schema(source_file_name=TEXT, messages=INTEGER, invalid=INTEGER)
RENAMED_KEY = build_schema(alias=TEXT, field=TEXT)

# The economic terms of a trade, excluding identifiers and ingestion metadata.
TRADE_TERM_COLUMNS = (
    "trade_date",
    "maturity_date",
    "counterparty",
    "instrument_type",
    "notional",
    "currency",
    "price",
)

# Deduplication key used to check whether a rejection is already logged.
LOG_KEY_COLUMNS = ("trade_id", "version", "source_file_name")
LOG_KEY_SCHEMA = build_schema(*(MESSAGE[name] for name in LOG_KEY_COLUMNS))
