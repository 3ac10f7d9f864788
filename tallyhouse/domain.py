"""Domain constants for the transfer service: fields, code lists and sentinel values."""

from datetime import UTC, date, datetime
from enum import IntEnum, StrEnum

# Field names in source files and messages, and the corresponding raw string and typed columns.
RECORD_FIELDS = (
    "transaction_id",
    "sender_id",
    "receiver_id",
    "amount",
    "currency",
    "timestamp",
    "status",
)
RAW_COLUMNS = tuple(f"raw_{field}" for field in RECORD_FIELDS)
TRANSACTION_COLUMNS = (
    "transaction_id",
    "sender_id",
    "receiver_id",
    "amount",
    "currency",
    "tx_time",
    "tx_status",
)
ROLES = ("sender", "receiver")

# Lineage columns that locate a record in its source.
FILE_POSITION = ("file_name", "line_number")
MESSAGE_POSITION = ("topic", "partition_id", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *MESSAGE_POSITION)

# Accepted values and limits.
CURRENCIES = ("HKD", "PHP", "USD", "EUR", "GBP")
STATUS_IDS = {"completed": 1, "pending": 2, "failed": 3}
SEVERITIES = ("low", "medium", "high", "critical")
MAX_ID_LENGTH = 50

# Log levels that count as errors.
ERROR_LEVELS = ("ERROR", "CRITICAL")

# Date range of the calendar dimension.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Sentinel values for a dimension's unknown member.
UNKNOWN_KEY = -1
UNKNOWN_TEXT = "N/A"
UNKNOWN_DATE = date(1900, 1, 1)

# Default as-of time for named queries. Queries never read the system clock, so results are reproducible.
DEFAULT_AS_OF = datetime(2025, 3, 15, 12, tzinfo=UTC)


class SourceSystem(IntEnum):
    FILES = 1
    STREAM = 2


class LoadMode(StrEnum):
    LOAD_VALID = "load_valid_report_invalid"
    ALL_OR_NOTHING = "all_or_nothing"
    STREAM = "stream_loading"
    REPLAY = "replay_rejected"


class LoadStatus(StrEnum):
    IN_PROGRESS = "in_progress"
    CLEAN = "completed_no_errors"
    WITH_ERRORS = "completed_errors_detected"
    REJECTED = "rejected_errors_detected"


class Outcome(StrEnum):
    """Load outcome of a record, in order of precedence. The first matching outcome is assigned."""

    SCHEMA_ERROR = "schema_error"
    ID_TOO_LONG = "id_too_long"
    UNKNOWN_SENDER = "unknown_sender"
    UNKNOWN_RECEIVER = "unknown_receiver"
    ALREADY_STORED = "already_stored"
    DUPLICATE = "duplicate"
    ACCEPTED = "accepted"


class ErrorType(StrEnum):
    SCHEMA = "schema_error"
    INTEGRITY = "integrity_error"
