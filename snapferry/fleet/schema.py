"""Schema definitions for the source, poll and target tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from snapferry.spec import Field, ForeignKey, GeneratedDefault, OnDelete, TableSpec

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()

# Placeholders the application expects when a phone number or logo is missing.
DEFAULT_PHONE = "0000000000"
DEFAULT_LOGO = "YourLogoGoesToHere.JPG"

# Assignment permission levels. A third level, 100 (owner), is only ever set by the application.
READ_ONLY, NORMAL = 0, 50

SRC_USER = TableSpec(
    "src_user",
    key="user_id",
    fields=(
        Field("user_id", BIGINT),
        Field("company_id", BIGINT),
        Field("user_type_id", INT),
        Field("email", TEXT),
        Field("mobile", TEXT),
        Field("user_name", TEXT),
        Field("name", TEXT),
        Field("password_hash", TEXT),
        Field("production", INT, is_flag=True),
        Field("activated", INT, is_flag=True),
        Field("last_login_time", TIME),
        Field("date_created", TIME),
        Field("last_update_date", TIME),
        Field("logo", TEXT),
        Field("jw_code", TEXT),
        Field("is_phone_verified", INT, is_flag=True),
        Field("requires_two_factor_auth", BOOLEAN, is_flag=True),
    ),
)

SRC_CONTROLLER = TableSpec(
    "src_controller",
    key="unit_id",
    fields=(
        Field("unit_id", BIGINT),
        Field("serial_no", BIGINT),
        Field("sim_card_no", TEXT),
        Field("acc_manager_id", BIGINT),
        Field("system_id", TEXT),
        Field("firmware_version", TEXT),
        Field("controller_model", TEXT),
        Field("linux_time_zone_id", TEXT),
        Field("production_status", INT),
        Field("activated", INT, is_flag=True),
        Field("date_created", TIME),
        Field("date_last_update", TIME),
        Field("site_location", TEXT),
        Field("suburb", TEXT),
        Field("barcode", TEXT),
        Field("cust_po", TEXT),
        Field("serials", TEXT),
        Field("notes", TEXT),
    ),
)

SRC_ASSIGNMENT = TableSpec(
    "src_assignment",
    key="seq_key",
    fields=(
        Field("seq_key", BIGINT),
        Field("user_id", BIGINT),
        Field("unit_id", BIGINT),
        Field("access_level", INT),
        Field("send_sms_alarm", INT, is_flag=True),
        Field("send_email_alarm", TEXT, is_flag=True),
    ),
)

POLL_NO = Field("poll_no", INT)
POLLED_AT = Field("polled_at", TIME)


def _build_poll_spec(name: str, source: TableSpec, *excluded_columns: str) -> TableSpec:
    fields = (source[column] for column in source.columns_except(*excluded_columns))
    return TableSpec(name, source.key, (POLL_NO, POLLED_AT, *fields))


# A poll is a subsequent full snapshot of the source, excluding the columns that only the migration uses.
POLL_USER = _build_poll_spec(
    "poll_user",
    SRC_USER,
    "logo",
    "jw_code",
    "is_phone_verified",
    "requires_two_factor_auth",
)
POLL_CONTROLLER = _build_poll_spec("poll_controller", SRC_CONTROLLER)
POLL_ASSIGNMENT = _build_poll_spec("poll_assignment", SRC_ASSIGNMENT)

# A sync notice reports what a reader sent for one slice of a poll, with a distinct row count column per poll table.
ROW_COUNT_COLUMNS = {
    POLL_USER.name: "user_rows",
    POLL_CONTROLLER.name: "controller_rows",
    POLL_ASSIGNMENT.name: "assignment_rows",
}
SYNC_NOTICE = TableSpec(
    "sync_notice",
    key="notice_id",
    fields=(
        Field("notice_id", BIGINT),
        POLL_NO,
        POLLED_AT,
        *(Field(name, BIGINT) for name in ROW_COUNT_COLUMNS.values()),
    ),
)

USER = TableSpec(
    "tgt_user",
    key="user_id",
    fields=(
        Field("user_id", BIGINT, required=True),
        Field("company_id", BIGINT, required=True),
        Field("email", TEXT, required=True, max_length=100),
        Field("email_verified", BOOLEAN, default=False),
        Field("mobile", TEXT, max_length=50, default=DEFAULT_PHONE),
        Field("mobile_verified", BOOLEAN, default=False),
        Field("name", TEXT, required=True, max_length=100),
        Field("password_hash", TEXT, required=True, max_length=255),
        Field("avatar", TEXT, max_length=255),
        Field("roles", ArrayType(TEXT), default=("Operator",)),
        Field("managed_company_ids", ArrayType(BIGINT)),
        Field("activated", BOOLEAN, required=True, default=True),
        Field("mfa_enabled", BOOLEAN, required=True, default=False),
        Field("linked_providers", ArrayType(TEXT), required=True, default=()),
        Field("last_login_time", TIME),
        Field("created_at", TIME, default=GeneratedDefault.NOW),
        Field("updated_at", TIME, default=GeneratedDefault.NOW),
    ),
    unique=(("email",),),
    stamp="updated_at",
)

COMPANY = TableSpec(
    "tgt_company",
    key="company_id",
    fields=(
        Field("company_id", BIGINT, required=True, default=GeneratedDefault.SERIAL),
        Field("company_name", TEXT, required=True, max_length=200),
        Field("manager_id", BIGINT),
        Field("jw_code", TEXT, max_length=20),
        Field("description", TEXT, max_length=200),
        Field("phone", TEXT, max_length=50, default=DEFAULT_PHONE),
        Field("email", TEXT, max_length=100),
        Field("company_logo", TEXT, max_length=500, default=DEFAULT_LOGO),
        Field("activated", BOOLEAN, required=True, default=True),
        Field("created_at", TIME, default=GeneratedDefault.NOW),
        Field("updated_at", TIME, default=GeneratedDefault.NOW),
    ),
    unique=(("company_name",),),
    # An account without an email can represent a company but is never loaded, so this foreign key is initially disabled.
    foreign_keys=(
        ForeignKey("manager_id", USER.name, OnDelete.CASCADE, enforced=False),
    ),
    stamp="updated_at",
)

CONTROLLER = TableSpec(
    "tgt_controller",
    key="unit_id",
    fields=(
        Field("unit_id", BIGINT, required=True),
        Field("serial_no", BIGINT, bounds=(-(2**31), 2**31 - 1)),
        Field("sim_card_no", TEXT, required=True, max_length=50),
        Field("owner_id", BIGINT),
        Field("company_id", BIGINT),
        Field("system_id", TEXT, required=True, max_length=100),
        Field("firmware_version", TEXT, max_length=50),
        Field("model_type", TEXT, max_length=50),
        Field("timezone_id", TEXT, max_length=50),
        Field("status", INT),
        Field("activated", BOOLEAN, required=True, default=False),
        Field("date_created", TIME, default=GeneratedDefault.NOW),
        Field("date_last_updated", TIME, default=GeneratedDefault.NOW),
        Field("creator", TEXT, max_length=255),
        Field("tags", ArrayType(TEXT)),
        Field("billing_email", TEXT, max_length=100),
        Field("bar_code", TEXT, max_length=50),
        Field("po_number", TEXT, max_length=50),
        Field("spare_parts", TEXT, max_length=200),
        Field("notes", TEXT),
    ),
    foreign_keys=(
        ForeignKey("owner_id", USER.name, OnDelete.SET_NULL),
        ForeignKey("company_id", COMPANY.name, OnDelete.SET_NULL),
    ),
    stamp="date_last_updated",
)

ASSIGNMENT = TableSpec(
    "tgt_assignment",
    key="id",
    fields=(
        Field("id", BIGINT, required=True, default=GeneratedDefault.SERIAL),
        Field("user_id", BIGINT, required=True),
        Field("unit_id", BIGINT, required=True),
        Field("permission", SMALLINT, required=True, default=NORMAL),
        Field("send_sms_alarm", BOOLEAN, default=False),
        Field("send_email_alarm", BOOLEAN, default=False),
        Field("created_at", TIME, default=GeneratedDefault.NOW),
        Field("updated_at", TIME, default=GeneratedDefault.NOW),
    ),
    unique=(("user_id", "unit_id"),),
    foreign_keys=(
        ForeignKey("user_id", USER.name, OnDelete.CASCADE),
        ForeignKey("unit_id", CONTROLLER.name, OnDelete.CASCADE),
    ),
    stamp="updated_at",
)

IDENTITY = TableSpec(
    "tgt_identity",
    key="id",
    fields=(
        Field("id", TEXT, required=True, default=GeneratedDefault.UUID),
        Field("user_id", BIGINT, required=True),
        Field("provider", TEXT, required=True, max_length=50),
        Field("provider_user_id", TEXT, required=True, max_length=255),
        Field("provider_email", TEXT, max_length=100),
        Field("provider_email_verified", BOOLEAN),
        Field("linked_at", TIME, default=GeneratedDefault.NOW),
        Field("last_used_at", TIME),
    ),
    unique=(("provider", "provider_user_id"),),
    foreign_keys=(ForeignKey("user_id", USER.name, OnDelete.CASCADE),),
)

MFA_FACTOR = TableSpec(
    "tgt_mfa_factor",
    key="id",
    fields=(
        Field("id", TEXT, required=True, default=GeneratedDefault.UUID),
        Field("user_id", BIGINT, required=True),
        Field("factor_type", TEXT, required=True, max_length=50),
        Field("is_enabled", BOOLEAN, required=True, default=True),
        Field("is_verified", BOOLEAN, required=True, default=False),
        Field("is_primary", BOOLEAN, required=True, default=False),
        Field("secret_encrypted", TEXT),
        Field("created_at", TIME, default=GeneratedDefault.NOW),
        Field("updated_at", TIME, default=GeneratedDefault.NOW),
    ),
    foreign_keys=(ForeignKey("user_id", USER.name, OnDelete.CASCADE),),
    stamp="updated_at",
)

SOURCE_TABLES = (SRC_USER, SRC_CONTROLLER, SRC_ASSIGNMENT)
POLL_TABLES = (POLL_USER, POLL_CONTROLLER, POLL_ASSIGNMENT)
# Only the application writes to these tables; a sync affects them only through cascading deletes.
LOGIN_TABLES = (IDENTITY, MFA_FACTOR)
# In dependency order: parent tables before child tables.
TARGET_TABLES = (USER, COMPANY, CONTROLLER, ASSIGNMENT, *LOGIN_TABLES)
TARGET_BY_NAME = {spec.name: spec for spec in TARGET_TABLES}


def get_user_id_column(spec: TableSpec) -> str:
    """Return the target table's foreign key column to the user table, falling back to the user primary key."""
    return next(
        (fk.column for fk in spec.foreign_keys if fk.parent == USER.name), USER.key
    )
