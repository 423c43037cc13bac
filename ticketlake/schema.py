"""Declared schemas and the report layout.

Ticket documents are nested JSON records as the help-desk API hands them out.
Everything downstream works against the declared types below, never against
types inferred from whatever rows happen to share a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PERSON_DDL = (
    "struct<id:string,businessName:string,email:string,phone:string,"
    "personType:int,profileType:int>"
)
SURVEY_DDL = "struct<id:string,businessName:string,email:string,phone:string>"
LINK_DDL = "struct<id:bigint>"
CUSTOM_FIELD_DDL = (
    "struct<customFieldId:bigint,value:string,"
    "items:array<struct<customFieldItem:string>>>"
)

# Document fields in the order the API and the landed history use.
DOCUMENT_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("subject", "string"),
    ("serviceFirstLevel", "string"),
    ("category", "string"),
    ("urgency", "string"),
    ("status", "string"),
    ("justification", "string"),
    ("isDeleted", "boolean"),
    ("createdDate", "string"),
    ("resolvedIn", "string"),
    ("closedIn", "string"),
    ("canceledIn", "string"),
    ("slaSolutionDate", "string"),
    ("lastActionDate", "string"),
    ("lastUpdate", "string"),
    ("ownerTeam", "string"),
    ("lifeTimeWorkingTime", "bigint"),
    ("stoppedTime", "bigint"),
    ("stoppedTimeWorkingTime", "bigint"),
    ("slaSolutionTime", "bigint"),
    ("slaResponseTime", "bigint"),
    ("owner", PERSON_DDL),
    ("createdBy", PERSON_DDL),
    ("tags", "array<string>"),
    ("clients", f"array<{PERSON_DDL}>"),
    ("satisfactionSurveyResponses", f"array<{SURVEY_DDL}>"),
    ("parentTickets", f"array<{LINK_DDL}>"),
    ("childrenTickets", f"array<{LINK_DDL}>"),
    ("customFieldValues", f"array<{CUSTOM_FIELD_DDL}>"),
]

# Schemas as DDL text (usable before a session exists; every reader and
# from_json accept it).
DOCUMENT_DDL = ", ".join(f"`{n}` {t}" for n, t in DOCUMENT_FIELDS)
VERSION_FIELDS: list[tuple[str, str]] = [("seq", "bigint"), ("landed_at", "timestamp_ntz")] + DOCUMENT_FIELDS
VERSION_DDL = ", ".join(f"`{n}` {t}" for n, t in VERSION_FIELDS)

# Plain text fields: null becomes '' in the report.
TEXT_FIELDS = [
    "subject", "serviceFirstLevel", "category", "urgency", "status",
    "justification", "ownerTeam",
]
# ISO date-time text fields, with the report column each one feeds.
DATETIME_FIELDS: list[tuple[str, str]] = [
    ("createdDate", "created_date"),
    ("resolvedIn", "resolved_in"),
    ("closedIn", "closed_in"),
    ("canceledIn", "canceled_in"),
    ("slaSolutionDate", "sla_solution_date"),
    ("lastActionDate", "last_action_date"),
    ("lastUpdate", "last_update"),
]
# Duration counters: null becomes 0 in the report.
COUNTER_FIELDS: list[tuple[str, str]] = [
    ("lifeTimeWorkingTime", "life_time_working_time"),
    ("stoppedTime", "stopped_time"),
    ("stoppedTimeWorkingTime", "stopped_time_working_time"),
    ("slaSolutionTime", "sla_solution_time"),
    ("slaResponseTime", "sla_response_time"),
]
NESTED_FIELDS = [
    "owner", "createdBy", "tags", "clients", "satisfactionSurveyResponses",
    "parentTickets", "childrenTickets", "customFieldValues",
]
PERSON_KEYS = ["id", "businessName", "email", "phone", "personType", "profileType"]
CONTACT_KEYS = ["id", "businessName", "email", "phone"]

# Status values (trimmed, lower-cased) that mean a ticket is finished.
CLOSED_STATUSES = ["resolvido", "fechado", "cancelado"]

# The 51-column report, in order.
REPORT_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("subject", "string"),
    ("service_first_level", "string"),
    ("category", "string"),
    ("urgency", "string"),
    ("status", "string"),
    ("justification", "string"),
    ("is_deleted", "boolean"),
    ("created_date", "timestamp_ntz"),
    ("last_update", "timestamp_ntz"),
    ("resolved_in", "timestamp_ntz"),
    ("canceled_in", "timestamp_ntz"),
    ("closed_in", "timestamp_ntz"),
    ("owner_team", "string"),
    ("owner_business_name", "string"),
    ("life_time_working_time", "bigint"),
    ("stopped_time", "bigint"),
    ("stopped_time_working_time", "bigint"),
    ("sla_solution_time", "bigint"),
    ("sla_response_time", "bigint"),
    ("sla_solution_date", "timestamp_ntz"),
    ("last_action_date", "timestamp_ntz"),
    ("relative_tickets", "string"),
    ("tag1", "string"),
    ("tag2", "string"),
    ("tag3", "string"),
    ("tag4", "string"),
    ("tag5", "string"),
    ("authorized_by", "string"),
    ("estimated_service_cost", "decimal(18,4)"),
    ("service_cost", "decimal(18,4)"),
    ("plant_downtime_start_date", "date"),
    ("payment_entry_date", "date"),
    ("final_payment_date", "date"),
    ("plant_downtime_solution_date", "date"),
    ("next_contact_date", "date"),
    ("responsible_team", "string"),
    ("warranty", "string"),
    ("plant_downtime_justification", "string"),
    ("sla_delay_reason", "string"),
    ("sla_delay_complement", "string"),
    ("zero_out_of_margin_budget_reason", "string"),
    ("zero_out_of_margin_budget_complement", "string"),
    ("file_number", "string"),
    ("call_folder", "string"),
    ("estimated_client_charge", "decimal(18,4)"),
    ("real_client_charge", "decimal(18,4)"),
    ("entry_value", "decimal(18,4)"),
    ("final_payment_value", "decimal(18,4)"),
    ("sv_cost", "decimal(18,4)"),
    ("service_detail", "string"),
]
REPORT_NAMES = [n for n, _ in REPORT_COLUMNS]
REPORT_TYPES = dict(REPORT_COLUMNS)
REPORT_DDL = ", ".join(f"`{n}` {t}" for n, t in REPORT_COLUMNS)
# The report columns fed by custom fields (positions 29 to 51).
CUSTOM_REPORT_COLUMNS = REPORT_NAMES[28:]
MONEY_TYPE = "decimal(18,4)"

# Kinds of custom field in the catalog.
KIND_TEXT, KIND_DATE, KIND_MONEY = "text", "date", "money"


class SchemaMismatch(ValueError):
    """Raised when an input frame does not carry the declared document fields."""


def validate_documents(df: DataFrame, fields: list[tuple[str, str]] = DOCUMENT_FIELDS) -> DataFrame:
    """Check that ``df`` has every declared field with the declared type.

    Extra columns are allowed. A missing field or a type that differs from the
    declaration raises ``SchemaMismatch`` before any job runs, so a producer
    that changes the document shape cannot silently null out report columns.
    """
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, ddl in fields:
        if name not in present:
            problems.append(f"missing {name}")
        elif present[name] != ddl:
            problems.append(f"{name}: {present[name]} != {ddl}")
    if problems:
        raise SchemaMismatch("document schema mismatch: " + "; ".join(problems))
    return df
