"""Fixed schemas of the source tables.

Keys are 64-bit; shift bounds are seconds after midnight; clocks are
wall-clock ``timestamp_ntz``. Reading under these schemas (instead of
inferring) makes a drifted upstream file fail fast rather than silently change
types.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LONG, INT, STR, DATE, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampNTZType()
SALARY = T.DecimalType(12, 2)

DEPARTMENTS = _schema(("department_id", LONG), ("department_name", STR))
JOB_ROLES = _schema(("role_id", LONG), ("role_name", STR), ("department_id", LONG))
SHIFTS = _schema(
    ("shift_id", LONG), ("shift_name", STR), ("shift_start", INT), ("shift_end", INT), ("grace_minutes", INT)
)
HOLIDAYS = _schema(("holiday_date", DATE), ("name", STR))
EMPLOYEES = _schema(
    ("employee_id", LONG),
    ("first_name", STR),
    ("last_name", STR),
    ("email", STR),
    ("phone", STR),
    ("department_id", LONG),
    ("role_id", LONG),
    ("shift_id", LONG),
    ("hire_date", DATE),
    ("salary", SALARY),
    ("status", STR),
)
SHIFT_ASSIGNMENTS = _schema(
    ("assignment_id", LONG), ("employee_id", LONG), ("shift_id", LONG), ("valid_from", DATE), ("valid_to", DATE)
)
LEAVE_REQUESTS = _schema(("request_id", LONG), ("employee_id", LONG), ("date", DATE), ("approved_at", TS))
ATTENDANCE = _schema(
    ("attendance_id", LONG),
    ("employee_id", LONG),
    ("att_date", DATE),
    ("clock_in", TS),
    ("clock_out", TS),
    ("status", STR),
    ("notes", STR),
    ("recorded_at", TS),
)
ATTENDANCE_CORRECTIONS = _schema(
    ("correction_id", LONG),
    ("attendance_id", LONG),
    ("employee_id", LONG),
    ("att_date", DATE),
    ("clock_in", TS),
    ("clock_out", TS),
    ("status", STR),
    ("notes", STR),
    ("changed_at", TS),
)
CLOCK_PUNCHES = _schema(
    ("punch_id", LONG),
    ("employee_id", LONG),
    ("device_id", STR),
    ("punch_ts", TS),
    ("direction", STR),
    ("received_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "job_roles": JOB_ROLES,
    "shifts": SHIFTS,
    "holidays": HOLIDAYS,
    "employees": EMPLOYEES,
    "shift_assignments": SHIFT_ASSIGNMENTS,
    "leave_requests": LEAVE_REQUESTS,
    "attendance": ATTENDANCE,
    "attendance_corrections": ATTENDANCE_CORRECTIONS,
    "clock_punches": CLOCK_PUNCHES,
}

ATTENDANCE_COLUMNS = [f.name for f in ATTENDANCE.fields]
PUNCH_COLUMNS = [f.name for f in CLOCK_PUNCHES.fields]
