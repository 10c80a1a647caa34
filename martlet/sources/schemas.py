"""Declared schemas of the input tables and of the marts.

Column names are lower case. Counters and ids of the portal logs are 32-bit
integers as in the source system; registry ids and money are 64-bit.
"""

import re

from pyspark.sql import types as T

AVG_COLUMNS = (
    "s_all_avg",
    "s_course_viewed_avg",
    "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed_avg",
)

COUNTER_COLUMNS = (
    "s_all",
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
)


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def flat_schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` (decimal as decimal(p,s))."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


USER_LOGS = flat_schema(
    "courseid int, userid int, num_week int, "
    "s_all int, s_all_avg string, "
    "s_course_viewed int, s_course_viewed_avg string, "
    "s_q_attempt_viewed int, s_q_attempt_viewed_avg string, "
    "s_a_course_module_viewed int, s_a_course_module_viewed_avg string, "
    "s_a_submission_status_viewed int, s_a_submission_status_viewed_avg string, "
    "namer_level string, name_vatt string, depart int, name_osno string, "
    "name_formopril string, leveled string, num_sem int, kurs int, "
    "date_vatt string, loaded_at timestamp"
)

DEPARTMENTS = flat_schema("id int, name string")

OWNERS = flat_schema(
    "owner_id bigint, full_name string, passport_series bigint, "
    "passport_number bigint, passport_issued_by string, address string, "
    "phone string, email string"
)

PROPERTIES = flat_schema(
    "property_id bigint, address string, property_type string, area double, "
    "rooms bigint, floor bigint, build_year bigint, cadastral_number string, "
    "owner_info string"
)

PRICE_HISTORY = flat_schema(
    "price_history_id bigint, property_id bigint, change_date date, new_price bigint"
)

DEALS = flat_schema(
    "transaction_id bigint, date date, property_id bigint, seller_id bigint, "
    "buyer_id bigint, price bigint, notary string"
)

KNOWLEDGE = flat_schema("knowledge_id bigint, knowledge_name string")
COMPETENCIES = flat_schema("competency_id bigint, competency_name string")
ROLES = flat_schema("role_id bigint, role_name string")
COMPETENCY_KNOWLEDGE = flat_schema("competency_id bigint, knowledge_id bigint")
ROLE_COMPETENCY = flat_schema("role_id bigint, competency_id bigint")
EMPLOYEE_SKILLS = flat_schema("employee_id bigint, full_name string, knowledge_id bigint")
EMPLOYEE_ROLES = flat_schema("employee_id bigint, role_id bigint")

OBJECTS = flat_schema(
    "object_id bigint, address string, type string, area double, rooms bigint, floor bigint, "
    "build_year bigint, cadastral_number string, owner_ids string")

HR_EMPLOYEES = flat_schema(
    "employee_id bigint, birth_date date, hire_date date, left_date date, department_id bigint, "
    "position_id bigint, salary bigint, min_salary bigint, max_salary bigint")
HR_SALARIES = flat_schema("history_id bigint, employee_id bigint, change_date date, new_salary bigint")

# JSON layout of properties.owner_info.
OWNER_INFO = T.ArrayType(flat_schema("owner_id bigint, share double"))

TABLES = {
    "user_logs": USER_LOGS,
    "departments": DEPARTMENTS,
    "owners": OWNERS,
    "properties": PROPERTIES,
    "price_history": PRICE_HISTORY,
    "deals": DEALS,
    "knowledge": KNOWLEDGE,
    "competencies": COMPETENCIES,
    "roles": ROLES,
    "competency_knowledge": COMPETENCY_KNOWLEDGE,
    "role_competency": ROLE_COMPETENCY,
    "employee_skills": EMPLOYEE_SKILLS,
    "employee_roles": EMPLOYEE_ROLES,
    "objects": OBJECTS,
    "hr_employees": HR_EMPLOYEES,
    "hr_salaries": HR_SALARIES,
}

GRADE_MART = flat_schema(
    "student_id int, course_id int, department_id int, semester int, "
    "course_year int, final_grade int, last_update timestamp"
)

PERFORMANCE_MART = flat_schema(
    "student_id int, course_id int, department_id int, department_name string, "
    "education_level string, education_base string, semester int, "
    "course_year int, final_grade int, total_events bigint, "
    "avg_weekly_events decimal(10,2), total_course_views bigint, "
    "total_quiz_views bigint, total_module_views bigint, "
    "total_submissions bigint, peak_activity_week int, "
    "consistency_score decimal(5,2), activity_category string, "
    "last_update timestamp"
)

PRICE_MART = flat_schema(
    "district string, property_type string, avg_price_per_sqm decimal(38,0), "
    "median_price double, total_deals bigint, avg_area decimal(38,1), "
    "price_change_quarter decimal(38,2)"
)
