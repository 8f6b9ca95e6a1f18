"""Reference implementation of replay that applies clinic form posts sequentially to in-memory tables."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

ACTIVE_STATUSES = ("planned", "done")
TABLE_BY_ENTITY = {
    "employee": "employees",
    "appointment": "appointments",
    "procedure": "procedures_completed",
}


def parse_or_none(text, pattern, convert):
    try:
        return convert(text) if re.fullmatch(pattern, text or "", re.ASCII) else None
    except (ValueError, ArithmeticError):
        return None


def day(text):
    return parse_or_none(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def time(text):
    return parse_or_none(
        text, r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d)?", datetime.fromisoformat
    )


def amount(text):
    value = parse_or_none(text, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", Decimal)
    if value is None or not 0 <= value < Decimal("9999999999999999.995"):
        return None
    return abs(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


class ReferenceClinic:
    """In-memory clinic model. Each form handler returns a truthy value if it applied the post."""

    def __init__(self, tables):
        self.rows = {
            entity: {row["id"]: dict(row) for row in tables[table]}
            for entity, table in TABLE_BY_ENTITY.items()
        }
        self.employees, self.appointments, self.procedures = self.rows.values()
        self.spelled = {
            name: {str(row["id"]) for row in tables[name]}
            for name in ("patients", "services")
        }
        self.specializations = {
            str(row["id"])
            for row in tables["clinic_lookups"]
            if row["kind"] == "specialization"
        }
        self.posts = sorted(
            {post["seq"]: post for post in tables["form_posts"]}.items()
        )
        referenced_ids = {
            "employee": [row["employee_id"] for row in self.work()],
            "appointment": [row["appointment_id"] for row in self.procedures.values()],
            "procedure": [],
        }
        self.last_id = {
            entity: max([0, *filter(None, [*self.rows[entity], *ids])])
            for entity, ids in referenced_ids.items()
        }

    def replay(self):
        """Apply posts in seq order and return ``(seq, applied)`` pairs, skipping unknown forms."""
        outcomes = []
        for seq, post in self.posts:
            if hasattr(self, post["form"]):
                raw_fields = {
                    name: text
                    for name, text in (post["fields"] or {}).items()
                    if isinstance(text, str)
                }
                fields = {
                    name: text.strip(" \t\n\v\f\r") or None
                    for name, text in raw_fields.items()
                }
                outcomes.append(
                    (seq, bool(getattr(self, post["form"])(post, fields.get)))
                )
        return outcomes

    def work(self):
        return [*self.appointments.values(), *self.procedures.values()]

    def target(self, entity, post):
        if post.get(f"{entity}_id") is not None:
            return post[f"{entity}_id"]
        self.last_id[entity] += 1
        return self.last_id[entity]

    def owns(self, post, entity, row_id):
        owner_id = self.rows[entity].get(row_id, {}).get("employee_id")
        return owner_id is not None and owner_id == post["employee_id"]

    def visit(self, entity, post, get_field, *required_values):
        """Return the columns shared by appointments and procedures, or None if validation or ownership checks fail."""
        references_exist = (
            get_field("patient_id") in self.spelled["patients"]
            and get_field("service_id") in self.spelled["services"]
        )
        if not references_exist or None in (post["employee_id"], *required_values):
            return None
        row_id = self.target(entity, post)
        if post["employee_id"] not in self.employees or not (
            post[f"{entity}_id"] is None or self.owns(post, entity, row_id)
        ):
            return None
        foreign_keys = {
            name: int(get_field(name)) for name in ("patient_id", "service_id")
        }
        return {
            "id": row_id,
            "employee_id": post["employee_id"],
            "notes": get_field("notes"),
            **foreign_keys,
        }

    def employee_save(self, post, get_field):
        hire_date = day(get_field("hire_date"))
        salary_pct = amount(get_field("salary_percentage"))
        status = get_field("status")
        dismissal_date = (
            day(get_field("dismissal_date")) if status == "dismissed" else None
        )
        has_required_fields = (
            get_field("surname")
            and get_field("name")
            and get_field("specialization_id") in self.specializations
        )
        if not (
            has_required_fields
            and salary_pct
            and salary_pct <= 100
            and hire_date
            and (status == "active" or dismissal_date and dismissal_date >= hire_date)
        ):
            return False
        if (
            post["employee_id"] is not None
            and post["employee_id"] not in self.employees
        ):
            return False
        employee_id = self.target("employee", post)
        text_fields = {
            name: get_field(name)
            for name in ("surname", "name", "patronymic", "status")
        }
        numeric_fields = {
            "id": employee_id,
            "specialization_id": int(get_field("specialization_id")),
            "salary_percentage": salary_pct,
        }
        self.employees[employee_id] = {
            **text_fields,
            **numeric_fields,
            "hire_date": hire_date,
            "dismissal_date": dismissal_date,
        }
        return True

    def employee_dismiss(self, post, get_field):
        employee = self.employees.get(post["employee_id"])
        dismissal_date = day(get_field("dismissal_date"))
        if not (
            employee
            and dismissal_date
            and dismissal_date >= (employee["hire_date"] or dismissal_date)
        ):
            return False
        employee.update(status="dismissed", dismissal_date=dismissal_date)
        return True

    def employee_delete(self, post, get_field):
        is_unreferenced = all(
            row["employee_id"] != post["employee_id"] for row in self.work()
        )
        return is_unreferenced and self.employees.pop(post["employee_id"], None)

    def employee_rekey(self, post, get_field):
        old_id = post["employee_id"]
        new_id = post["new_employee_id"]
        if None not in (old_id, new_id):
            self.last_id["employee"] = max(self.last_id["employee"], new_id)
        if old_id not in self.employees or new_id in (
            None,
            *self.employees,
            *(row["employee_id"] for row in self.work()),
        ):
            return False
        self.employees[new_id] = {**self.employees.pop(old_id), "id": new_id}
        for row in self.work():
            if row["employee_id"] == old_id:
                row["employee_id"] = new_id
        return True

    def appointment_save(self, post, get_field):
        start = time(get_field("appointment_datetime"))
        status = parse_or_none(get_field("status"), "planned|done|cancelled", str)
        row = self.visit("appointment", post, get_field, start, status)
        if row is None:
            return False
        other_bookings = (
            other
            for other in self.appointments.values()
            if other["id"] != row["id"] and other["status"] in ACTIVE_STATUSES
        )
        booked_slots = (
            (other["employee_id"], other["appointment_datetime"])
            for other in other_bookings
        )
        if status in ACTIVE_STATUSES and (row["employee_id"], start) in booked_slots:
            return False
        self.appointments[row["id"]] = {
            **row,
            "appointment_datetime": start,
            "status": status,
        }
        return True

    def appointment_delete(self, post, get_field):
        if not self.owns(post, "appointment", post["appointment_id"]):
            return False
        for row in self.procedures.values():
            if row["appointment_id"] == post["appointment_id"]:
                row["appointment_id"] = None
        return self.appointments.pop(post["appointment_id"])

    def procedure_save(self, post, get_field):
        completed_at = time(get_field("completion_date"))
        price = amount(get_field("actual_price"))
        appointment_id = parse_or_none(
            get_field("linked_appointment"), r"0*\d{1,18}", int
        )
        row = self.visit(
            "procedure",
            post,
            get_field,
            completed_at,
            price,
            appointment_id if get_field("linked_appointment") else "walk-in",
        )
        if row is None or not (
            appointment_id is None or self.owns(post, "appointment", appointment_id)
        ):
            return False
        self.procedures[row["id"]] = {
            **row,
            "appointment_id": appointment_id,
            "completion_date": completed_at,
            "actual_price": price,
        }
        if post["procedure_id"] is None and self.appointments.get(
            appointment_id, {}
        ).get("status") not in ("cancelled", None):
            self.appointments[appointment_id]["status"] = "done"
        return True

    def procedure_delete(self, post, get_field):
        return self.owns(
            post, "procedure", post["procedure_id"]
        ) and self.procedures.pop(post["procedure_id"])
