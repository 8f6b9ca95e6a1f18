"""Format stored records as strings to prefill their edit forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.functions.times import form_time_text
from reelcare.operators.joins import union_with_label
from reelcare.sources.posts import extract_form_posts


def get_prefill_fields(
    posts: DataFrame,
    employees: DataFrame,
    appointments: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """Return ``form``, ``seq``, ``field`` and ``value`` for the stored record that each edit targets.

    An appointment or procedure is returned only to the doctor who owns it. Nulls become empty strings, and
    timestamps are truncated to the minute.
    """
    procedures = procedures.withColumnRenamed("appointment_id", "linked_appointment")
    form_sources = {
        "employee_save": (["employee_id AS id"], employees),
        "appointment_save": (["appointment_id AS id", "employee_id"], appointments),
        "procedure_save": (["procedure_id AS id", "employee_id"], procedures),
    }
    fields = {
        form: _unpivot_fields(extract_form_posts(posts, form, key_exprs), df)
        for form, (key_exprs, df) in form_sources.items()
    }
    return union_with_label(fields, "form")


def _unpivot_fields(requests: DataFrame, df: DataFrame) -> DataFrame:
    join_keys = requests.drop("seq").columns
    string_cols = {
        name: (
            form_time_text(F.col(name))
            if data_type == "timestamp_ntz"
            else F.col(name).cast("string")
        )
        for name, data_type in df.drop(*join_keys).dtypes
    }
    return (
        requests.join(df, join_keys)
        .withColumns(string_cols)
        .unpivot("seq", list(string_cols), "field", "value")
        .fillna("")
    )
