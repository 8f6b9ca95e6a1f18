"""Write helpers for jobs that modify the stored doctors, appointments and procedures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.integrity import mark_served
from reelcare.operators.changes import prepare_changes
from reelcare.plans.scratch import materialize
from reelcare.sources.id_marks import HighWaterMarkTable
from reelcare.sources.store import Output, Store


class BucketedRecordTable(HighWaterMarkTable):
    """An employees, appointments or procedures table, bucketed by id."""

    def numbered(self, accepted: DataFrame, fresh_ids: bool) -> DataFrame:
        """Materialize the rows to upsert for the accepted posts, with their ids and ``change`` type.

        New ids follow the current maximum id, or the table's high-water mark if ``fresh_ids`` is set.
        """
        return materialize(
            prepare_changes(
                self.read(), accepted, id_mark=self.id_mark() if fresh_ids else None
            )
        )

    def with_changes(self, upserts: DataFrame) -> DataFrame:
        """Return all current rows with their ``change`` type from ``upserts``, defaulting to ``kept``."""
        return (
            self.read()
            .join(upserts.select("id", "change"), "id", "left")
            .fillna({"change": "kept"})
        )


def prepare_served_updates(
    store: Store, procedure_upserts: DataFrame
) -> dict[str, Output]:
    """Build the outputs that, once committed, mark the appointments of inserted procedures as done."""
    inserts = procedure_upserts.filter(
        "change = 'inserted' AND appointment_id IS NOT NULL"
    )
    appointment_ids = inserts.select(F.col("appointment_id").alias("id"))
    return BucketedRecordTable(store, "appointments").rewrite(
        appointment_ids, lambda df: mark_served(df, inserts).drop("changed")
    )
