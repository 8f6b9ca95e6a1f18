"""High-water marks that prevent inserts from reusing the ids of deleted rows.

Otherwise, stale references to a deleted id (in a tag, export or bookmark) would resolve to the new row.
"""

from pyspark.sql import DataFrame

from reelcare.operators.numbering import largest_id
from reelcare.sources.partitions import BucketedTable

# Each table's high-water mark (its largest deleted id) is keyed by the name of the form that inserts into it.
ID_MARKS = {
    "employees": "employee_save",
    "appointments": "appointment_save",
    "procedures_completed": "procedure_save",
    "users": "user_add",
    "movies": "movie_add",
    "ratings": "review_add",
}


class HighWaterMarkTable(BucketedTable):
    """A table that receives inserts from forms. Its high-water mark is committed with the change that advances it."""

    def id_mark(self) -> int | None:
        """Return the high-water mark for deleted ids, or None if no mark has been recorded."""
        return self.store.mark(ID_MARKS[self.name])

    def marks_after(self, deleted_ids: DataFrame) -> dict[str, int]:
        """Return the high-water mark to commit when ``deleted_ids`` are removed from the table."""
        max_id = largest_id(deleted_ids, self.id_mark())
        return {} if max_id is None else {ID_MARKS[self.name]: max_id}
