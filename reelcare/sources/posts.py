"""Form submissions, and the state tracking that lets a change job process each of them exactly once."""

from collections.abc import Mapping, Sequence
from copy import copy
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.text import tidy
from reelcare.operators.joins import union_all
from reelcare.sources.store import DEFAULT_DATA_SET, Output, Store

PROCESSED_POSTS = "processed_posts"
REJECTED_POSTS = "rejected_posts"


def extract_form_posts(
    posts: DataFrame,
    form: str,
    id_columns: Sequence[str] = (),
    fields: Sequence[str] = (),
    *,
    trim: bool = False,
) -> DataFrame:
    """Select the posts of one form, flatten their fields into columns and deduplicate redelivered posts.

    ``id_columns`` lists the id columns to keep, optionally aliased with ``AS``. With ``trim``, leading and
    trailing ASCII whitespace is stripped from fields and blank values become null.
    """
    raw_fields = {name: F.col(f"fields.{name}") for name in fields}
    field_columns = [
        (tidy(text) if trim else text).alias(name) for name, text in raw_fields.items()
    ]
    return (
        posts.filter(F.col("form") == form)
        .select("seq", *map(F.expr, id_columns), *field_columns)
        .distinct()
    )


class PostBatch:
    """A store's unprocessed posts for the given forms, optionally limited to those posted ``before`` a cutoff.

    Tables are initially read from ``data_dir``, which may be another job's output or one data set of a load,
    and changes are written to the store at ``output``. Changed tables, rejected posts and the list of processed
    posts are published in one atomic commit, so rerunning a job is idempotent whether the previous run was
    interrupted or completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        *forms: str,
        before: datetime | None = None,
    ):
        self.store = Store(spark, output, base=data_dir, data_set=DEFAULT_DATA_SET)
        self.posts = self.store.read("form_posts").filter(F.col("form").isin(*forms))
        if before is not None:
            self.posts = self.posts.filter(
                F.col("posted_at") < F.lit(before.isoformat()).cast("timestamp_ntz")
            )
        if self.store.has(PROCESSED_POSTS):
            self.posts = self.posts.join(
                self.store.read(PROCESSED_POSTS), "seq", "left_anti"
            )

    def only(self, selected_posts: DataFrame) -> "PostBatch":
        """Return a batch on the same store, filtered to the posts whose ``seq`` is in ``selected_posts``."""
        subset = copy(self)
        subset.posts = self.posts.join(selected_posts, "seq", "left_semi")
        return subset

    def commit(
        self,
        tables: Mapping[str, DataFrame | Output],
        *rejected: DataFrame,
        marks: Mapping[str, int] | None = None,
    ) -> None:
        """Publish the changed tables, quarantine the ``rejected`` posts (seq, errors) and mark the batch processed."""
        rejections = union_all(df.select("seq", "errors") for df in rejected)
        tracking_outputs = {
            REJECTED_POSTS: Output(
                self.posts.join(rejections, "seq").dropDuplicates(["seq"]), append=True
            ),
            PROCESSED_POSTS: Output(
                self.posts.select("seq", "form").distinct(), append=True
            ),
        }
        self.store.commit({**tables, **tracking_outputs}, marks)
