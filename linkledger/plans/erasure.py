"""Erase deleted participants' personal data while retaining their views as anonymous traffic."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.participant import is_delete
from linkledger.operators.changes import (
    ATTRIBUTES,
    CHANGE_ORDER,
    PARTICIPANT_KEY,
    get_latest_changes,
)
from linkledger.operators.joins import semi_join, anti_join
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import PERSON, key_by_participant_id
from linkledger.session import materialize
from linkledger.sources.dataset import Dataset

_COUNT_COLUMNS = (
    "erased",
    "detached_views",
    "participant_rows",
    "change_rows",
    "view_rows",
    "anonymous_views",
)


class IncompleteErasureError(RuntimeError):
    """Raised when the cleaned tables still contain data for an erased participant."""


def get_tombstones(changes: DataFrame) -> DataFrame:
    """Return a tombstone, without attribute columns, for each participant whose latest change is a delete."""
    return get_latest_changes(
        changes.select(*PARTICIPANT_KEY, *CHANGE_ORDER, "op")
    ).where(is_delete())


def verify_erasure(cleaned: Dataset, tombstones: DataFrame) -> None:
    """Raise if ``cleaned`` contains any record of the erased participants other than their ``tombstones``."""
    has_attributes = F.coalesce(
        *(F.col(name).cast("string") for name in ATTRIBUTES)
    ).isNotNull()
    sources = {
        "participants": cleaned.participants,
        "changes with data": cleaned.changes.where(has_attributes),
        "other changes": anti_join(cleaned.changes, tombstones, ["change_id"]),
        "views": cleaned.views.withColumnRenamed("participant_id", "id"),
    }
    key_dfs = [
        df.select(*PARTICIPANT_KEY, F.lit(source).alias("place"))
        for source, df in sources.items()
    ]
    leak = semi_join(
        reduce(DataFrame.union, key_dfs).distinct(), tombstones, PARTICIPANT_KEY
    ).first()
    if leak is not None:
        raise IncompleteErasureError(
            f"Participant {leak.id} of {leak.tenant} is still among the {leak.place}."
        )


def _build_erasure_summary(
    data: Dataset, cleaned: Dataset, tombstones: DataFrame
) -> DataFrame:
    one = F.lit(1)
    is_anonymous = F.isnull("participant_id").cast("int")
    count_dfs = [
        tombstones.select("tenant", one.alias("erased")),
        cleaned.participants.select("tenant", one.alias("participant_rows")),
        cleaned.changes.select("tenant", one.alias("change_rows")),
        cleaned.views.select(
            "tenant", one.alias("view_rows"), is_anonymous.alias("anonymous_views")
        ),
        data.views.select("tenant", is_anonymous.alias("anonymous_before")),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    sums = (
        combined.groupBy("tenant")
        .agg(*(F.sum(name).alias(name) for name in combined.columns[1:]))
        .fillna(0)
    )
    return sums.withColumn(
        "detached_views", F.expr("anonymous_views - anonymous_before")
    ).select("tenant", *_COUNT_COLUMNS)


def erase_participants(data: Dataset, folder: str) -> DataFrame:
    """Copy the participants, changes and views to a new dataset ``folder``, omitting erased participants.

    A participant is erased if its latest change is a delete. Its row and changes are dropped, except for a
    tombstone that prevents an older change from restoring it. The participant id on its views is set to null.
    Verifies the copies and returns per-tenant counts. Deleting the source dataset is left to its owner.
    """
    tombstones = materialize(get_tombstones(data.changes))
    cleaned = Dataset(data.spark, folder)
    changes = anti_join(data.changes, tombstones, PARTICIPANT_KEY).unionByName(
        tombstones, allowMissingColumns=True
    )
    flagged = salted_join(
        data.views, key_by_participant_id(tombstones, "op"), PERSON, "left"
    )
    tables = {
        "participants": anti_join(data.participants, tombstones, PARTICIPANT_KEY),
        "participant_changes": changes,
        "page_views": flagged.withColumn(
            "participant_id", F.when(~is_delete(), F.col("participant_id"))
        ).drop("op"),
    }
    for name, df in tables.items():
        df.write.parquet(cleaned.path(name))
    verify_erasure(cleaned, tombstones)
    return _build_erasure_summary(data, cleaned, tombstones)
