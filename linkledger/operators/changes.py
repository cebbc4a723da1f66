"""Apply the participant change log (CDC) and build participant version history.

Changes can arrive late, duplicated or out of order, so they are ordered by ``changed_at``, then ``change_id``.
Rows from the participant table have neither column and sort before all changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.participant import is_delete
from linkledger.operators.joins import semi_join, anti_join
from linkledger.operators.ordered import OrderedGroups
from linkledger.schemas import PARTICIPANTS

PARTICIPANT_KEY = ("tenant", "id")
CHANGE_ORDER = ("changed_at", "change_id")
ATTRIBUTES = tuple(name for name in PARTICIPANTS.names if name not in PARTICIPANT_KEY)

_TRACKED_COLUMNS = ("status", "custom_text4", "amount")


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = PARTICIPANT_KEY
) -> DataFrame:
    """Return the latest change per key. Uses an aggregate so that hot keys are reduced on the map side."""
    value_columns = [
        name for name in changes.columns if name not in (*keys, *CHANGE_ORDER)
    ]
    latest = changes.groupBy(*keys).agg(
        F.max(F.struct(*CHANGE_ORDER, *value_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def get_current_participants(latest_versions: DataFrame) -> DataFrame:
    """Return the non-deleted participants in ``latest_versions``, with ``last_change_id``."""
    return latest_versions.where(~is_delete()).select(
        *PARTICIPANTS.names, F.col("change_id").alias("last_change_id")
    )


def apply_changes(participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into ``participants``. The latest change per key upserts the whole row or deletes it."""
    unchanged = anti_join(participants, changes, PARTICIPANT_KEY)
    return get_current_participants(
        get_latest_changes(changes).unionByName(unchanged, allowMissingColumns=True)
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two participant snapshots, labelled by ``op``.

    Comparison is exact and null-safe. Deletes have null attributes.
    """
    before, after = F.col("before"), F.col("after")
    old_rows = old_snapshot.select(
        *PARTICIPANT_KEY, F.struct(*ATTRIBUTES).alias("before")
    )
    new_rows = new_snapshot.select(
        *PARTICIPANT_KEY, F.struct(*ATTRIBUTES).alias("after")
    )
    op = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_rows = old_rows.join(new_rows, list(PARTICIPANT_KEY), "full").where(
        ~before.eqNullSafe(after)
    )
    return changed_rows.select(*PARTICIPANT_KEY, op.alias("op"), "after.*")


def get_changed_versions(
    participants: DataFrame, changes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the deduplicated versions of participants that have changes, with key, change order and ``columns``."""
    initial_versions = semi_join(participants, changes, PARTICIPANT_KEY)
    versions = changes.unionByName(initial_versions, allowMissingColumns=True)
    return versions.select(*PARTICIPANT_KEY, *CHANGE_ORDER, *columns).distinct()


def order_versions(versions: DataFrame) -> OrderedGroups:
    """Group already deduplicated ``versions`` by participant, ordered from oldest to newest."""
    return OrderedGroups.of(versions, PARTICIPANT_KEY, CHANGE_ORDER)


def build_participant_history(participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each participant's payment and subscription state.

    A change creates a new version only if it alters the status, subscription marker, amount or deleted flag.
    ``valid_from`` is null for the row from the participant table, and ``valid_to`` is null for the current version.
    """
    tracked_columns = [
        F.when(~is_delete(), F.col(name)).alias(name) for name in _TRACKED_COLUMNS
    ]
    changed = (
        order_versions(
            get_changed_versions(
                participants, changes, *tracked_columns, is_delete().alias("deleted")
            )
        )
        .run_starts(*_TRACKED_COLUMNS, "deleted")
        .with_sum_before("earlier_versions", F.lit(1))
        .with_next("valid_to", F.col("changed_at"))
    )
    unchanged = anti_join(participants, changes, PARTICIPANT_KEY).select(
        *PARTICIPANT_KEY,
        *_TRACKED_COLUMNS,
        F.lit(False).alias("deleted"),
        F.lit(0).alias("earlier_versions"),
    )
    return changed.rows.unionByName(unchanged, allowMissingColumns=True).select(
        *PARTICIPANT_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        *_TRACKED_COLUMNS,
        "deleted",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
