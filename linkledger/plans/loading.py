"""Jobs that load the warehouse's view and participant tables and export reports to tenants."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.participant import is_delete
from linkledger.functions.times import report_day
from linkledger.operators.changes import (
    CHANGE_ORDER,
    PARTICIPANT_KEY,
    apply_changes,
    diff_snapshots,
    get_latest_changes,
)
from linkledger.operators.joins import anti_join
from linkledger.operators.lookups import prefilter_by_id, bloom_prefilter
from linkledger.operators.messages import (
    get_accepted_views,
    decode_messages,
    get_rejected_messages,
)
from linkledger.operators.metrics import extract_metric_facts
from linkledger.operators.report import with_display_position
from linkledger.operators.tenants import PARTICIPANT_TABLE, VIEW_TABLE
from linkledger.operators.visitors import PERSON
from linkledger.schemas import PAGE_VIEWS, PARTICIPANTS
from linkledger.session import checkpoint
from linkledger.sources.csv_files import (
    read_tenant_dumps,
    read_tenant_files,
    write_tenant_files,
)
from linkledger.sources.dataset import Dataset
from linkledger.sources.files import path_exists
from linkledger.sources.versioned import WriterOffset, VersionedTable
from linkledger.sources.warehouse import (
    Warehouse,
    as_stored_participants,
    as_stored_views,
)

logger = logging.getLogger(__name__)

_MESSAGE_KEY = ("tenant", "message_id")


def seed(table: VersionedTable, df: DataFrame, shuffle: bool = True) -> None:
    """Initialize ``table`` from ``df`` if it does not exist yet."""
    version = table.latest()
    if version.number == 0:
        table.overwrite(df, based_on=version, shuffle=shuffle)


def seed_views(warehouse: Warehouse, views: DataFrame) -> None:
    """Initialize the view table from ``views`` if it does not exist yet."""
    seed(warehouse.views, as_stored_views(views), shuffle=False)


def seed_participants(warehouse: Warehouse, participants: DataFrame) -> None:
    """Initialize the participant table from ``participants`` if it does not exist yet."""
    seed(warehouse.participants, as_stored_participants(participants), shuffle=False)


def read_stored_participants(warehouse: Warehouse) -> DataFrame:
    """Return the current participants, each with its ``last_change_id``."""
    versions = warehouse.participants.read()
    changes = versions.where("change_id IS NOT NULL")
    # Spark shuffles all participants unless it knows at planning time that there are no changes.
    return apply_changes(
        versions.where("change_id IS NULL"),
        changes.limit(0) if changes.isEmpty() else changes,
    )


def look_up_facts(warehouse: Warehouse, wanted: DataFrame) -> DataFrame:
    """Return metric facts for the current participants with keys in ``wanted``, plus a few false positives.

    Versions are projected to facts before the latest is selected, to avoid shuffling names and receipts.
    """
    versions = prefilter_by_id(warehouse.participants.read(), wanted, PARTICIPANT_KEY)
    facts = extract_metric_facts(
        versions, *CHANGE_ORDER, is_delete().alias("deleted")
    ).drop("matched", "time_spent")
    return (
        get_latest_changes(facts, PERSON)
        .where(~F.col("deleted"))
        .drop(*CHANGE_ORDER, "deleted")
    )


@dataclass(frozen=True)
class LoadedDataset(Dataset):
    """A dataset that reads its views and participants from ``warehouse``."""

    warehouse: Warehouse

    def table(self, name: str) -> DataFrame:
        """Read a table by name: views and participants from the warehouse, all others from the dataset folder."""
        if name == "page_views":
            return self.warehouse.views.read().drop("message_id")
        if name == "participants":
            return read_stored_participants(self.warehouse).drop("last_change_id")
        return super().table(name)


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, writer_offset: WriterOffset | None = None
) -> None:
    """Append a batch of the change log to the participant table without reading that table.

    The latest version of each participant is resolved on read, so batches may arrive out of order or be replayed.
    """
    warehouse.participants.append(get_latest_changes(changes), writer_offset)


def _append_new_messages(
    table: VersionedTable, messages: DataFrame, writer_offset: WriterOffset | None
) -> None:
    """Append messages not yet stored. Redeliveries are identical, so only the batch's partitions are checked."""
    if partitions := table.units_of(messages):
        # The filter lets the scan skip files of bulk-loaded views, which have no message id.
        delivered = table.read(table.latest().parts_of(partitions)).where(
            F.col("message_id").isNotNull()
        )
        existing = bloom_prefilter(delivered, messages, _MESSAGE_KEY)
        table.append(anti_join(messages, existing, _MESSAGE_KEY), writer_offset)


def store_messages(
    warehouse: Warehouse,
    table: VersionedTable,
    messages: DataFrame,
    writer_offset: WriterOffset | None = None,
) -> DataFrame:
    """Store each message once, as a view in ``table`` or in quarantine if invalid; return all valid messages' views."""
    date_cols = {
        "day": F.to_date("received_at"),
        "report_day": report_day(F.col("created")),
    }
    decoded = checkpoint(decode_messages(messages).withColumns(date_cols))
    views = get_accepted_views(decoded, "message_id", "received_at", "late", *date_cols)
    _append_new_messages(
        warehouse.quarantine, get_rejected_messages(decoded, "day"), writer_offset
    )
    _append_new_messages(table, views, writer_offset)
    return views


def capture_changes(
    warehouse: Warehouse, old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Publish the diff between two participant snapshots to ``captured_changes`` and return it."""
    return warehouse.publish(
        "captured_changes", diff_snapshots(old_snapshot, new_snapshot)
    )


def load_tenant_dumps(
    warehouse: Warehouse, folder: str, line_end: str = "\n"
) -> list[str]:
    """Load the CSV dumps in ``FOLDER/view/tenant=<name>/`` and ``FOLDER/participant/tenant=<name>/``.

    A dump is a full snapshot of a tenant's table and overwrites that tenant's stored rows, so loading is idempotent.
    Malformed records are written to ``unreadable_records`` along with their source files. If any file of a dump has
    an invalid header, the dump is rejected and the stored rows are kept. Returns the tenants with rejected dumps.
    """
    targets = {
        f"{folder}/{VIEW_TABLE}": (PAGE_VIEWS, warehouse.views, as_stored_views),
        f"{folder}/{PARTICIPANT_TABLE}": (
            PARTICIPANTS,
            warehouse.participants,
            as_stored_participants,
        ),
    }
    malformed_dfs, rejected_tenants = [], set()
    for path, (schema, table, to_storage_format) in targets.items():
        if path_exists(warehouse.spark, path):
            dumps = read_tenant_dumps(warehouse.spark, path, schema, line_end)
            has_valid_headers = dict(dumps.tenants.collect())
            stale_partitions = [
                part.unit
                for part in table.latest().parts
                if has_valid_headers.get(part.tenant)
            ]
            table.replace(
                stale_partitions, to_storage_format(dumps.rows), shuffle=False
            )
            for tenant in sorted(
                tenant for tenant, is_valid in has_valid_headers.items() if not is_valid
            ):
                logger.error(
                    "A file of tenant %s in %s has a wrong header; the dump is not loaded",
                    tenant,
                    path,
                )
                rejected_tenants.add(tenant)
            malformed_dfs.append(dumps.unreadable)
    if not malformed_dfs:
        raise FileNotFoundError(f"Found neither {' nor '.join(targets)}")
    warehouse.publish(
        "unreadable_records", reduce(DataFrame.unionByName, malformed_dfs)
    )
    return sorted(rejected_tenants)


def export_report(report: DataFrame, folder: str) -> DataFrame:
    """Write one day's ``report`` to a new ``folder``, as one CSV file per tenant in display order.

    Returns the rows as read back from the files. Rows are numbered in parallel; only the final write of each
    tenant's file runs in a single task.
    """
    numbered = with_display_position(report).drop("report_day")
    write_tenant_files(numbered.repartition("tenant"), folder, order=["position"])
    return read_tenant_files(report.sparkSession, folder, numbered.schema)
