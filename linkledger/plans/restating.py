"""Restate stored reports incrementally, without re-joining their full history.

An intermediate table stores each link's visitors enriched with participant facts. Each batch joins only the
affected visitors, and reports are then re-aggregated from that table. Nothing is ever subtracted, so distinct counts
and earliest timestamps stay exact, and each step is safe to retry after an interruption.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.names import tenant_in
from linkledger.operators.joins import join_on
from linkledger.operators.lookups import split_by_bloom_filter
from linkledger.operators.metrics import (
    CAMPAIGN_DAY,
    ENRICHED_VISITORS_SCHEMA,
    aggregate_enriched_visitors,
    enrich_visitors,
    aggregate_link_visitors,
)
from linkledger.operators.skew import find_skewed_keys
from linkledger.operators.visitors import LINK_KEY, get_referenced_participant_keys
from linkledger.operators.windows import build_report_day_filter
from linkledger.plans.publishing import replace_keys, replace_keys_by_bloom_filter
from linkledger.schemas import STRING
from linkledger.session import checkpoint
from linkledger.sources.versioned import TableLayout, WriterOffset, PartitionKey
from linkledger.sources.warehouse import Warehouse

VISITOR_DAY = (*CAMPAIGN_DAY, "participant_id")

# Up to this many campaign days are selected with a broadcast join. Above that, bulk mode selects them with a Bloom
# filter, and its few false positives are restated along with them.
MAX_LISTED_CAMPAIGN_DAYS = 10_000

_VISITORS_PER_TASK = 200_000

_VISITORS_LAYOUT = TableLayout(
    ENRICHED_VISITORS_SCHEMA, by_tenant=True, day="report_day", order=LINK_KEY
)


@dataclass(frozen=True)
class Touched:
    """Affected tenant-day partitions and the ``VISITOR_DAY`` keys whose metrics may have changed (by default, all)."""

    units: set[PartitionKey]
    visitors: DataFrame | None = None
    in_bulk: bool = True

    @classmethod
    def of(cls, visitors: DataFrame) -> "Touched":
        """Build from visitor keys that are cheap to re-read. Duplicates and null (anonymous) ids are allowed."""
        campaign_days = visitors.select(*CAMPAIGN_DAY).distinct()
        counts = (
            campaign_days.groupBy("tenant", F.col("report_day").cast(STRING))
            .count()
            .collect()
        )
        campaign_counts = {(tenant, day): count for tenant, day, count in counts}
        return cls(
            set(campaign_counts),
            visitors,
            sum(campaign_counts.values()) > MAX_LISTED_CAMPAIGN_DAYS,
        )

    def only(self, tenants: Collection[str]) -> "Touched":
        """Restrict the partitions to ``tenants``. All keys are kept so that every subset uses the same Bloom filter."""
        tenants = set(tenants)
        return replace(
            self,
            units={(tenant, day) for tenant, day in self.units if tenant in tenants},
        )

    @property
    def campaign_days(self) -> DataFrame:
        """The distinct affected campaign days, with a broadcast hint. Not for use in bulk mode."""
        tenant_visitors = self.visitors.where(
            tenant_in(tenant for tenant, _ in self.units)
        )
        return F.broadcast(tenant_visitors.select(*CAMPAIGN_DAY).distinct())


class ReportRestater:
    """Restates a warehouse's reports from its views, using the intermediate table ``<job>_visitors``.

    ``find_facts`` returns the metric facts for the given participant keys. If the facts may have had untracked
    changes since the last run, pass ``resume=False`` to fully re-join each tenant day the first time it is affected.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        find_facts: Callable[[DataFrame], DataFrame],
        resume: bool = True,
    ) -> None:
        self.warehouse = warehouse
        self.find_facts = find_facts
        self.table = warehouse.table(f"{job}_visitors", _VISITORS_LAYOUT)
        self._outdated = set() if resume else set(self.table.latest().parts)

    def join_visitors(self, affected: Touched) -> None:
        """Re-aggregate and re-join the affected visitors, plus all visitors of affected partitions not yet stored."""
        if not affected.units:
            return
        version = self.table.latest()
        parts = version.parts_of(affected.units)
        reusable_parts = (
            []
            if affected.visitors is None
            else [part for part in parts if part not in self._outdated]
        )
        joined_partitions = {part.unit for part in reusable_parts}
        views = self._views_of(affected.units - joined_partitions)
        retained = self.table.read(reusable_parts)
        if reusable_parts:
            keys = affected.visitors.where(
                build_report_day_filter({day for _, day in joined_partitions})
            )
            views = views.unionByName(
                split_by_bloom_filter(
                    self._views_of(joined_partitions), keys, VISITOR_DAY
                ).near
            )
            retained = split_by_bloom_filter(retained, keys, VISITOR_DAY).rest
        visitors = checkpoint(aggregate_link_visitors(views))
        enriched = enrich_visitors(
            visitors, self.find_facts(get_referenced_participant_keys(visitors))
        )
        if self.table.is_fragmented(reusable_parts):
            self.table.rewrite(version, parts, retained.unionByName(enriched))
        else:
            self.table.rewrite(
                version,
                parts,
                retained.unionByName(enriched.hint("rebalance", "report_day")),
                shuffle=False,
            )

    def compute(
        self, affected: Touched, build_report: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``build_report`` to the affected campaign days' link metrics. Call :meth:`join_visitors` first."""
        parts = self.table.latest().parts_of(affected.units)
        visitors = self.table.read(parts)
        if not affected.in_bulk:
            return build_report(
                aggregate_enriched_visitors(
                    join_on(visitors, affected.campaign_days, CAMPAIGN_DAY, "left_semi")
                )
            )

        # Once partitioned by campaign day, the telephone, link and total aggregations need no further shuffle, and
        # neither does the write. Campaign days too large for one task use map-side partial aggregation instead.
        skewed_keys = find_skewed_keys(visitors, CAMPAIGN_DAY)
        if affected.visitors is not None:
            visitors = split_by_bloom_filter(
                visitors, affected.visitors, CAMPAIGN_DAY
            ).near
        non_skewed = (
            visitors
            if skewed_keys is None
            else join_on(visitors, skewed_keys, CAMPAIGN_DAY, "left_anti")
        )
        num_tasks = math.ceil(sum(part.rows for part in parts) / _VISITORS_PER_TASK)
        num_tasks = max(num_tasks, self.warehouse.spark.sparkContext.defaultParallelism)
        report = build_report(
            aggregate_enriched_visitors(
                non_skewed.repartitionByRange(
                    num_tasks, "report_day", "tenant", "campaign_id"
                )
            )
        )
        if skewed_keys is None:
            return report
        skewed_report = build_report(
            aggregate_enriched_visitors(
                join_on(visitors, skewed_keys, CAMPAIGN_DAY, "left_semi")
            )
        )
        return report.unionByName(skewed_report.hint("rebalance", "report_day"))

    def publish(
        self,
        affected: Touched,
        df: DataFrame,
        writer_offset: WriterOffset | None = None,
    ) -> None:
        """Atomically replace the affected rows of the report table with ``df``."""
        reports = self.warehouse.reports
        if affected.visitors is None:
            reports.replace(affected.units, df, writer_offset, shuffle=False)
        elif affected.in_bulk:
            replace_keys_by_bloom_filter(
                reports,
                affected.units,
                affected.visitors,
                CAMPAIGN_DAY,
                df,
                writer_offset,
            )
        else:
            replace_keys(
                reports, affected.campaign_days, CAMPAIGN_DAY, df, writer_offset
            )

    def _views_of(self, partitions: set[PartitionKey]) -> DataFrame:
        table = self.warehouse.views
        return table.read(table.latest().parts_of(partitions)).where(
            F.col("campaign_id").isNotNull()
        )
