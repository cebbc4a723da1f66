"""DuckDB SQL equivalents of the queries in ``queries.jobs``."""

from linkledger.queries.report_sql import (
    DASHBOARD_REPORT,
    FALLBACK_LINKS,
    READABLE_TENANTS,
    TENANT_SELECTION,
    metric_fallback_sql,
)
from linkledger.queries.shared_sql import (
    ALL_DAYS_VIEWS,
    ALL_DAYS_WITH_NEW_VIEWS,
    DAILY_VIEWS,
    DAY_REPORT,
    NEW_VIEWS,
    REPORT_DAY,
    RUN_TIME,
    VERSIONS,
    apply_changes_sql,
    link_metrics_sql,
    report,
)

ONLINE_TENANTS = "SELECT tenant FROM tenants WHERE online"

_OUTCOMES = f"""
SELECT tenant, CASE
    WHEN NOT known THEN 'unknown'
    WHEN tenant NOT IN ({ONLINE_TENANTS}) THEN 'offline'
    WHEN tenant NOT IN ({READABLE_TENANTS}) THEN 'unreadable'
    WHEN tenant NOT IN (SELECT tenant FROM tenant_columns WHERE table_name = 'dashboard_report') THEN 'unwritable'
    ELSE 'done' END AS outcome
FROM ({TENANT_SELECTION}) WHERE list_name = 'active' AND tenant IS NOT NULL
"""

REPORTS_AFTER_DAILY_JOB = f"""
WITH served AS (SELECT tenant FROM ({_OUTCOMES}) WHERE outcome = 'done')
SELECT * FROM stored_reports WHERE NOT (tenant IN (FROM served) AND date::DATE = {RUN_TIME}::DATE)
UNION ALL
SELECT * EXCLUDE (is_total) FROM ({report(FALLBACK_LINKS)}) WHERE tenant IN (FROM served)
"""

TENANT_OUTCOMES = f"""
SELECT tenant, outcome, rows_removed, rows_written, rows_before - rows_removed + rows_written AS rows_stored
FROM (
    SELECT *,
        (SELECT count(*) FROM stored_reports s WHERE s.tenant = o.tenant) AS rows_before,
        (SELECT count(*) FROM stored_reports s
         WHERE s.tenant = o.tenant AND outcome = 'done' AND report_day = {REPORT_DAY}) AS rows_removed,
        (SELECT count(*) FROM ({DAY_REPORT}) r WHERE r.tenant = o.tenant AND outcome = 'done') AS rows_written
    FROM ({_OUTCOMES}) o
)
"""

DISCOVERED_TENANTS_REPORT = f"""
SELECT * FROM ({DASHBOARD_REPORT})
WHERE tenant IN (SELECT tenant FROM ({TENANT_SELECTION}) WHERE list_name = 'empty') AND tenant IN ({ONLINE_TENANTS})
"""


def _trailing_views_sql(run_time: str) -> str:
    return f"SELECT *, {run_time}::DATE AS report_day FROM page_views WHERE created >= {run_time} - INTERVAL 24 HOUR"


def _trailing_run_sql(run_time: str) -> str:
    report_query = report(
        metric_fallback_sql(link_metrics_sql(_trailing_views_sql(run_time))), run_time
    )
    return f"SELECT * EXCLUDE (is_total) FROM ({report_query}) WHERE tenant IN (FROM served)"


TRAILING_VIEWS = _trailing_views_sql(RUN_TIME)

TRAILING_REPORT = report(link_metrics_sql(TRAILING_VIEWS))

REPORTS_AFTER_TWO_TRAILING_RUNS = f"""
WITH served AS (SELECT tenant FROM ({_OUTCOMES}) WHERE outcome = 'done')
SELECT * FROM (SELECT * FROM stored_reports UNION ALL {_trailing_run_sql("(TIMESTAMP '2025-02-09 20:00:00')")})
WHERE NOT (tenant IN (FROM served) AND date::DATE = {RUN_TIME}::DATE)
UNION ALL {_trailing_run_sql(RUN_TIME)}
"""

REPORTS_AFTER_REPLACING_DAY = f"""
SELECT * FROM stored_reports WHERE NOT (report_day = {REPORT_DAY} AND tenant IN ({ONLINE_TENANTS}))
UNION ALL
SELECT * EXCLUDE (is_total) FROM ({DAY_REPORT}) WHERE tenant IN ({ONLINE_TENANTS})
"""

REPORTS_AFTER_OVERLAPPING_RUNS = f"""
SELECT * FROM stored_reports WHERE report_day <> {REPORT_DAY}
UNION ALL
SELECT * EXCLUDE (is_total) FROM ({DAY_REPORT})
"""

ALL_DAILY_REPORTS = report(link_metrics_sql(ALL_DAYS_VIEWS))

REPORTS_AFTER_REFRESH = f"""
WITH touched AS ({DAILY_VIEWS.format(views=f"({NEW_VIEWS})")})
SELECT * FROM stored_reports ANTI JOIN touched USING (tenant, report_day)
UNION ALL
SELECT * EXCLUDE (is_total) FROM ({report(link_metrics_sql(ALL_DAYS_WITH_NEW_VIEWS))})
SEMI JOIN touched USING (tenant, report_day)
"""

REPORT_IN_READING_ORDER = f"""
SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY campaign_id, is_total, link) AS position
FROM ({DASHBOARD_REPORT})
"""

_LATEST_RUNS = """
SELECT * FROM stored_reports QUALIFY created = max(created) OVER (PARTITION BY tenant, report_day, campaign_id)
"""

COMPACTED_REPORTS = f"SELECT DISTINCT * FROM ({_LATEST_RUNS})"

_IS_TOTAL_LABEL = r"regexp_full_match(link, 'TOTAL \([0-9]+ links\)')"


def _parse_number_sql(column: str, suffix: str = "") -> str:
    return f"try_cast(regexp_extract({column}, '^(-?[0-9]+([.][0-9][0-9]?)?){suffix}$', 1) AS DECIMAL(18, 2))"


TYPED_REPORTS = f"""
SELECT * EXCLUDE (texts), (texts - list_count([money_received, avarage_payment, conversion_rate,
    answers_percentage, games_finished, engagement_seconds]))::INTEGER AS bad_fields
FROM (
    SELECT tenant, report_day, campaign_id, link, created, {_IS_TOTAL_LABEL} AS is_total,
        {_parse_number_sql("money_received")} AS money_received,
        {_parse_number_sql("avarage_payment")} AS avarage_payment,
        {_parse_number_sql("conversion_rate", "%")} AS conversion_rate,
        {_parse_number_sql("answers_percentage", "%")} AS answers_percentage,
        try_cast(regexp_extract(games_finished, '^[0-9]+$') AS BIGINT) AS games_finished,
        try_cast(try_cast(clock.h AS DECIMAL(24, 0)) * 3600 + try_cast(clock.m AS INTEGER) * 60
            + try_cast(clock.s AS DECIMAL(6, 4)) AS DECIMAL(14, 4)) AS engagement_seconds,
        list_count([s.money_received, s.avarage_payment, s.conversion_rate, s.answers_percentage,
            s.games_finished, nullif(engagement_time, '0s')]) AS texts
    FROM (
        SELECT *, regexp_extract(engagement_time, '^([0-9]{{2,}}):([0-5][0-9]):([0-5][0-9](?:[.][0-9]{{1,4}})?)$',
            ['h', 'm', 's']) AS clock
        FROM stored_reports
    ) s
)
"""

RECONCILED_REPORTS = f"""
WITH stored AS (
    SELECT tenant, report_day, campaign_id, link, max(views) AS views, max(leads) AS leads,
        max(paid_leads) AS paid_leads
    FROM ({_LATEST_RUNS}) WHERE NOT {_IS_TOTAL_LABEL} GROUP BY ALL
), fresh AS (
    SELECT * FROM ({ALL_DAILY_REPORTS}) SEMI JOIN stored_reports USING (tenant, report_day, campaign_id)
    WHERE NOT {_IS_TOTAL_LABEL}
)
SELECT tenant, report_day, campaign_id, link,
    s.views AS stored_views, f.views AS fresh_views, s.leads AS stored_leads, f.leads AS fresh_leads,
    s.paid_leads AS stored_paid_leads, f.paid_leads AS fresh_paid_leads,
    CASE WHEN s.link IS NULL THEN 'missing' WHEN f.link IS NULL THEN 'orphan'
         WHEN s.views = f.views AND s.leads = f.leads AND s.paid_leads = f.paid_leads THEN 'same'
         ELSE 'stale' END AS verdict
FROM stored s FULL JOIN fresh f USING (tenant, report_day, campaign_id, link)
"""

MERGED_PARTICIPANTS = apply_changes_sql()

PARTICIPANT_HISTORY = f"""
WITH tracked AS (
    SELECT tenant, id, place, changed_at, state = 'deleted' AS deleted,
        CASE WHEN state <> 'deleted' THEN COLUMNS(['status', 'custom_text4', 'amount']) END
    FROM ({VERSIONS})
), kept AS (
    SELECT * FROM tracked
    QUALIFY (status, custom_text4, amount, deleted)
        IS DISTINCT FROM lag((status, custom_text4, amount, deleted)) OVER (PARTITION BY tenant, id ORDER BY place)
)
SELECT tenant, id, (row_number() OVER in_time)::INTEGER AS version, status, custom_text4, amount, deleted,
    changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
    lead(place) OVER in_time IS NULL AS is_current
FROM kept WINDOW in_time AS (PARTITION BY tenant, id ORDER BY place)
"""

ERASURE_SUMMARY = """
WITH gone AS (
    SELECT tenant, id, true AS erased FROM participant_changes
    GROUP BY ALL HAVING last(op ORDER BY changed_at, change_id) = 'delete'
), left_over AS (
    SELECT tenant, 'participant' AS kind FROM participants ANTI JOIN gone USING (tenant, id)
    UNION ALL SELECT tenant, 'change' FROM participant_changes ANTI JOIN gone USING (tenant, id)
    UNION ALL SELECT tenant, 'delete' FROM gone
    UNION ALL
    SELECT v.tenant, CASE WHEN erased THEN 'detached' WHEN participant_id IS NULL THEN 'anonymous' ELSE 'view' END
    FROM page_views v LEFT JOIN gone g ON g.tenant = v.tenant AND g.id = v.participant_id
)
SELECT tenant, count(*) FILTER (kind = 'delete') AS erased, count(*) FILTER (kind = 'detached') AS detached_views,
    count(*) FILTER (kind = 'participant') AS participant_rows,
    count(*) FILTER (kind IN ('change', 'delete')) AS change_rows,
    count(*) FILTER (kind IN ('view', 'anonymous', 'detached')) AS view_rows,
    count(*) FILTER (kind IN ('anonymous', 'detached')) AS anonymous_views
FROM left_over GROUP BY tenant
"""
