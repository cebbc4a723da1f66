"""DuckDB SQL for the final results of ``queries.live``, computed in batch over the full tables."""

from linkledger.queries.jobs_sql import (
    ALL_DAILY_REPORTS,
    MERGED_PARTICIPANTS,
    ONLINE_TENANTS,
)
from linkledger.queries.report_sql import TENANT_SELECTION
from linkledger.queries.shared_sql import (
    ALL_DAYS_VIEWS,
    ALL_DAYS_WITH_NEW_VIEWS,
    ALL_JOINED,
    CHANGES,
    DECODED_MESSAGES,
    link_metrics_sql,
    report,
)

_DATED_VIEWS = f"SELECT * FROM ({ALL_JOINED}) WHERE created IS NOT NULL"

MESSAGE_VERDICTS = DECODED_MESSAGES

REPORTS_OF_ALL_VIEWS = f"SELECT * EXCLUDE (created) FROM ({ALL_DAILY_REPORTS})"

REPORTS_AFTER_ALL_CHANGES = f"""
SELECT * EXCLUDE (created) FROM ({report(link_metrics_sql(ALL_DAYS_VIEWS, f"({MERGED_PARTICIPANTS})"))})
"""

REPORTS_AFTER_BOTH_FEEDS = f"""
SELECT * EXCLUDE (created) FROM ({report(link_metrics_sql(ALL_DAYS_WITH_NEW_VIEWS, f"({MERGED_PARTICIPANTS})"))})
WHERE tenant IN (SELECT tenant FROM ({TENANT_SELECTION}) WHERE list_name = 'active') AND tenant IN ({ONLINE_TENANTS})
"""

MINUTE_TRAFFIC = f"""
SELECT tenant, campaign_id, date_trunc('minute', created) AS minute_start, count(*) AS views,
    count(*) FILTER (is_lead) AS lead_views, count(*) FILTER (is_paid) AS paid_views,
    count(*) FILTER (is_abandoned) AS abandoned_views
FROM ({_DATED_VIEWS}) GROUP BY ALL
"""

TRAILING_DAY = f"""
SELECT tenant, date_trunc('hour', created) + to_hours(ahead) AS window_end, count(*) AS views,
    count(DISTINCT id) FILTER (is_lead) AS leads, count(DISTINCT id) FILTER (is_paid) AS paid_leads,
    coalesce(sum(paid_amount), 0) AS money_received
FROM ({_DATED_VIEWS}), range(1, 25) hours(ahead) GROUP BY ALL
"""

NEW_LEADS = f"""
SELECT tenant, campaign_id, participant_id, created AS first_view, link, telephone, name, email
FROM ({_DATED_VIEWS}) WHERE is_lead AND campaign_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tenant, campaign_id, id ORDER BY created, link NULLS FIRST) = 1
"""

VIEW_BURSTS = """
WITH marked AS (
    SELECT *, coalesce(created > lag(created) OVER in_time + INTERVAL 30 SECOND, true) AS begins
    FROM page_views WHERE created IS NOT NULL AND participant_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY tenant, participant_id ORDER BY created)
)
SELECT tenant, participant_id, min(created) AS started, max(created) AS ended, count(*) AS views
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY tenant, participant_id ORDER BY created) AS run FROM marked)
GROUP BY tenant, participant_id, run HAVING count(*) >= 10
"""

PAYMENT_ATTRIBUTION = f"""
WITH payments AS (
    SELECT * FROM ({CHANGES}) WHERE is_paid AND op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY changed_at, change_id) = 1
)
SELECT p.tenant, p.id, p.changed_at AS paid_at, p.amount, v.created AS viewed_at, v.campaign_id, v.view_r AS link
FROM payments p LEFT JOIN page_views v ON v.tenant = p.tenant AND v.participant_id = p.id
    AND v.created BETWEEN p.changed_at - INTERVAL 24 HOUR AND p.changed_at
QUALIFY row_number() OVER (
    PARTITION BY p.tenant, p.id ORDER BY v.created DESC, v.campaign_id NULLS FIRST, v.view_r NULLS FIRST) = 1
"""

PAYMENT_FAILURES = f"""
WITH outcomes AS (
    SELECT *, date_trunc('hour', changed_at) AS hour_start
    FROM ({CHANGES}) WHERE (is_paid OR is_abandoned) AND op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY tenant, id, hour_start ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, failures / attempts AS failure_rate, failures >= 3 AND 2 * failures >= attempts AS alert
FROM (
    SELECT tenant, hour_start, count(*) AS attempts, count(*) FILTER (is_abandoned) AS failures,
        coalesce(sum(amount) FILTER (is_abandoned), 0) AS failed_money
    FROM outcomes GROUP BY ALL
)
"""

STALLED_PAYMENTS = f"""
WITH turns AS (
    SELECT * FROM (SELECT *, status_word = 'PENDING' AND op <> 'delete' AS pending FROM ({CHANGES}))
    QUALIFY pending IS DISTINCT FROM lag(pending) OVER (PARTITION BY tenant, id ORDER BY changed_at, change_id)
)
SELECT change_id, tenant, id, changed_at AS pending_since, amount,
    lead(changed_at) OVER (PARTITION BY tenant, id ORDER BY changed_at, change_id) AS resolved_at
FROM turns
QUALIFY pending AND coalesce(resolved_at, TIMESTAMP '2025-02-10 00:00:00') > changed_at + INTERVAL 1 HOUR
"""
