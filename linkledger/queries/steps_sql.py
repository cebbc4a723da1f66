"""DuckDB SQL equivalents of the queries in ``queries.steps``."""

from linkledger.queries.report_sql import (
    CAMPAIGN_TOTALS,
    DASHBOARD_REPORT,
    LINK_METRICS,
    MISSING_COLUMNS,
    SEPARATE_RESULTS,
    TENANT_SELECTION,
)
from linkledger.queries.shared_sql import (
    DAY_JOINED,
    DAY_LINKS,
    DAY_REPORT,
    METRICS,
    PARTICIPANT_FACTS,
    RUN_TIME,
    campaign_totals_sql,
)

_CAMPAIGN_KEY = "tenant, campaign_id"
_LINK_KEY = f"{_CAMPAIGN_KEY}, link"

ALL_VIEWS = "SELECT * FROM page_views"
ALL_PARTICIPANTS = "SELECT * FROM participants"
VIEWS_OF_LISTED_TENANTS = f"""
{ALL_VIEWS} WHERE tenant IN (SELECT tenant FROM ({TENANT_SELECTION}) WHERE list_name = 'active' AND chosen_by = 'list')
"""
VIEWS_OF_MATCHING_TENANTS = f"{ALL_VIEWS} WHERE tenant LIKE 'db_practice_%'"
REPORT_SIZE_PER_TENANT = f"""
SELECT tenant, count(*) AS report_rows, count(DISTINCT campaign_id) AS campaigns,
    (sum(views) FILTER (is_total))::BIGINT AS views
FROM ({DAY_REPORT}) GROUP BY tenant
"""
DEFAULTED_METRICS = f"""
SELECT {_LINK_KEY}, metric, string_agg(column_name, ',' ORDER BY column_name) AS missing
FROM ({LINK_METRICS}) JOIN ({MISSING_COLUMNS}) USING (tenant) GROUP BY ALL
"""

JOINED_VIEWS = f"SELECT {_LINK_KEY}, participant_id, created, telephone, status, amount, time_spent FROM ({DAY_JOINED})"
MATCHED_VIEWS = f"{JOINED_VIEWS} WHERE id IS NOT NULL"
LEAD_VIEWS = f"{JOINED_VIEWS} WHERE is_lead"
PAID_VIEWS = f"{JOINED_VIEWS} WHERE is_paid"
RECURRING_VIEWS = f"{JOINED_VIEWS} WHERE is_recurring"
SMS_VIEWS = f"{JOINED_VIEWS} WHERE has_sms"
COUPON_VIEWS = f"{JOINED_VIEWS} WHERE has_coupon"
ABANDONED_VIEWS = f"{JOINED_VIEWS} WHERE is_abandoned"
FINISHED_VIEWS = f"{JOINED_VIEWS} WHERE is_finished"
TIMED_VIEWS = f"{JOINED_VIEWS} WHERE time_spent IS NOT NULL"
VIEW_BUCKETS = f"""
SELECT {_LINK_KEY}, participant_id, created, coalesce(nullif(link, ''), 'TOTAL') AS bucket FROM ({DAY_JOINED})
"""
RECEIPT_PARTS = f"SELECT tenant, id, json_parts FROM ({PARTICIPANT_FACTS})"

LINK_VIEWS = f"SELECT {_LINK_KEY}, views FROM ({LINK_METRICS})"
LINK_LEADS = f"SELECT {_LINK_KEY}, leads FROM ({LINK_METRICS})"
LINK_PAID_LEADS = f"SELECT {_LINK_KEY}, paid_leads FROM ({LINK_METRICS})"
LINK_UNIQUE_LEADS = f"SELECT {_LINK_KEY}, unique_leads FROM ({LINK_METRICS})"
LINK_RECURRING_LEADS = f"SELECT {_LINK_KEY}, recuring_leads FROM ({LINK_METRICS})"
LINK_SMS_PARTS = f"SELECT {_LINK_KEY}, sms_parts FROM ({LINK_METRICS})"
LINK_GIFTCARDS = f"SELECT {_LINK_KEY}, giftcards_sent FROM ({LINK_METRICS})"
LINK_MONEY = f"SELECT {_LINK_KEY}, money_received FROM ({LINK_METRICS})"
LINK_ENGAGEMENT = f"SELECT {_LINK_KEY}, engagement_seconds FROM ({LINK_METRICS})"
LINK_ABANDONED = f"SELECT {_LINK_KEY}, abandoned_transactions FROM ({LINK_METRICS})"
LINK_GAMES = f"SELECT {_LINK_KEY}, games_finished FROM ({LINK_METRICS})"
LINK_FIRST_SEEN = f"SELECT {_LINK_KEY}, first_seen FROM ({LINK_METRICS})"
METRIC_FIRST_SEEN = (
    f"SELECT {_LINK_KEY}, metric, created_date FROM ({SEPARATE_RESULTS})"
)
SORTED_LINK_METRICS = f"""
SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY campaign_id NULLS FIRST, link NULLS FIRST) AS position
FROM ({LINK_METRICS})
"""
MERGED_DATES = f"""
SELECT {_LINK_KEY}, first(created_date ORDER BY place) AS first_seen, first(metric ORDER BY place) AS date_from
FROM ({SEPARATE_RESULTS}) WHERE metric <> 'views' GROUP BY ALL
"""

CAMPAIGN_LINK_COUNT = f"SELECT {_CAMPAIGN_KEY}, link_count FROM ({CAMPAIGN_TOTALS})"
CAMPAIGN_MONEY = f"SELECT {_CAMPAIGN_KEY}, money_received FROM ({CAMPAIGN_TOTALS})"
CAMPAIGN_ENGAGEMENT = (
    f"SELECT {_CAMPAIGN_KEY}, engagement_seconds FROM ({CAMPAIGN_TOTALS})"
)
CAMPAIGN_FIRST_SEEN = f"SELECT {_CAMPAIGN_KEY}, first_seen FROM ({CAMPAIGN_TOTALS})"
CAMPAIGN_RATIOS = f"SELECT {_CAMPAIGN_KEY}, conversion_pct, answers_pct, average_payment FROM ({CAMPAIGN_TOTALS})"

TYPED_ROWS = f"""
SELECT {_LINK_KEY}, {METRICS}, first_seen, link_count IS NOT NULL AS is_total
FROM (({DAY_LINKS}) UNION ALL BY NAME ({campaign_totals_sql(f"({DAY_LINKS})")}))
"""
ROWS_WITHOUT_BLANK_LINKS = f"{TYPED_ROWS} WHERE is_total OR link NOT IN ('', 'TOTAL')"
STORABLE_ROWS = f"{TYPED_ROWS} WHERE campaign_id <> 0 OR (is_total AND campaign_id = 0)"

FORMATTED_CONVERSION_RATE = (
    f"SELECT {_LINK_KEY}, is_total, conversion_rate FROM ({DAY_REPORT})"
)
FORMATTED_AVERAGE_PAYMENT = (
    f"SELECT {_LINK_KEY}, is_total, avarage_payment FROM ({DAY_REPORT})"
)
FORMATTED_ANSWERS_PERCENTAGE = (
    f"SELECT {_LINK_KEY}, is_total, answers_percentage FROM ({DAY_REPORT})"
)
FORMATTED_MONEY = f"SELECT {_LINK_KEY}, is_total, money_received FROM ({DAY_REPORT})"
FORMATTED_GAMES = f"SELECT {_LINK_KEY}, is_total, games_finished FROM ({DAY_REPORT})"
FORMATTED_LINK_DURATION = (
    f"SELECT {_LINK_KEY}, engagement_time FROM ({DAY_REPORT}) WHERE NOT is_total"
)
FORMATTED_TOTAL_DURATION = (
    f"SELECT {_CAMPAIGN_KEY}, engagement_time FROM ({DAY_REPORT}) WHERE is_total"
)
TOTAL_LABELS = f"SELECT {_LINK_KEY} FROM ({DAY_REPORT}) WHERE is_total"
DASHBOARD_COLUMNS = f"SELECT * EXCLUDE (is_total) FROM ({DASHBOARD_REPORT})"

REPORTS_AFTER_APPEND = f"SELECT * FROM stored_reports UNION ALL SELECT * EXCLUDE (is_total) FROM ({DAY_REPORT})"
REPORTS_AFTER_DELETE = (
    f"SELECT * FROM stored_reports WHERE date::DATE <> {RUN_TIME}::DATE"
)
