"""DuckDB SQL equivalents of the queries in ``queries.report``."""

from linkledger.queries.shared_sql import (
    ALL_JOINED,
    DAY_JOINED,
    DAY_LINKS,
    DAY_REPORT,
    DAY_VIEWS,
    METRICS,
    PARTICIPANT_FACTS,
    link_metrics_sql,
    strict_json_sql,
    campaign_totals_sql,
)

LINK_METRICS = f"SELECT * EXCLUDE (report_day) FROM ({DAY_LINKS})"

CAMPAIGN_TOTALS = f"""
SELECT * EXCLUDE (report_day),
    leads / views * 100 AS conversion_pct,
    abandoned_transactions / views * 100 AS answers_pct,
    CASE WHEN paid_leads = 0 THEN 0 ELSE money_received::DOUBLE / paid_leads END AS average_payment
FROM ({campaign_totals_sql(f"({DAY_LINKS})")})
WHERE campaign_id IS NOT NULL
"""

DASHBOARD_REPORT = f"SELECT * EXCLUDE (report_day) FROM ({DAY_REPORT})"

COLLATED_LINK_METRICS = f"""
WITH respelled AS (
    SELECT * REPLACE (min(view_r) OVER same AS view_r), count(DISTINCT view_r) OVER same AS spellings
    FROM ({DAY_VIEWS})
    WINDOW same AS (PARTITION BY tenant, campaign_id, lower(strip_accents(view_r)))
)
SELECT m.tenant, m.campaign_id, link, spellings, {METRICS}, first_seen
FROM ({link_metrics_sql("SELECT * FROM respelled")}) m
JOIN (SELECT DISTINCT tenant, campaign_id, view_r, spellings FROM respelled) s
    ON (m.tenant, m.campaign_id, m.link) IS NOT DISTINCT FROM (s.tenant, s.campaign_id, s.view_r)
"""

BLANK_LINK_BUCKET = f"""
SELECT tenant, campaign_id, count(*) AS folded_links,
    sum(views)::BIGINT AS views, sum(leads)::BIGINT AS leads, sum(paid_leads)::BIGINT AS paid_leads,
    sum(unique_leads)::BIGINT AS unique_leads, sum(recuring_leads)::BIGINT AS recuring_leads,
    sum(sms_parts) AS sms_parts, sum(giftcards_sent)::BIGINT AS giftcards_sent,
    sum(money_received) AS money_received,
    last(engagement_seconds ORDER BY link NULLS FIRST) FILTER (engagement_seconds IS NOT NULL) AS engagement_seconds,
    sum(abandoned_transactions)::BIGINT AS abandoned_transactions, sum(games_finished)::BIGINT AS games_finished,
    first(first_seen ORDER BY link NULLS FIRST) AS first_seen
FROM ({DAY_LINKS})
WHERE coalesce(link, '') IN ('', 'TOTAL')
GROUP BY tenant, campaign_id
"""

# Maps each metric to its (aggregate expression, filter condition), in merge order.
_SEPARATE_AGGREGATES = {
    "views": ("count(*)", "true"),
    "leads": ("count(DISTINCT id)", "is_lead"),
    "paid_leads": ("count(DISTINCT id)", "is_paid"),
    "unique_leads": ("count(DISTINCT telephone)", "is_paid AND telephone IS NOT NULL"),
    "recuring_leads": ("count(DISTINCT telephone)", "is_recurring"),
    "sms_parts": ("sum(total_parts)", "has_sms"),
    "giftcards_sent": ("count(*)", "has_coupon"),
    "money_received": ("sum(amount)", "is_paid AND amount IS NOT NULL"),
    "engagement_seconds": (
        "round(sum(time_spent) * 100000 // count(*) * 0.00001, 4)",
        "time_spent IS NOT NULL",
    ),
    "games_finished": ("count(*)", "is_finished"),
    "abandoned_transactions": ("count(*)", "is_abandoned"),
}

SEPARATE_RESULTS = f"WITH day AS MATERIALIZED ({DAY_JOINED})" + "UNION ALL".join(
    f"""
    SELECT tenant, '{metric}' AS metric, {merge_order} AS place, campaign_id, link, ({agg_expr})::VARCHAR AS value,
        min({"coalesce(signed_up, created)" if metric == "views" else "signed_up"}) AS created_date
    FROM day WHERE {condition} GROUP BY tenant, campaign_id, link
    """
    for merge_order, (metric, (agg_expr, condition)) in enumerate(
        _SEPARATE_AGGREGATES.items()
    )
)

METRIC_RESULTS = f"""
SELECT tenant, metric, campaign_id, link, value::DOUBLE AS value, created_date,
    row_number() OVER (PARTITION BY tenant, metric ORDER BY campaign_id NULLS FIRST, link NULLS FIRST) AS position
FROM ({SEPARATE_RESULTS})
"""

MERGED_WITHOUT_VIEWS = f"""
SELECT tenant, campaign_id, link, 0::BIGINT AS views,
    coalesce(found['leads'], '0')::BIGINT AS leads,
    coalesce(found['paid_leads'], '0')::BIGINT AS paid_leads,
    coalesce(found['unique_leads'], '0')::BIGINT AS unique_leads,
    coalesce(found['recuring_leads'], '0')::BIGINT AS recuring_leads,
    coalesce(found['sms_parts'], '0')::DOUBLE AS sms_parts,
    coalesce(found['giftcards_sent'], '0')::BIGINT AS giftcards_sent,
    coalesce(found['money_received'], '0')::DECIMAL(38, 2) AS money_received,
    found['engagement_seconds']::DECIMAL(14, 4) AS engagement_seconds,
    coalesce(found['abandoned_transactions'], '0')::BIGINT AS abandoned_transactions,
    coalesce(found['games_finished'], '0')::BIGINT AS games_finished,
    '0%' AS conversion_rate, '0.00%' AS answers_percentage, date, date_from
FROM (
    SELECT tenant, campaign_id, link, map_from_entries(list((metric, value))) AS found,
        first(created_date ORDER BY place) AS date, first(metric ORDER BY place) AS date_from
    FROM ({SEPARATE_RESULTS}) WHERE metric <> 'views' GROUP BY tenant, campaign_id, link
)
"""

READABLE_TENANTS = """
SELECT tenant FROM tenant_columns
WHERE (table_name = 'view' AND column_name IN ('campaign_id', 'view_r', 'participant_id', 'created'))
    OR (table_name = 'participant' AND column_name IN ('id', 'created'))
GROUP BY tenant HAVING count(*) = 6
"""

MISSING_COLUMNS = f"""
SELECT tenant, metric, column_name
FROM (
    SELECT tenant, metric, unnest(needs) AS column_name
    FROM ({READABLE_TENANTS}), (VALUES
        ('leads', ['telephone', 'name', 'email']), ('paid_leads', ['status']),
        ('unique_leads', ['status', 'telephone']), ('recuring_leads', ['custom_text4', 'telephone']),
        ('sms_parts', ['sms_parts', 'report_download_email']), ('giftcards_sent', ['coupon_send']),
        ('money_received', ['status', 'amount']), ('engagement_seconds', ['time_spent']),
        ('games_finished', ['points_scored']), ('abandoned_transactions', ['status'])) metrics(metric, needs)
)
ANTI JOIN (SELECT * FROM tenant_columns WHERE table_name = 'participant') USING (tenant, column_name)
"""

_ZERO_IF_SKIPPED = ", ".join(
    f"CASE WHEN '{metric}' IN names THEN 0 ELSE {metric} END AS {metric}"
    for metric in _SEPARATE_AGGREGATES
    if metric != "engagement_seconds"
)


def metric_fallback_sql(links: str) -> str:
    """Return SQL for readable tenants' link metrics, using defaults where a required column is missing."""
    return f"""
    SELECT * EXCLUDE (names) REPLACE ({_ZERO_IF_SKIPPED},
            CASE WHEN 'engagement_seconds' IN names THEN NULL ELSE engagement_seconds END AS engagement_seconds),
        coalesce(array_to_string(names, ','), '') AS skipped
    FROM ({links})
    SEMI JOIN ({READABLE_TENANTS}) USING (tenant)
    LEFT JOIN (SELECT tenant, list_sort(list(DISTINCT metric)) AS names FROM ({MISSING_COLUMNS}) GROUP BY tenant)
        USING (tenant)
    """


FALLBACK_LINKS = metric_fallback_sql(DAY_LINKS)

LINK_METRICS_WITH_FALLBACK = f"SELECT * EXCLUDE (report_day) FROM ({FALLBACK_LINKS})"

TENANT_SELECTION = f"""
WITH parsed AS (
    SELECT list_name, names, CASE
        WHEN json_type(names) IS DISTINCT FROM 'ARRAY' THEN 'invalid'
        WHEN json_array_length(names) = 0 THEN 'pattern'
        WHEN list_distinct(json_type(names, '$[*]')) = ['VARCHAR'] THEN 'list'
        ELSE 'invalid' END AS chosen_by
    FROM (SELECT list_name, {strict_json_sql("body")} AS names FROM tenant_lists)
), chosen AS (
    SELECT list_name, unnest(names ->> '$[*]') AS tenant, chosen_by FROM parsed WHERE chosen_by = 'list'
    UNION SELECT list_name, tenant, chosen_by FROM parsed, tenants
        WHERE chosen_by = 'pattern' AND tenant LIKE 'db_practice_%'
    UNION SELECT list_name, NULL, chosen_by FROM parsed WHERE chosen_by = 'invalid'
)
SELECT *, EXISTS (FROM tenants t WHERE t.tenant = c.tenant) AS known,
    (SELECT count(*) FROM page_views v WHERE v.tenant = c.tenant) AS view_rows
FROM chosen c
"""

ENRICHED_VIEWS = f"""
SELECT tenant, campaign_id, link, participant_id, created,
    CASE WHEN created::TIME < TIME '23:59:59' THEN created::DATE END AS report_day,
    id IS NOT NULL AS matched, is_lead IS TRUE AS is_lead, is_paid IS TRUE AS is_paid,
    is_recurring IS TRUE AS is_recurring, has_sms IS TRUE AS has_sms, has_coupon IS TRUE AS has_coupon,
    is_abandoned IS TRUE AS is_abandoned, is_finished IS TRUE AS is_finished, paid_amount, time_spent
FROM ({ALL_JOINED})
"""

PARTICIPANT_SMS_PARTS = f"SELECT tenant, id, is_json, json_parts, total_parts FROM ({PARTICIPANT_FACTS}) WHERE has_sms"
