"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``queries.analytics``."""

from linkledger.queries.report_sql import CAMPAIGN_TOTALS
from linkledger.queries.shared_sql import (
    ALL_JOINED,
    DAY_JOINED,
    DAY_VIEWS,
    PARTICIPANT_FACTS,
    VERSIONS,
    apply_changes_sql,
    link_metrics_sql,
)

_CAMPAIGN_VIEWS = f"SELECT * FROM ({ALL_JOINED}) WHERE campaign_id IS NOT NULL"
_DATED_CAMPAIGN_VIEWS = (
    f"SELECT *, created::DATE AS day FROM ({_CAMPAIGN_VIEWS}) WHERE created IS NOT NULL"
)

# Sum the paid amounts across a group's views, deduplicated by participant.
_DEDUPLICATED_MONEY_SUM = "coalesce(list_sum([p[3] FOR p IN list(DISTINCT (tenant, id, paid_amount))]), 0)::DECIMAL(38, 2)"

SOURCE_QUALITY = f"""
WITH of_views AS (
    SELECT tenant, count(*) AS view_rows,
        count(*) - count(DISTINCT (campaign_id, view_r, participant_id, created)) AS repeated_views,
        count(*) FILTER (created IS NULL) AS undated_views,
        count(*) FILTER (created::TIME >= TIME '23:59:59') AS last_second_views,
        count(*) FILTER (campaign_id IS NULL OR campaign_id = 0) AS no_campaign_views,
        count(*) FILTER (link IS NULL OR link = '') AS blank_link_views,
        count(*) FILTER (link LIKE '%TOTAL%') AS total_link_views,
        count(*) FILTER (participant_id IS NULL) AS anonymous_views,
        count(participant_id) FILTER (id IS NULL) AS dangling_views
    FROM ({ALL_JOINED}) GROUP BY tenant
), of_people AS (
    SELECT tenant, count(*) AS participant_rows,
        count(*) FILTER (NOT EXISTS (FROM page_views v WHERE v.tenant = p.tenant AND v.participant_id = p.id))
            AS unseen_participants,
        count(*) FILTER (is_paid AND amount IS NULL) AS paid_without_amount,
        count(*) FILTER (status LIKE ' %' OR status LIKE '% ') AS padded_statuses
    FROM ({PARTICIPANT_FACTS}) p GROUP BY tenant
)
SELECT tenant, coalesce(COLUMNS(* EXCLUDE (tenant)), 0) FROM (FROM of_views FULL JOIN of_people USING (tenant))
"""

OVERCOUNT = f"""
SELECT tenant, campaign_id, leads AS reported_leads, true_leads, paid_leads AS reported_paid_leads, true_paid_leads,
    money_received AS reported_money, true_money, money_received - true_money AS money_gap, true_engagement_seconds
FROM ({CAMPAIGN_TOTALS}) JOIN (
    SELECT tenant, campaign_id, count(*) FILTER (is_lead) AS true_leads, count(*) FILTER (is_paid) AS true_paid_leads,
        coalesce(sum(paid_amount), 0) AS true_money, avg(time_spent) AS true_engagement_seconds
    FROM (SELECT DISTINCT ON (tenant, campaign_id, id) * FROM ({DAY_JOINED})) GROUP BY ALL
) USING (tenant, campaign_id)
"""

GIFTCARD_ABUSE = f"""
SELECT tenant, campaign_id, phone, count(*) AS cards, count(*) FILTER (NOT is_paid) AS unpaid_cards,
    coalesce(sum(paid_amount), 0) AS money
FROM (
    SELECT * FROM ({_CAMPAIGN_VIEWS}) WHERE has_coupon AND phone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY created NULLS LAST, campaign_id) = 1
)
GROUP BY ALL HAVING cards >= 2 OR unpaid_cards >= 1
"""

METRICS_ROLLUP = f"""
SELECT CASE grouping(owner, campaign_id, link) WHEN 0 THEN 'link' WHEN 1 THEN 'campaign' WHEN 3 THEN 'tenant'
            ELSE 'all' END AS level,
    owner AS tenant, campaign_id, link, count(*) AS views,
    count(DISTINCT (tenant, id)) FILTER (id IS NOT NULL) AS visitors,
    count(DISTINCT (tenant, id)) FILTER (is_lead) AS leads,
    count(DISTINCT (tenant, id)) FILTER (is_paid) AS paid_leads,
    {_DEDUPLICATED_MONEY_SUM} AS money
FROM (SELECT *, tenant AS owner FROM ({ALL_JOINED}))
GROUP BY ROLLUP (owner, campaign_id, link) HAVING count(*) > 0
"""

TOP_LINKS = f"""
WITH links AS (
    SELECT tenant, campaign_id, link, count(*) AS views, count(DISTINCT id) FILTER (is_paid) AS paid_leads,
        {_DEDUPLICATED_MONEY_SUM} AS money, count(*) / sum(count(*)) OVER (PARTITION BY tenant, campaign_id) AS view_share
    FROM ({_CAMPAIGN_VIEWS}) GROUP BY tenant, campaign_id, link
)
SELECT tenant, campaign_id,
    (row_number() OVER (PARTITION BY tenant, campaign_id ORDER BY money DESC, views DESC, link))::INTEGER AS place,
    link, views, paid_leads, money, view_share
FROM links WHERE link <> '' QUALIFY place <= 3
"""

FUNNEL = f"""
SELECT *, paid / nullif(attempted, 0) AS completion_rate
FROM (
    SELECT tenant, campaign_id, count(*) AS views, count(*) FILTER (id IS NULL) AS unknown_views,
        count(DISTINCT id) AS visitors, count(DISTINCT id) FILTER (is_lead) AS leads,
        count(DISTINCT id) FILTER (is_lead AND (is_paid OR is_abandoned)) AS attempted,
        count(DISTINCT id) FILTER (is_lead AND is_paid) AS paid,
        count(DISTINCT id) FILTER (is_lead AND is_paid AND is_recurring) AS recurring
    FROM ({_CAMPAIGN_VIEWS}) GROUP BY ALL
)
"""

CONVERSION_LIFT = f"""
WITH members AS (
    SELECT * FROM ({_DATED_CAMPAIGN_VIEWS}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant, campaign_id, id ORDER BY created, link NULLS FIRST) = 1
), links AS (
    SELECT tenant, campaign_id, link, count(*) AS visitors, count(*) FILTER (is_paid) AS payers
    FROM members GROUP BY ALL
), compared AS (
    SELECT *, (sum(visitors) OVER campaign - visitors)::BIGINT AS other_visitors,
        (sum(payers) OVER campaign - payers)::BIGINT AS other_payers,
        sum(payers) OVER campaign / sum(visitors) OVER campaign AS p
    FROM links WINDOW campaign AS (PARTITION BY tenant, campaign_id)
)
SELECT * EXCLUDE (p), payers / visitors - other_payers / nullif(other_visitors, 0) AS lift,
    CASE WHEN p > 0 AND p < 1 THEN lift / sqrt(p * (1 - p) * (1 / visitors + 1 / nullif(other_visitors, 0))) END
        AS z_score
FROM compared
"""

AUDIENCE_OVERLAP = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, campaign_id) AS size
    FROM (SELECT DISTINCT tenant, campaign_id, phone FROM ({_CAMPAIGN_VIEWS}) WHERE phone IS NOT NULL)
)
SELECT tenant, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, a.size AS audience_a, b.size AS audience_b,
    count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b USING (tenant, phone)
WHERE a.campaign_id < b.campaign_id
GROUP BY tenant, a.campaign_id, b.campaign_id, a.size, b.size
"""

GAME_LEADERBOARD = f"""
SELECT tenant, campaign_id, participant_id,
    rank() OVER (PARTITION BY tenant, campaign_id ORDER BY score DESC, time_spent NULLS LAST) AS place,
    score, time_spent, count(*) OVER (PARTITION BY tenant, campaign_id) AS players
FROM (
    SELECT DISTINCT tenant, campaign_id, participant_id, try_cast(points_scored AS BIGINT) AS score, time_spent
    FROM ({_CAMPAIGN_VIEWS}) WHERE regexp_full_match(points_scored, ' *-?[0-9]{{1,18}} *')
)
QUALIFY place <= 10
"""

WEEKLY_TREND = f"""
WITH weeks AS (
    SELECT tenant, campaign_id, date_trunc('week', day)::DATE AS week_start, count(*) AS views,
        count(DISTINCT id) FILTER (is_lead) AS leads, count(DISTINCT id) FILTER (is_paid) AS paid_leads,
        {_DEDUPLICATED_MONEY_SUM} AS money
    FROM ({_DATED_CAMPAIGN_VIEWS}) GROUP BY tenant, campaign_id, week_start
)
SELECT w.*, w.leads / w.views * 100 AS conversion_pct, coalesce(earlier.views, 0) AS previous_views,
    (w.views - earlier.views) / earlier.views * 100 AS views_change_pct
FROM weeks w LEFT JOIN weeks earlier
    ON earlier.tenant = w.tenant AND earlier.campaign_id = w.campaign_id AND earlier.week_start = w.week_start - 7
"""

RUNNING_TOTALS = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant, campaign_id, id ORDER BY created) = 1 AS is_first
    FROM ({_DATED_CAMPAIGN_VIEWS})
), days AS (
    SELECT tenant, campaign_id, day, count(*) AS views, count(*) FILTER (is_first AND is_lead) AS new_leads,
        coalesce(sum(paid_amount) FILTER (is_first), 0) AS new_money
    FROM marked GROUP BY ALL
)
SELECT *, (sum(views) OVER so_far)::BIGINT AS total_views, (sum(new_leads) OVER so_far)::BIGINT AS total_leads,
    sum(new_money) OVER so_far AS total_money
FROM days WINDOW so_far AS (PARTITION BY tenant, campaign_id ORDER BY day)
"""

ROLLING_REACH = f"""
WITH dated AS MATERIALIZED ({_DATED_CAMPAIGN_VIEWS})
SELECT tenant, campaign_id, d.day, count(*) AS views, count(DISTINCT id) AS visitors,
    count(DISTINCT id) FILTER (is_lead) AS leads, count(DISTINCT telephone) FILTER (is_paid) AS unique_leads
FROM (SELECT DISTINCT tenant, campaign_id, day FROM dated) d JOIN dated v USING (tenant, campaign_id)
WHERE v.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT tenant, id, date_trunc('week', created)::DATE AS week,
        date_trunc('week', min(created) OVER (PARTITION BY tenant, id))::DATE AS cohort_week
    FROM ({ALL_JOINED}) WHERE id IS NOT NULL AND created IS NOT NULL
)
SELECT tenant, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT id) AS active,
    cohort_size, count(DISTINCT id) / cohort_size AS retention
FROM weeks JOIN (SELECT tenant, cohort_week, count(DISTINCT id) AS cohort_size FROM weeks GROUP BY ALL)
    USING (tenant, cohort_week)
GROUP BY tenant, cohort_week, weeks_later, cohort_size
"""

HOURLY_PROFILE = f"""
WITH slots AS (
    SELECT tenant, isodow(created) AS weekday, hour(created) AS hour, count(*) AS n, count(*) FILTER (is_paid) AS paid
    FROM ({ALL_JOINED}) WHERE created IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT tenant FROM slots), range(1, 8) d(weekday), range(24) h(hour)
)
SELECT tenant, weekday::INTEGER AS weekday, hour::INTEGER AS hour, coalesce(n, 0) AS views,
    coalesce(paid, 0) AS paid_views, coalesce(n, 0) / sum(n) OVER (PARTITION BY tenant) AS view_share,
    coalesce(n, 0) = max(n) OVER (PARTITION BY tenant) AS is_peak
FROM grid LEFT JOIN slots USING (tenant, weekday, hour)
"""

TRAFFIC_ANOMALIES = """
WITH counts AS (
    SELECT tenant, campaign_id, created::DATE AS day, count(*) AS n
    FROM page_views WHERE campaign_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(first_day, DATE '2025-02-09', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT tenant, campaign_id, min(day) AS first_day FROM counts GROUP BY ALL)
), compared AS (
    SELECT tenant, campaign_id, day, first_day, coalesce(n, 0) AS views, median(coalesce(n, 0)) OVER (
        PARTITION BY tenant, campaign_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN counts USING (tenant, campaign_id, day)
)
SELECT * EXCLUDE (first_day), CASE WHEN views >= 10 AND views > 3 * baseline THEN 'spike'
                                   WHEN baseline >= 10 AND baseline > 3 * views THEN 'drop' END AS kind
FROM compared WHERE day >= first_day + 14 AND kind IS NOT NULL
"""

VISIT_SESSIONS = f"""
WITH ordered AS (
    SELECT *, row_number() OVER in_time AS place,
        coalesce(created > lag(created) OVER in_time + INTERVAL 30 MINUTE, true) AS begins
    FROM ({ALL_JOINED}) WHERE id IS NOT NULL AND created IS NOT NULL
    WINDOW in_time AS (PARTITION BY tenant, id ORDER BY created, link NULLS FIRST)
)
SELECT tenant, participant_id, visit, min(created) AS started, max(created) AS ended, count(*) AS views,
    count(DISTINCT campaign_id) AS campaigns,
    first(link ORDER BY place) AS entry_link, last(link ORDER BY place) AS exit_link
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY tenant, id ORDER BY place) AS visit FROM ordered)
GROUP BY ALL
"""

SUPPORTER_PROFILES = f"""
SELECT *, (1 + 5 * (rank() OVER (PARTITION BY tenant ORDER BY money) - 1) // count(*) OVER (PARTITION BY tenant))
    ::INTEGER AS value_band
FROM (
    SELECT tenant, phone,
        last(name ORDER BY created NULLS FIRST, id) FILTER (name <> '') AS name,
        last(email ORDER BY created NULLS FIRST, id) FILTER (email <> '') AS email,
        count(*) AS signups, count(*) FILTER (is_paid) AS payments, coalesce(sum(paid_amount), 0) AS money,
        min(created) AS first_signup, max(created) FILTER (is_paid) AS last_payment,
        bool_or(is_subscribed) AS recurring
    FROM ({PARTICIPANT_FACTS}) WHERE phone IS NOT NULL GROUP BY tenant, phone
)
"""

RECURRING_CHURN = f"""
WITH flagged AS (
    SELECT *, is_recurring AND state <> 'deleted' AS active,
        lag(is_recurring AND state <> 'deleted', 1, false) OVER (PARTITION BY tenant, id ORDER BY place) AS was_active
    FROM ({VERSIONS})
), weeks AS (
    SELECT tenant, date_trunc('week', changed_at)::DATE AS week_start,
        count(*) FILTER (active) AS started, count(*) FILTER (was_active) AS stopped
    FROM flagged WHERE change_id IS NOT NULL AND active <> was_active GROUP BY ALL
)
SELECT *, stopped / nullif(active_at_end - started + stopped, 0) AS churn_rate
FROM (
    SELECT *, ((SELECT count(*) FROM flagged f WHERE f.tenant = w.tenant AND change_id IS NULL AND active)
        + sum(started - stopped) OVER (PARTITION BY tenant ORDER BY week_start))::BIGINT AS active_at_end
    FROM weeks w
)
"""

MONTHLY_SMS_USAGE = f"""
SELECT tenant, date_trunc('month', created)::DATE AS month, count(*) AS recipients, sum(json_parts) AS json_parts,
    coalesce(sum(sms_parts), 0)::BIGINT AS column_parts, sum(total_parts) AS total_parts,
    count(report_download_email) FILTER (NOT is_json) AS unreadable_texts,
    sum(total_parts * (SELECT count(*) FROM page_views v WHERE v.tenant = p.tenant AND v.participant_id = p.id))
        AS per_view_parts
FROM ({PARTICIPANT_FACTS}) p WHERE has_sms GROUP BY tenant, month
"""

REVENUE_ATTRIBUTION = f"""
SELECT tenant, campaign_id, link, count(DISTINCT id) AS payers,
    coalesce(sum(amount) FILTER (place = 1), 0) AS first_touch_money,
    coalesce(sum(amount) FILTER (place = touches), 0) AS last_touch_money,
    sum(amount::DOUBLE / touches) AS linear_money
FROM (
    SELECT *, count(*) OVER (PARTITION BY tenant, id) AS touches, row_number() OVER (
        PARTITION BY tenant, id ORDER BY created, campaign_id NULLS FIRST, link NULLS FIRST) AS place
    FROM ({ALL_JOINED}) WHERE paid_amount IS NOT NULL AND created IS NOT NULL
)
GROUP BY ALL
"""

FAILED_PAYMENT_RECOVERY = f"""
WITH people AS MATERIALIZED ({PARTICIPANT_FACTS})
SELECT f.tenant, f.id, f.phone, f.created AS failed_at, f.amount, p.id AS recovered_id,
    p.amount AS recovered_amount, (epoch_us(p.created) - epoch_us(f.created)) / 1e6 AS seconds_to_recover
FROM people f LEFT JOIN people p ON p.is_paid AND p.tenant = f.tenant AND p.phone = f.phone
    AND p.created BETWEEN f.created AND f.created + INTERVAL 168 HOUR
WHERE f.is_abandoned
QUALIFY row_number() OVER (PARTITION BY f.tenant, f.id ORDER BY p.created, p.id) = 1
"""

STATUS_TRANSITIONS = f"""
WITH runs AS (
    SELECT *, epoch_us(coalesce(changed_at, created)) AS since FROM ({VERSIONS})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tenant, id ORDER BY place)
), moves AS (
    SELECT tenant, lag(state) OVER in_time AS from_state, state AS to_state,
        (since - lag(since) OVER in_time) / 1e6 AS wait
    FROM runs WINDOW in_time AS (PARTITION BY tenant, id ORDER BY place)
)
SELECT tenant, from_state, to_state, count(*) AS transitions, median(wait) AS median_seconds, max(wait) AS max_seconds
FROM moves WHERE from_state IS NOT NULL GROUP BY ALL
"""

VIEWS_BY_STATE_AT_THE_TIME = f"""
WITH seen AS (
    SELECT v.*, s.state
    FROM (SELECT *, row_number() OVER () AS n FROM page_views WHERE created IS NOT NULL) v
    LEFT JOIN ({VERSIONS}) s
        ON s.tenant = v.tenant AND s.id = v.participant_id AND coalesce(s.changed_at, '-infinity') <= v.created
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY s.place DESC) = 1
)
SELECT tenant, campaign_id, view_r AS link, count(*) AS views, count(*) FILTER (state = 'paid') AS paid_views,
    count(*) FILTER (state = 'failed') AS failed_views, count(*) FILTER (state = 'other') AS other_views,
    count(*) FILTER (state = 'deleted' OR state IS NULL) AS unknown_views
FROM seen GROUP BY ALL
"""

_PARTICIPANTS_AT_CLOSE = apply_changes_sql(
    "(FROM participant_changes WHERE changed_at < TIMESTAMP '2025-02-02 00:00:00')"
)

RESTATEMENT = f"""
SELECT b.tenant, b.campaign_id, b.link, b.leads AS leads_before, a.leads AS leads_after,
    b.paid_leads AS paid_leads_before, a.paid_leads AS paid_leads_after,
    b.abandoned_transactions AS abandoned_before, a.abandoned_transactions AS abandoned_after,
    b.money_received AS money_before, a.money_received AS money_after,
    a.money_received - b.money_received AS money_change
FROM ({link_metrics_sql(DAY_VIEWS, f"({_PARTICIPANTS_AT_CLOSE})")}) b
JOIN ({link_metrics_sql(DAY_VIEWS, f"({apply_changes_sql()})")}) a
    ON (a.tenant, a.campaign_id, a.link) IS NOT DISTINCT FROM (b.tenant, b.campaign_id, b.link)
WHERE leads_before <> leads_after OR paid_leads_before <> paid_leads_after OR abandoned_before <> abandoned_after
    OR money_change <> 0
"""
