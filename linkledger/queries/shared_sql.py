"""DuckDB SQL fragments shared by the reference queries.

The SQL defines each query's expected result, favouring clarity over scalability. It reads views named after
the dataset's tables, uses the dates in ``defaults``, and shares no code with the Spark operators.
"""

RUN_TIME = "TIMESTAMP '2025-02-09 23:00:00'"
REPORT_DAY = "DATE '2025-02-01'"

DAILY_VIEWS = "SELECT *, created::DATE AS report_day FROM {views} WHERE created::TIME < TIME '23:59:59'"
ALL_DAYS_VIEWS = DAILY_VIEWS.format(views="page_views")
DAY_VIEWS = f"SELECT * FROM ({ALL_DAYS_VIEWS}) WHERE report_day = {REPORT_DAY}"

METRICS = """views, leads, paid_leads, unique_leads, recuring_leads, sms_parts, giftcards_sent, money_received,
    engagement_seconds, abandoned_transactions, games_finished"""


def strict_json_sql(text: str) -> str:
    """Return SQL that parses ``text`` as strict JSON, yielding null if it is invalid.

    DuckDB's own parser also accepts trailing commas, NaN and Infinity.
    """
    masked_text = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({masked_text}, ',\s*[\]}}]|nan|inf', 'i')"
    )
    return f"(CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END)::JSON"


def json_member_sql(json_expr: str, key: str) -> str:
    """Return SQL that extracts the top-level member ``key``, taking the last one if the key is duplicated."""
    return f"json_extract({json_expr}, '$.*')[-list_position(list_reverse(json_keys({json_expr})), '{key}')]"


def participant_facts_sql(participants: str) -> str:
    """Return SQL that adds derived flags and values to participant rows or change records."""
    return f"""
    SELECT *,
        coalesce(telephone, name, email) IS NOT NULL AS is_lead,
        coalesce(upper(strip_accents(status)), '') AS status_word,
        status_word = 'PAID' AS is_paid,
        status_word IN ('ERROR', 'DECLINED') AS is_abandoned,
        coalesce(upper(strip_accents(custom_text4)) = 'ACTIVE', false) AS is_subscribed,
        is_subscribed AND telephone IS NOT NULL AS is_recurring,
        report_download_email IS NOT NULL OR sms_parts IS NOT NULL AS has_sms,
        coalesce(coupon_send = 1, false) AS has_coupon,
        coalesce(points_scored <> '', false) AS is_finished,
        CASE WHEN is_paid THEN amount END AS paid_amount,
        CASE WHEN regexp_matches(telephone, '[1-9]') THEN regexp_replace(telephone, '[^0-9]', '', 'g') END AS phone,
        receipt IS NOT NULL AS is_json,
        coalesce(try_cast(regexp_extract({json_member_sql("receipt", "parts")} ->> '$',
            '^ *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0) AS json_parts,
        json_parts + coalesce(sms_parts, 0) AS total_parts
    FROM (SELECT *, {strict_json_sql("report_download_email")} AS receipt FROM {participants})
    """


PARTICIPANT_FACTS = participant_facts_sql("participants")
CHANGES = participant_facts_sql("(SELECT DISTINCT * FROM participant_changes)")

VERSIONS = f"""
SELECT *, CASE WHEN op = 'delete' THEN 'deleted' WHEN is_paid THEN 'paid' WHEN is_abandoned THEN 'failed'
               ELSE 'other' END AS state,
    row_number() OVER (PARTITION BY tenant, id ORDER BY changed_at NULLS FIRST, change_id) AS place
FROM (({PARTICIPANT_FACTS}) UNION ALL BY NAME ({CHANGES}))
"""


def join_participants_sql(views: str, participants: str = "participants") -> str:
    """Return SQL that left-joins views to participants, including the derived participant columns."""
    return f"""
    SELECT v.*, v.view_r AS link, p.created AS signed_up, p.* EXCLUDE (tenant, created)
    FROM {views} v LEFT JOIN ({participant_facts_sql(participants)}) p ON p.tenant = v.tenant AND p.id = v.participant_id
    """


ALL_JOINED = join_participants_sql("page_views")
DAY_JOINED = join_participants_sql(f"({DAY_VIEWS})")


def apply_changes_sql(changes: str = "participant_changes") -> str:
    """Return SQL that applies each participant's latest record in ``changes`` as an upsert or delete."""
    return f"""
    SELECT * EXCLUDE (change_id, op, changed_at), change_id AS last_change_id
    FROM (SELECT * FROM participants UNION ALL BY NAME SELECT * FROM {changes})
    QUALIFY row_number() OVER (PARTITION BY tenant, id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
        AND op IS DISTINCT FROM 'delete'
    """


def link_metrics_sql(views: str, participants: str = "participants") -> str:
    """Return SQL that aggregates windowed ``views`` into metrics per report day and link."""
    return f"""
    SELECT tenant, report_day, campaign_id, link,
        count(*) AS views,
        count(DISTINCT id) FILTER (is_lead) AS leads,
        count(DISTINCT id) FILTER (is_paid) AS paid_leads,
        count(DISTINCT telephone) FILTER (is_paid) AS unique_leads,
        count(DISTINCT telephone) FILTER (is_subscribed) AS recuring_leads,
        coalesce(sum(total_parts), 0) AS sms_parts,
        count(*) FILTER (has_coupon) AS giftcards_sent,
        coalesce(sum(paid_amount), 0) AS money_received,
        (sign(sum(time_spent)) * ((abs(sum(time_spent)) * 20000 + count(time_spent)) // (2 * count(time_spent)))
            * 0.0001)::DECIMAL(14, 4) AS engagement_seconds,
        count(*) FILTER (is_abandoned) AS abandoned_transactions,
        count(*) FILTER (is_finished) AS games_finished,
        min(coalesce(signed_up, created)) AS first_seen
    FROM ({join_participants_sql(f"({views})", participants)})
    GROUP BY tenant, report_day, campaign_id, link
    """


def campaign_totals_sql(links: str) -> str:
    """Return SQL that sums ``links`` per report day and campaign, including null campaigns."""
    return f"""
    SELECT tenant, report_day, campaign_id,
        count(*) FILTER (link <> '') AS link_count,
        sum(views)::BIGINT AS views,
        sum(leads)::BIGINT AS leads,
        sum(paid_leads)::BIGINT AS paid_leads,
        sum(unique_leads)::BIGINT AS unique_leads,
        sum(recuring_leads)::BIGINT AS recuring_leads,
        sum(sms_parts) AS sms_parts,
        sum(giftcards_sent)::BIGINT AS giftcards_sent,
        coalesce(sum(money_received) FILTER (link <> '' AND link NOT LIKE '%TOTAL%'), 0) AS money_received,
        sum(engagement_seconds)::DECIMAL(24, 4) AS engagement_seconds,
        sum(abandoned_transactions)::BIGINT AS abandoned_transactions,
        sum(games_finished)::BIGINT AS games_finished,
        min(first_seen) AS first_seen
    FROM {links}
    GROUP BY tenant, report_day, campaign_id
    """


def _format_two_decimals_sql(value: str) -> str:
    """Return SQL that formats ``value`` to two decimal places, rounding ties away from zero.

    printf rounds the exact binary value half to even, so exact ties (odd multiples of 1/8) are offset first.
    """
    return f"printf('%.2f', {value} + CASE WHEN abs({value}) * 8 % 2 = 1 THEN sign({value}) * 0.004 ELSE 0 END)"


def _format_duration_sql(seconds: str) -> str:
    return f"printf('%02d:%02d:%02d', {seconds} // 3600, {seconds} // 60 % 60, {seconds} % 60)"


def report(links: str, run_time: str = RUN_TIME) -> str:
    """Return SQL that builds the formatted report from the link metrics query ``links``."""
    return f"""
    WITH links AS MATERIALIZED ({links}),
    shown AS (
        SELECT *, false AS is_total FROM links WHERE campaign_id <> 0 AND link NOT IN ('', 'TOTAL')
        UNION ALL BY NAME
        SELECT *, 'TOTAL (' || link_count || ' links)' AS link, true AS is_total
        FROM ({campaign_totals_sql("links")}) WHERE campaign_id IS NOT NULL
    )
    SELECT tenant, report_day, first_seen AS date, campaign_id, link,
        views, leads, paid_leads, unique_leads, recuring_leads, sms_parts,
        {_format_two_decimals_sql("(leads / views * 100)")} || '%' AS conversion_rate,
        giftcards_sent,
        money_received::VARCHAR AS money_received,
        CASE WHEN paid_leads = 0 THEN '0'
             ELSE {_format_two_decimals_sql("(money_received::VARCHAR::DOUBLE / paid_leads)")} END AS avarage_payment,
        CASE WHEN is_total THEN {_format_duration_sql("((coalesce(floor(engagement_seconds), 0)::BIGINT % 86400 + 86400) % 86400)")}
             WHEN engagement_seconds IS NULL THEN '0s'
             ELSE CASE WHEN engagement_seconds < 0 THEN '-' ELSE '' END
                  || {_format_duration_sql("floor(abs(engagement_seconds))::BIGINT")}
                  || rtrim(rtrim(right(engagement_seconds::VARCHAR, 5), '0'), '.') END AS engagement_time,
        {_format_two_decimals_sql("(abandoned_transactions / views * 100)")} || '%' AS answers_percentage,
        CASE WHEN is_total OR games_finished = 0 THEN '' ELSE '0' END || games_finished AS games_finished,
        {run_time} AS created,
        is_total
    FROM shown
    """


DAY_LINKS = link_metrics_sql(DAY_VIEWS)
DAY_REPORT = report(DAY_LINKS)

DECODED_MESSAGES = rf"""
WITH parsed AS (
    SELECT *, {strict_json_sql("payload")} AS body FROM (SELECT DISTINCT * FROM view_messages)
), members AS (
    SELECT *, {json_member_sql("body", "campaign_id")} AS campaign, {json_member_sql("body", "view_r")} AS link,
        {json_member_sql("body", "participant_id")} AS participant, {json_member_sql("body", "created")} ->> '$' AS moment
    FROM parsed
), checked AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(link) NOT IN ('VARCHAR', 'NULL') OR list_bool_or([
            json_type(id) <> 'NULL' AND (json_type(id) NOT LIKE '%BIGINT' OR try_cast(id AS BIGINT) IS NULL)
            FOR id IN [campaign, participant]]) THEN 'bad_type'
        WHEN regexp_full_match(moment, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
            AND year(try_cast(moment AS TIMESTAMP)) > 0 THEN 'ok'
        ELSE 'bad_time' END AS verdict
    FROM members
)
SELECT message_id, tenant, received_at, verdict,
    CASE WHEN verdict = 'ok' THEN try_cast(campaign AS BIGINT) END AS campaign_id,
    CASE WHEN verdict = 'ok' THEN link ->> '$' END AS view_r,
    CASE WHEN verdict = 'ok' THEN try_cast(participant AS BIGINT) END AS participant_id,
    CASE WHEN verdict = 'ok' THEN try_cast(moment AS TIMESTAMP) END AS created,
    received_at > created + INTERVAL 1 HOUR AS late
FROM checked
"""

NEW_VIEWS = f"""
SELECT tenant, campaign_id, view_r, participant_id, created FROM ({DECODED_MESSAGES}) WHERE verdict = 'ok'
"""
ALL_DAYS_WITH_NEW_VIEWS = DAILY_VIEWS.format(
    views=f"(SELECT * FROM page_views UNION ALL {NEW_VIEWS})"
)
