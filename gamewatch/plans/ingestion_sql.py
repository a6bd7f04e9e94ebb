"""Reference SQL for the ingestion jobs."""

from gamewatch.plans.shared_sql import EVENTS_WITH_LATE_ARRIVALS

PARSED_MESSAGES = r"""(
    WITH messages AS (
        SELECT message_id, publish_time, payload, count(*) AS deliveries
        FROM event_messages GROUP BY ALL),
    documents AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM messages),
    times AS (
        SELECT *, regexp_extract(doc ->> 'event_timestamp',
            '^(\d{4}(?:-\d\d-\d\d|\d{4}|-?\d{3}|-W\d\d-\d|W\d{3}))'
                || 'T([01]\d|2[0-3])(?::?(\d\d)(?::?([0-5]\d)(?:[.,](\d+))?)?)?'
                || '(Z|[+-]\d\d(?::?\d\d)?)$',
            ['date', 'h', 'm', 's', 'fraction', 'zone']) AS t
        FROM documents),
    days AS (
        SELECT *, replace(t.date, '-', '') AS basic,
            try_strptime(basic, '%Y%j') AS by_ordinal, try_strptime(basic, '%GW%V%u') AS by_week,
            CASE WHEN strftime(by_ordinal, '%Y%j') = basic THEN strftime(by_ordinal, '%Y%m%d')
                 WHEN strftime(by_week, '%GW%V%u') = basic THEN strftime(by_week, '%Y%m%d')
                 WHEN regexp_full_match(basic, '\d{8}') THEN basic
            END AS ymd
        FROM times),
    typed AS (
        SELECT *,
            try_cast(format('{}T{}:{:0>2}:{:0>2}.{}0{}',
                regexp_replace(ymd, '(\d{4})(\d\d)', '\1-\2-'), t.h, t.m, t.s, t.fraction, t.zone
            ) AS TIMESTAMPTZ) AS event_timestamp,
            CASE WHEN json_type(doc, 'player_id') = 'VARCHAR'
                 THEN doc ->> 'player_id' END AS player_id,
            CASE WHEN json_type(doc, 'item_id') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> 'item_id' AS BIGINT) END AS item_id,
            CASE WHEN json_type(doc, 'location_id') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> 'location_id' AS BIGINT) END AS location_id,
            CASE WHEN json_type(doc, 'event_type') = 'VARCHAR'
                 THEN doc ->> 'event_type' END AS event_type,
            CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(doc ->> 'quantity' AS BIGINT) END AS quantity,
            CASE WHEN json_type(doc, 'price_per_item') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      AND isfinite(try_cast(doc ->> 'price_per_item' AS DOUBLE))
                 THEN try_cast(doc ->> 'price_per_item' AS DOUBLE) END AS price_per_item
        FROM days)
    SELECT *,
        CASE WHEN event_timestamp IS NULL AND json_type(doc, 'event_timestamp') <> 'NULL'
                  THEN 'event_timestamp'
             WHEN player_id IS NULL AND json_type(doc, 'player_id') <> 'NULL' THEN 'player_id'
             WHEN item_id IS NULL AND json_type(doc, 'item_id') <> 'NULL' THEN 'item_id'
             WHEN location_id IS NULL AND json_type(doc, 'location_id') <> 'NULL' THEN 'location_id'
             WHEN event_type IS NULL AND json_type(doc, 'event_type') <> 'NULL' THEN 'event_type'
             WHEN quantity IS NULL AND json_type(doc, 'quantity') <> 'NULL' THEN 'quantity'
             WHEN price_per_item IS NULL AND json_type(doc, 'price_per_item') <> 'NULL'
                  THEN 'price_per_item'
        END AS field_name,
        CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
             WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN field_name IS NOT NULL THEN 'bad_field'
        END AS reason
    FROM typed)"""

INGEST_EVENT_MESSAGES_SQL = f"""
    SELECT message_id, event_timestamp, player_id, item_id, location_id, event_type, quantity,
           price_per_item
    FROM {PARSED_MESSAGES} WHERE reason IS NULL"""

MESSAGE_QUARANTINE_SQL = f"""
    SELECT message_id, publish_time, reason, field_name, payload, deliveries
    FROM {PARSED_MESSAGES} WHERE reason IS NOT NULL"""

INGEST_DELAY_REPORT_SQL = f"""
    SELECT publish_time::DATE AS publish_day, sum(deliveries)::BIGINT AS deliveries,
           count(*) AS messages, count(delay) AS timed_messages,
           count(*) FILTER (delay > 120) AS late_messages,
           quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay,
           max(delay) AS max_delay
    FROM (
        SELECT *, CASE WHEN reason IS NULL
                       THEN (epoch_us(publish_time) - epoch_us(event_timestamp)) / 1e6 END AS delay
        FROM {PARSED_MESSAGES})
    GROUP BY ALL"""

EVENT_LOG_LOAD_SQL = f"""
    SELECT event_timestamp::DATE AS event_day, count(*) AS event_count,
           count(DISTINCT player_id) AS unique_players, sum(quantity)::BIGINT AS total_quantity,
           min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
    FROM {EVENTS_WITH_LATE_ARRIVALS} GROUP BY ALL"""

EVENT_SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count
    FROM game_events"""
    for ordinal, name, data_type in [
        (1, "event_timestamp", "timestamp"),
        (2, "player_id", "string"),
        (3, "item_id", "bigint"),
        (4, "location_id", "bigint"),
        (5, "event_type", "string"),
        (6, "quantity", "bigint"),
        (7, "price_per_item", "double"),
    ]
)

EVENT_WINDOW_EXTRACT_SQL = """
    SELECT * FROM game_events
    WHERE event_timestamp >= TIMESTAMPTZ '2025-03-16 07:20:00+00'
      AND event_timestamp < TIMESTAMPTZ '2025-03-17 00:00:00+00'"""
