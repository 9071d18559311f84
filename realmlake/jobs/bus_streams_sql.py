"""DuckDB SQL equivalents of the ``bus_streams`` job results after all messages have been processed."""


def _select_topic_messages(topic: str) -> str:
    return f"""(
        SELECT DISTINCT message_id, received_at,
            CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
        FROM bus_messages WHERE topic = '{topic}')"""


def _extract_json_field(name: str, *json_types: str) -> str:
    return f"if(json_type(body, '/{name}') IN {list(json_types)}, json_extract_string(body, '/{name}'), NULL)"


def _text(name: str) -> str:
    return _extract_json_field(name, "VARCHAR")


def _extract_json_integer(name: str, sql_type: str = "INT") -> str:
    return f"try_cast({_extract_json_field(name, 'BIGINT', 'UBIGINT')} AS {sql_type})"


_SERVER_AND_TIME_COLUMNS = f"""{_extract_json_integer('ServerId', 'BIGINT')} AS server_id,
    try_cast({_text('TimestampUtc')} AS TIMESTAMPTZ) AS ts"""

GAME_EVENT_INGEST = f"""
WITH parsed AS (
    SELECT message_id, body, {_text('$type')} AS event_type, {_SERVER_AND_TIME_COLUMNS},
        CASE WHEN event_type LIKE 'MiniGame%' THEN {_text('MiniGameName')}
            WHEN event_type LIKE 'Invasion%' THEN {_text('InvasionName')}
            WHEN event_type LIKE 'Castle%' THEN {_text('State')}
            WHEN event_type LIKE 'Monster%' THEN {_text('ItemName')} ELSE {_text('Message')} END AS subject,
        CASE WHEN event_type = 'MiniGameStartedEvent' THEN {_extract_json_integer('PlayerCount')}
            WHEN event_type = 'MiniGameEndedEvent' THEN json_array_length({_extract_json_field('FinisherNames', 'ARRAY')})::INT
            WHEN event_type LIKE 'Invasion%' THEN json_array_length({_extract_json_field('MapNames', 'ARRAY')})::INT
            WHEN event_type LIKE 'Monster%' THEN {_extract_json_integer('ItemLevel')} END AS quantity,
        CASE WHEN body IS NULL THEN 'malformed'
            WHEN coalesce(event_type, '') NOT IN (
                'MiniGameEntranceOpenedEvent', 'MiniGameStartedEvent', 'MiniGameEndedEvent', 'InvasionStartedEvent',
                'InvasionEndedEvent', 'CastleSiegeStateChangedEvent', 'MonsterItemDroppedEvent', 'GlobalNoticeEvent'
            ) THEN 'unknown_type'
            WHEN server_id IS NULL OR ts IS NULL THEN 'incomplete' ELSE 'ok' END AS status
    FROM {_select_topic_messages('game_event')}
)
SELECT message_id, status, event_type, server_id, ts, subject, quantity FROM parsed WHERE status = 'ok'
UNION ALL BY NAME SELECT message_id, status FROM parsed WHERE status != 'ok'
"""

INVASION_DURATIONS = f"""
SELECT message_id, server_id, invasion_key, ts AS started_at,
    if(lead(event_type) OVER turn = 'InvasionEndedEvent' AND lead(ts) OVER turn <= ts + INTERVAL 1 HOUR,
        lead(ts) OVER turn, NULL) AS ended_at,
    (epoch_us(ended_at) - epoch_us(ts)) / 1e6 AS duration_s
FROM ({GAME_EVENT_INGEST})
JOIN (SELECT message_id, {_text('InvasionId')} AS invasion_key FROM {_select_topic_messages('game_event')}) USING (message_id)
WHERE event_type LIKE 'Invasion%' AND invasion_key IS NOT NULL
WINDOW turn AS (PARTITION BY server_id, invasion_key ORDER BY ts, message_id)
QUALIFY event_type = 'InvasionStartedEvent'
"""

_MEASUREMENTS = f"""(
    SELECT {_text('Name')} AS metric, {_SERVER_AND_TIME_COLUMNS},
        {_extract_json_field('Value', 'BIGINT', 'UBIGINT', 'DOUBLE')}::DOUBLE AS amount
    FROM {_select_topic_messages('metric')}
    WHERE metric IS NOT NULL AND server_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL)"""

METRIC_WINDOWS = f"""
SELECT date_trunc('minute', ts) - to_minutes(age) AS window_start, server_id, metric,
    count(*) AS samples, sum(amount) AS total, max(amount) AS peak
FROM (SELECT *, unnest(range(5)) AS age FROM {_MEASUREMENTS}) GROUP BY ALL
"""

DURATION_HISTOGRAM = f"""
SELECT *, sum(samples) OVER (PARTITION BY hour_start, server_id ORDER BY bucket_no)::BIGINT AS cumulative FROM (
    SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, server_id,
        len([b FOR b IN [0, 5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000] IF b < amount])::INT
            AS bucket_no,
        count(*) AS samples, sum(amount) AS total_ms
    FROM {_MEASUREMENTS} WHERE metric = 'PathMs' GROUP BY 1, 2, 3
)
"""

CONFIG_CHANGE_MERGE = f"""
WITH changes AS (
    SELECT {_text('Type')} AS kind, {_text('Id')} AS config_key, {_extract_json_integer('Number')} AS config_no,
        {_text('Name')} AS caption, message_id AS last_message_id, {_text('Action')} AS verb
    FROM {_select_topic_messages('config_change')}
    WHERE kind IS NOT NULL AND config_key IS NOT NULL AND verb IN ('Added', 'Changed', 'Removed')
    QUALIFY row_number() OVER (PARTITION BY kind, config_key ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT * EXCLUDE (verb) FROM changes WHERE verb != 'Removed'
UNION ALL SELECT kind, config_key, config_no, caption, NULL FROM game_config ANTI JOIN changes USING (kind, config_key)
"""
