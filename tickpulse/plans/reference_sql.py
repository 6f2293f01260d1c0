"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

The raw tables are views named ``trade_records``, ``post_records``,
``feed_messages``, ``watchlist`` and ``api_requests``.  Tests run each
statement and compare it with the Spark job of the same name.  Shared
steps are common table expressions built once below.
"""

from __future__ import annotations

from tickpulse.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from tickpulse.schemas import GRAINS

# White space trimmed around symbols: space, tab, LF, CR, FF, VT.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DECIMAL = "'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_INTEGER = "'[+-]?[0-9]+'"
_POST = "'(?s)^\"([^\"]*)\",\"(.*)\"$'"


def _valid_utf8_text(blob: str) -> str:
    """Bytes as text with each maximal invalid UTF-8 subpart as U+FFFD.

    Works on the hex form: bytes become ``<HH>`` tokens, well-formed
    sequences are joined into one token, truncated sequences and stray
    bytes are replaced, then the hex is decoded.
    """
    cont = "[89AB][0-9A-F]"
    joins = [
        (f"<(F0)><([9AB][0-9A-F])><({cont})><({cont})>", "<\\1\\2\\3\\4>"),
        (f"<(F[1-3])><({cont})><({cont})><({cont})>", "<\\1\\2\\3\\4>"),
        (f"<(F4)><(8[0-9A-F])><({cont})><({cont})>", "<\\1\\2\\3\\4>"),
        (f"<(E0)><([AB][0-9A-F])><({cont})>", "<\\1\\2\\3>"),
        (f"<(E[1-9A-CEF])><({cont})><({cont})>", "<\\1\\2\\3>"),
        (f"<(ED)><([89][0-9A-F])><({cont})>", "<\\1\\2\\3>"),
        (f"<(C[2-9A-F]|D[0-9A-F])><({cont})>", "<\\1\\2>"),
    ]
    truncated = [
        f"<F0><[9AB][0-9A-F]>(<{cont}>)?",
        f"<F[1-3]><{cont}>(<{cont}>)?",
        f"<F4><8[0-9A-F]>(<{cont}>)?",
        "<E0><[AB][0-9A-F]>",
        f"<E[1-9A-CEF]><{cont}>",
        "<ED><[89][0-9A-F]>",
        "<[89A-F][0-9A-F]>",
    ]
    expr = f"regexp_replace(hex({blob}), '(..)', '<\\1>', 'g')"
    for pattern, repl in joins:
        expr = f"regexp_replace({expr}, '{pattern}', '{repl}', 'g')"
    for pattern in truncated:
        expr = f"regexp_replace({expr}, '{pattern}', '<EFBFBD>', 'g')"
    expr = f"regexp_replace({expr}, '[<>]', '', 'g')"
    return f"coalesce(try(decode({blob})), decode(unhex({expr})))"


def _contains_any(col: str, words) -> str:
    return " OR ".join(f"contains({col}, '{w}')" for w in words)


SCORE = (f"CASE WHEN {_contains_any('content', POSITIVE_WORDS)} THEN 1 "
         f"WHEN {_contains_any('content', NEGATIVE_WORDS)} THEN -1 ELSE 0 END")

DECODED_TRADES_CTE = f"""
trade_text AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
           try(decode(value)) AS txt
    FROM trade_records WHERE value IS NOT NULL),
trade_fields AS (
    SELECT "partition", "offset", "timestamp", string_split(txt, ',') AS f
    FROM trade_text WHERE txt IS NOT NULL),
decoded AS (
    SELECT "partition", "offset", "timestamp",
           upper(trim(f[1], {_WS})) AS symbol,
           try_cast(f[2] AS DOUBLE) AS price, try_cast(f[3] AS DOUBLE) AS quantity,
           try_cast(f[4] AS BIGINT) AS trade_time_ms
    FROM trade_fields
    WHERE len(f) = 4 AND upper(trim(f[1], {_WS})) <> ''
      AND regexp_full_match(f[2], {_DECIMAL})
      AND regexp_full_match(f[3], {_DECIMAL})
      AND regexp_full_match(f[4], {_INTEGER})
      AND try_cast(f[4] AS BIGINT) IS NOT NULL),
timed AS (
    SELECT *, CASE WHEN trade_time_ms >= -62135596800000
                    AND trade_time_ms < 253402300800000
                   THEN epoch_ms(trade_time_ms) END AS trade_time
    FROM decoded)"""

PARSED_POSTS_CTE = f"""
post_text AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS recorded_time,
           {_valid_utf8_text('value')} AS value
    FROM post_records),
parsed AS (
    SELECT "partition", "offset",
           upper(trim(regexp_extract(value, {_POST}, 1), {_WS})) AS symbol,
           recorded_time, regexp_extract(value, {_POST}, 2) AS content
    FROM post_text
    WHERE value IS NOT NULL AND recorded_time IS NOT NULL
      AND regexp_matches(value, {_POST})),
scored AS (SELECT *, {SCORE} AS score FROM parsed)"""


def _candles_of(source: str, grains=GRAINS, order="trade_time_ms, price") -> str:
    parts = [f"""
    SELECT symbol, '{g}' AS frequency, date_trunc('{g}', trade_time) AS recorded_time,
           first(price ORDER BY {order}) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY {order}) AS close,
           sum(quantity) AS volume
    FROM {source} WHERE trade_time IS NOT NULL GROUP BY ALL""" for g in grains]
    return " UNION ALL ".join(parts)


def _trends_of(source: str, grains=GRAINS) -> str:
    parts = [f"""
    SELECT symbol, '{g}' AS frequency, date_trunc('{g}', recorded_time) AS recorded_time,
           count(*)::BIGINT AS count, sum(score)::BIGINT AS sentiment
    FROM {source} GROUP BY ALL""" for g in grains]
    return " UNION ALL ".join(parts)


CANDLES_CTE = f"candles AS ({_candles_of('timed')})"
TRENDS_CTE = f"trends AS ({_trends_of('scored')})"
RECENT_CTE = """recent AS (
    SELECT symbol, recorded_time, max(content) AS content FROM parsed GROUP BY ALL)"""
SYMBOLS_CTE = f"""symbols AS (
    SELECT row_number() OVER (ORDER BY line_no)::INTEGER AS position,
           upper(trim(line, {_WS})) AS symbol
    FROM watchlist WHERE trim(line, {_WS}) <> '')"""


def _color(total: str) -> str:
    return (f"CASE WHEN {total} > 0 THEN '#5CFF5C' WHEN {total} < 0 THEN '#FF5C5C' "
            f"ELSE '#5C5CFF' END")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_ISO = ("'^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
        "\\.([0-9]{1,6})(Z|[+-][0-9]{2}:?[0-9]{2})$'")


def _iso(col: str) -> str:
    head = f"regexp_extract({col}, {_ISO}, 1)"
    frac = f"regexp_extract({col}, {_ISO}, 2)"
    zone = f"regexp_extract({col}, {_ISO}, 3)"

    def part(start, length):
        return f"substring({head}, {start}, {length})::BIGINT"
    local = (f"try(make_timestamp({part(1, 4)}, {part(6, 2)}, {part(9, 2)}, "
             f"{part(12, 2)}, {part(15, 2)}, {part(18, 2)} "
             f"+ rpad({frac}, 6, '0')::BIGINT / 1000000.0))")
    offset = (f"CASE WHEN {zone} = 'Z' THEN 0 ELSE "
              f"(CASE WHEN substring({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
              f"(substring({zone}, 2, 2)::BIGINT * 60 + right({zone}, 2)::BIGINT) END")
    return (f"CASE WHEN regexp_matches({col}, {_ISO}) "
            f"THEN {local} - to_minutes(({offset})::BIGINT) END")


TRADE_WIRE_DECODE = _with(DECODED_TRADES_CTE) + """
SELECT "partition", "offset", symbol, price, quantity, trade_time_ms FROM decoded"""

TRADE_RECORD_QUARANTINE = _with(DECODED_TRADES_CTE) + """
SELECT r."partition", r."offset", r.value, timezone('UTC', r."timestamp") AS "timestamp"
FROM trade_records r ANTI JOIN decoded d USING ("partition", "offset")"""

TRADE_REPLAY_DEDUP = """
SELECT value, count(*)::BIGINT AS copies, timezone('UTC', min("timestamp")) AS first_seen
FROM trade_records WHERE value IS NOT NULL GROUP BY value"""

EPOCH_MS_TO_TIME = _with(DECODED_TRADES_CTE) + """
SELECT "partition", "offset", trade_time FROM timed"""

TIME_BUCKET = _with(DECODED_TRADES_CTE) + " UNION ALL ".join(f"""
SELECT "partition", "offset", '{g}' AS frequency, date_trunc('{g}', trade_time) AS recorded_time
FROM timed WHERE trade_time IS NOT NULL""" for g in GRAINS)

ARCHIVE_PATH_PARTS = _with(DECODED_TRADES_CTE) + """
SELECT "partition", "offset", year(trade_time)::INTEGER AS year,
       month(trade_time)::INTEGER AS month, day(trade_time)::INTEGER AS day,
       concat_ws('/', year(trade_time), month(trade_time), day(trade_time)) AS folder
FROM timed WHERE trade_time IS NOT NULL"""

STRAGGLER_DAYS = _with(DECODED_TRADES_CTE) + """
SELECT trade_time::DATE AS trade_date, count(*)::BIGINT AS trades,
       count(*) FILTER (WHERE "timestamp"::DATE > trade_time::DATE)::BIGINT AS late_trades,
       max("timestamp") FILTER (WHERE "timestamp"::DATE > trade_time::DATE) AS last_arrival
FROM timed WHERE trade_time IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE "timestamp"::DATE > trade_time::DATE) > 0"""

ARCHIVED_TRADES = _with(DECODED_TRADES_CTE) + """
SELECT symbol, price, quantity, trade_time_ms, year(trade_time)::INTEGER AS year,
       month(trade_time)::INTEGER AS month, day(trade_time)::INTEGER AS day
FROM timed WHERE trade_time IS NOT NULL"""

OHLCV_ALL_GRAINS = _with(DECODED_TRADES_CTE, CANDLES_CTE) + "SELECT * FROM candles"
OHLCV_CANDLES = _with(DECODED_TRADES_CTE, CANDLES_CTE) + \
    "SELECT * FROM candles WHERE frequency = 'day'"

PRICE_DOMAIN = _with(DECODED_TRADES_CTE, CANDLES_CTE) + """
SELECT symbol, frequency, min(low) * 2 AS domain_min, max(high) * 2 AS domain_max
FROM candles GROUP BY ALL"""

CANDLE_GEOMETRY = _with(DECODED_TRADES_CTE, CANDLES_CTE) + """
SELECT symbol, recorded_time, greatest(open, close) AS body_top,
       least(open, close) AS body_bottom, least(open, close) - low AS wick_low,
       high - least(open, close) AS wick_high
FROM candles WHERE frequency = 'hour'"""

POST_ENVELOPE = _with(PARSED_POSTS_CTE) + """
SELECT "partition", "offset", value, recorded_time FROM post_text"""

POST_PARSE = _with(PARSED_POSTS_CTE) + """
SELECT "partition", "offset", symbol, recorded_time, content FROM parsed"""

POST_RECORD_QUARANTINE = _with(PARSED_POSTS_CTE) + """
SELECT r."partition", r."offset", r.value, timezone('UTC', r."timestamp") AS "timestamp"
FROM post_records r ANTI JOIN parsed p USING ("partition", "offset")"""

POST_SYMBOL_EXTRACT = _with(PARSED_POSTS_CTE) + """
SELECT "partition", "offset", replace(split_part(value, '","', 1), '"', '') AS symbol_raw
FROM post_text WHERE value IS NOT NULL"""

POST_CONTENT_EXTRACT = _with(PARSED_POSTS_CTE) + """,
raw AS (SELECT "partition", "offset", value,
               length(replace(split_part(value, '","', 1), '"', '')) AS l
        FROM post_text WHERE value IS NOT NULL)
SELECT "partition", "offset",
       CASE WHEN length(value) - l - 5 > 0 THEN substring(value, l + 5, length(value) - l - 5)
            ELSE '' END AS content_raw
FROM raw"""

LEXICON_SENTIMENT = _with(PARSED_POSTS_CTE) + """
SELECT "partition", "offset", score::INTEGER AS score FROM scored"""

MENTION_SENTIMENT_ALL_GRAINS = _with(PARSED_POSTS_CTE, TRENDS_CTE) + "SELECT * FROM trends"
MENTION_SENTIMENT_ROLLUP = _with(PARSED_POSTS_CTE, TRENDS_CTE) + \
    "SELECT * FROM trends WHERE frequency = 'day'"

RECENT_POSTS = _with(PARSED_POSTS_CTE, RECENT_CTE) + "SELECT * FROM recent"

TREND_HISTORY = _with(PARSED_POSTS_CTE, RECENT_CTE,
                      f"recent_scored AS (SELECT *, {SCORE} AS score FROM recent)",
                      f"history AS ({_trends_of('recent_scored')})") + \
    "SELECT * FROM history"

LATEST_POSTS = _with(PARSED_POSTS_CTE, RECENT_CTE) + """
SELECT recorded_time, content FROM recent
ORDER BY recorded_time DESC, symbol, content LIMIT 10"""

SYMBOL_TOTALS = _with(PARSED_POSTS_CTE, TRENDS_CTE, """totals AS (
    SELECT symbol, sum(count)::BIGINT AS tweet_count,
           sum(sentiment)::BIGINT AS total_sentiment
    FROM trends WHERE frequency = 'minute' GROUP BY symbol)""")

SYMBOL_TOTALS_SQL = SYMBOL_TOTALS + "SELECT * FROM totals"
TOP_SYMBOLS = SYMBOL_TOTALS + \
    "SELECT * FROM totals ORDER BY tweet_count DESC, symbol LIMIT 10"
RANK_SYMBOLS = SYMBOL_TOTALS + """
SELECT *, row_number() OVER (ORDER BY tweet_count DESC, symbol)::INTEGER AS rank
FROM totals"""

OVERVIEW = _with(PARSED_POSTS_CTE, TRENDS_CTE) + f"""
SELECT symbol, sum(count)::BIGINT AS tweet_count, {_color('sum(sentiment)')} AS color
FROM trends
WHERE frequency = 'minute'
  AND recorded_time >= (SELECT max(recorded_time) FROM parsed) - INTERVAL 30 MINUTE
GROUP BY symbol ORDER BY tweet_count DESC, symbol LIMIT 10"""

TRENDING_SYMBOLS = _with(PARSED_POSTS_CTE, TRENDS_CTE) + f"""
SELECT symbol, sum(count)::BIGINT AS tweet_count, {_color('sum(sentiment)')} AS color
FROM trends
WHERE frequency = 'minute'
  AND recorded_time BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
GROUP BY symbol ORDER BY tweet_count DESC, symbol"""

SENTIMENT_COLOR = _with(PARSED_POSTS_CTE, TRENDS_CTE) + f"""
SELECT symbol, recorded_time, sentiment, {_color('sentiment')} AS color
FROM trends WHERE frequency = 'day'"""

SYMBOL_SENTIMENT_SERIES = _with(PARSED_POSTS_CTE, TRENDS_CTE, SYMBOLS_CTE) + """
SELECT recorded_time, count AS tweet_count, sentiment FROM trends
WHERE frequency = 'day' AND symbol = (SELECT symbol FROM symbols WHERE position = 1)
ORDER BY recorded_time"""

CANDLE_MENTION_JOIN = _with(DECODED_TRADES_CTE, CANDLES_CTE, PARSED_POSTS_CTE,
                            TRENDS_CTE) + """
SELECT c.*, coalesce(t.count, 0)::BIGINT AS tweet_count
FROM candles c LEFT JOIN trends t USING (symbol, frequency, recorded_time)"""

PRICE_VS_MENTIONS = _with(DECODED_TRADES_CTE, CANDLES_CTE, PARSED_POSTS_CTE,
                          TRENDS_CTE, SYMBOLS_CTE) + """
SELECT c.recorded_time, c.high, c.low, c.open, c.close, c.volume,
       coalesce(t.count, 0)::BIGINT AS tweet_count
FROM candles c LEFT JOIN trends t USING (symbol, frequency, recorded_time)
WHERE c.frequency = 'hour' AND c.symbol = (SELECT symbol FROM symbols WHERE position = 1)
ORDER BY c.recorded_time"""

CANDLE_CHART_SERIES = _with(DECODED_TRADES_CTE, CANDLES_CTE, PARSED_POSTS_CTE,
                            TRENDS_CTE, SYMBOLS_CTE, """series AS (
    SELECT c.*, coalesce(t.count, 0)::BIGINT AS tweet_count
    FROM candles c LEFT JOIN trends t USING (symbol, frequency, recorded_time)
    WHERE c.frequency = 'day'
      AND c.symbol = (SELECT symbol FROM symbols WHERE position = 1))""") + """
SELECT recorded_time, open, high, low, close, volume, tweet_count,
       greatest(open, close) AS body_top, least(open, close) AS body_bottom,
       least(open, close) - low AS wick_low, high - least(open, close) AS wick_high,
       (SELECT min(low) * 2 FROM series) AS domain_min,
       (SELECT max(high) * 2 FROM series) AS domain_max
FROM series ORDER BY recorded_time"""

MENTION_PRICE_CORRELATION = _with(DECODED_TRADES_CTE, CANDLES_CTE, PARSED_POSTS_CTE, TRENDS_CTE) + """
SELECT symbol, frequency, count(*) AS candles,
       CASE WHEN min(n) < max(n) AND min(volume) < max(volume)
            THEN round(corr(n, volume), 6) END AS volume_correlation,
       CASE WHEN min(s) < max(s) AND min(move) < max(move)
            THEN round(corr(s, move), 6) END AS price_correlation
FROM (SELECT c.symbol, c.frequency, volume, close - open AS move,
             coalesce(t.count, 0) AS n, coalesce(t.sentiment, 0) AS s
      FROM candles c LEFT JOIN trends t USING (symbol, frequency, recorded_time))
GROUP BY symbol, frequency"""

WATCHLIST_COVERAGE = f"""
SELECT symbol, position, coalesce(trade_count, 0) AS trade_count,
       coalesce(post_count, 0) AS post_count, last_trade, last_post
FROM (SELECT symbol, min(position) AS position FROM ({_with(SYMBOLS_CTE)} SELECT * FROM symbols) GROUP BY symbol)
FULL JOIN (SELECT symbol, count(*) AS trade_count, max(trade_time) AS last_trade
           FROM ({_with(DECODED_TRADES_CTE)} SELECT * FROM timed) GROUP BY symbol) USING (symbol)
FULL JOIN (SELECT symbol, count(*) AS post_count, max(recorded_time) AS last_post
           FROM ({_with(PARSED_POSTS_CTE)} SELECT * FROM parsed) GROUP BY symbol) USING (symbol)"""

ROLLUP_GRAIN_TOTALS = _with(DECODED_TRADES_CTE, CANDLES_CTE, PARSED_POSTS_CTE,
                            TRENDS_CTE) + """,
v AS (SELECT symbol, frequency, sum(volume) AS total_volume FROM candles GROUP BY ALL),
m AS (SELECT symbol, frequency, sum(count)::BIGINT AS mention_count,
             sum(sentiment)::BIGINT AS total_sentiment FROM trends GROUP BY ALL)
SELECT symbol, frequency, total_volume, mention_count, total_sentiment
FROM v FULL OUTER JOIN m USING (symbol, frequency)"""

SYMBOL_NORMALIZE = f"""
SELECT line_no, upper(trim(line, {_WS})) AS display, lower(trim(line, {_WS})) AS lookup
FROM watchlist WHERE trim(line, {_WS}) <> ''"""

SYMBOL_LIST_SCAN = _with(SYMBOLS_CTE) + "SELECT * FROM symbols"
WATCHLIST_HEAD = _with(SYMBOLS_CTE) + "SELECT * FROM symbols WHERE position <= 5"

WATCHLIST_SEMI_JOIN = _with(DECODED_TRADES_CTE, SYMBOLS_CTE) + """
SELECT "partition", "offset", symbol, price, quantity, trade_time_ms
FROM decoded SEMI JOIN symbols USING (symbol)"""

FEED_TRADES_CTE = f"""
keyed AS (
    SELECT msg_id, payload FROM feed_messages
    WHERE len(list_distinct(try(json_keys(payload)))) = 11),
fields AS (
    SELECT msg_id, json_extract_string(payload, '$.s') AS s,
           json_extract_string(payload, '$.p') AS p,
           json_extract_string(payload, '$.q') AS q,
           json_extract_string(payload, '$.T') AS t
    FROM keyed),
projected AS (
    SELECT msg_id, upper(trim(s, {_WS})) AS symbol, p, q, t,
           try_cast(p AS DOUBLE) AS price, try_cast(q AS DOUBLE) AS quantity,
           try_cast(t AS BIGINT) AS trade_time_ms
    FROM fields
    WHERE s IS NOT NULL AND s <> ''
      AND regexp_full_match(p, {_DECIMAL}) AND regexp_full_match(q, {_DECIMAL})
      AND regexp_full_match(t, {_INTEGER}) AND try_cast(t AS BIGINT) IS NOT NULL)"""

TRADE_MESSAGE_FILTER = _with(FEED_TRADES_CTE) + "SELECT msg_id FROM keyed"
TRADE_MESSAGE_PROJECT = _with(FEED_TRADES_CTE) + """
SELECT msg_id, symbol, price, quantity, trade_time_ms FROM projected"""

TRADE_FEED_INGEST = _with(FEED_TRADES_CTE, SYMBOLS_CTE) + """
SELECT msg_id, encode(concat_ws(',', symbol, p, q, t)) AS value
FROM projected WHERE symbol IN (SELECT symbol FROM symbols WHERE position <= 5)"""

FEED_TO_CANDLES = _with(FEED_TRADES_CTE, SYMBOLS_CTE, """numbered AS (
    SELECT projected.*, try_cast(json_extract_string(payload, '$.t') AS HUGEINT) AS id
    FROM projected JOIN keyed USING (msg_id)
    WHERE regexp_full_match(json_extract_string(payload, '$.t'), '[+-]?[0-9]+')),
once AS (
    SELECT symbol, id, arg_min(price, msg_id) AS price, arg_min(quantity, msg_id) AS quantity,
           arg_min(trade_time_ms, msg_id) AS trade_time_ms
    FROM numbered SEMI JOIN symbols USING (symbol) GROUP BY ALL),
dated AS (
    SELECT *, epoch_ms(trade_time_ms) AS trade_time FROM once
    WHERE trade_time_ms >= -62135596800000 AND trade_time_ms < 253402300800000)""",
    f"candles AS ({_candles_of('dated', order='trade_time_ms, id')})") + "SELECT * FROM candles"

TRADE_TOPIC_SINK = _with(FEED_TRADES_CTE, SYMBOLS_CTE) + """
SELECT NULL::BLOB AS key, encode(concat_ws(',', symbol, p, q, t)) AS value
FROM projected WHERE symbol IN (SELECT symbol FROM symbols WHERE position <= 5)"""


LATE_CTE = """late AS (
    SELECT "partition", "offset" FROM (
        SELECT "partition", "offset", "timestamp",
               max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
        FROM post_records) WHERE "timestamp" < before)"""

LATE_POSTS = _with(PARSED_POSTS_CTE, LATE_CTE) + """
SELECT "partition", "offset", symbol, recorded_time, content
FROM parsed SEMI JOIN late USING ("partition", "offset")"""


def _topic(name: str) -> str:
    return f"""
SELECT value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestamp_type FROM {name}"""


REQUESTS_CTE = """requests AS (SELECT DISTINCT * FROM api_requests)"""

ISO_TIME_PARSE = _with(REQUESTS_CTE) + f"""
SELECT request_id, {_iso('start_time')} AS start_ts, {_iso('end_time')} AS end_ts
FROM requests"""

REQUEST_ARGUMENT_CHECK = _with(REQUESTS_CTE, f"""classified AS (
    SELECT request_id,
      CASE WHEN route = '/get_overview' THEN 'overview'
           WHEN route = '/get_trending_symbols' THEN 'trending_symbols'
           WHEN starts_with(route, '/get_symbol_tweets/') THEN 'symbol_sentiment_series'
           WHEN starts_with(route, '/get_symbol_correlation/') THEN 'price_vs_mentions'
      END AS endpoint,
      {_iso('start_time')} AS s, {_iso('end_time')} AS e,
      symbol_limit, tweet_limit, path_symbol, frequency
    FROM requests)""") + f"""
SELECT request_id, endpoint, coalesce(CASE
    WHEN endpoint = 'overview' THEN
        (symbol_limit IS NULL OR symbol_limit = '' OR regexp_full_match(symbol_limit, '[0-9]+'))
        AND (tweet_limit IS NULL OR tweet_limit = '' OR regexp_full_match(tweet_limit, '[0-9]+'))
    WHEN endpoint = 'trending_symbols' THEN s IS NOT NULL AND e IS NOT NULL AND e >= s
    WHEN endpoint IN ('symbol_sentiment_series', 'price_vs_mentions') THEN
        coalesce(trim(path_symbol, {_WS}), '') <> ''
        AND frequency IN ('minute', 'hour', 'day', 'week', 'month', 'year')
    ELSE false END, false) AS valid
FROM classified"""


TRAILING_WINDOW_FILTER = _with(PARSED_POSTS_CTE, TRENDS_CTE) + """
SELECT * FROM trends WHERE frequency = 'minute'
  AND recorded_time >= (SELECT max(recorded_time) FROM parsed) - INTERVAL 30 MINUTE"""

TIME_RANGE_FILTER = _with(PARSED_POSTS_CTE, TRENDS_CTE) + """
SELECT * FROM trends WHERE frequency = 'minute'
  AND recorded_time BETWEEN TIMESTAMP '2024-12-01 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'"""

SYMBOL_GRAIN_FILTER = _with(PARSED_POSTS_CTE, TRENDS_CTE, SYMBOLS_CTE) + """
SELECT * FROM trends WHERE frequency = 'day'
  AND symbol = (SELECT symbol FROM symbols WHERE position = 1)"""


_STORED = {
    "candles": (OHLCV_ALL_GRAINS, "frequency", "recorded_time"),
    "trends": (MENTION_SENTIMENT_ALL_GRAINS, "frequency", "recorded_time"),
    "recent_posts": (RECENT_POSTS, "'all'", "recorded_time"),
    "trade_quarantine": (TRADE_RECORD_QUARANTINE, "'all'", '"timestamp"'),
    "post_quarantine": (POST_RECORD_QUARANTINE, "'all'", '"timestamp"'),
}
_LISTED = ", ".join(f"('{name}', '{grain}')" for name, (_, grained, _) in _STORED.items()
                    for grain in (GRAINS if grained == "frequency" else ("all",)))
DASHBOARD_REFRESH = "WITH stored AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {grain} AS frequency, {time} AS t FROM ({sql})"
    for name, (sql, grain, time) in _STORED.items()) + f""")
SELECT table_name, frequency, count(t) AS row_count, min(t) AS first_time, max(t) AS last_time
FROM (VALUES {_LISTED}) listed(table_name, frequency) LEFT JOIN stored USING (table_name, frequency) GROUP BY ALL"""


_DAYS = _with(DECODED_TRADES_CTE, PARSED_POSTS_CTE, f"day_candles AS ({_candles_of('timed', ('day',))})",
              f"day_trends AS ({_trends_of('scored', ('day',))})").rstrip() + ",\n"

DAILY_MOVERS = _DAYS + """moved AS (
    SELECT symbol, recorded_time, close, lag(close) OVER (PARTITION BY symbol ORDER BY recorded_time) AS previous_close
    FROM day_candles WHERE close > 0),
ranked AS (
    SELECT *, close / previous_close - 1 AS price_change, row_number() OVER (
        PARTITION BY recorded_time ORDER BY abs(close / previous_close - 1) DESC, symbol)::INTEGER AS rank
    FROM moved WHERE previous_close IS NOT NULL)
SELECT r.*, coalesce(t.count, 0) AS tweet_count, coalesce(t.sentiment, 0) AS sentiment
FROM ranked r LEFT JOIN day_trends t USING (symbol, recorded_time) WHERE rank <= 10"""

# Every symbol gets a row for every calendar day, so that silent days count as they stand.
MENTION_SURGES = _DAYS + """span AS (SELECT min(recorded_time) AS first, max(recorded_time) AS last FROM day_trends),
calendar AS (SELECT unnest(generate_series(first - INTERVAL 28 DAY, last, INTERVAL 1 DAY)) AS recorded_time FROM span),
filled AS (
    SELECT s.symbol, c.recorded_time, coalesce(t.count, 0)::HUGEINT AS n, t.sentiment
    FROM (SELECT DISTINCT symbol FROM day_trends) s CROSS JOIN calendar c
    LEFT JOIN day_trends t USING (symbol, recorded_time)),
summed AS (
    SELECT *, sum(n) OVER past AS s, sum(n * n) OVER past AS q FROM filled
    WINDOW past AS (PARTITION BY symbol ORDER BY recorded_time ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT symbol, recorded_time, n::BIGINT AS tweet_count, s::DOUBLE / 28 AS usual, sentiment,
       CASE WHEN open > 0 THEN close / open - 1 END AS price_change
FROM summed LEFT JOIN day_candles USING (symbol, recorded_time)
WHERE recorded_time >= (SELECT first FROM span) + INTERVAL 28 DAY
  AND 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)"""

POST_PRICE_REACTION = _with(DECODED_TRADES_CTE, PARSED_POSTS_CTE, RECENT_CTE, f"""ticks AS (
    SELECT symbol, trade_time AS traded, max(price) AS price FROM timed
    WHERE trade_time IS NOT NULL AND price > 0 GROUP BY ALL),
ends AS (
    SELECT symbol, recorded_time, {SCORE} AS score, horizon, recorded_time + span AS finish
    FROM recent CROSS JOIN (VALUES ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 24 HOUR),
                                   ('week', INTERVAL 168 HOUR)) h(horizon, span)),
counted AS (
    SELECT ends.*, a.price AS before, b.price AS after FROM ends
    ASOF JOIN ticks a ON ends.symbol = a.symbol AND ends.recorded_time >= a.traded
    ASOF JOIN ticks b ON ends.symbol = b.symbol AND ends.finish >= b.traded
    WHERE finish <= (SELECT max(traded) FROM ticks WHERE ticks.symbol = ends.symbol))""") + """
SELECT symbol, horizon, score, count(*) AS posts, count(*) FILTER (after > before) AS rises,
       count(*) FILTER (after < before) AS falls, avg(after / before - 1) AS mean_change
FROM counted GROUP BY ALL"""

SYMBOL_TALKING_POINTS = _with(PARSED_POSTS_CTE, RECENT_CTE, """said AS (
    SELECT symbol, unnest(list_distinct(regexp_extract_all(lower(content), '[\\p{L}\\p{M}\\p{N}]+'))) AS word FROM recent),
sizes AS (SELECT symbol, count(*) AS size, (SELECT count(*) FROM recent) - count(*) AS others FROM recent GROUP BY ALL),
totals AS (SELECT word, count(*) AS everywhere FROM said GROUP BY ALL),
shares AS (
    SELECT symbol, word, count(*) AS posts, count(*) / any_value(size) AS share,
           CASE WHEN any_value(others) > 0 THEN (any_value(everywhere) - count(*)) / any_value(others) ELSE 0 END AS other_share
    FROM said JOIN sizes USING (symbol) JOIN totals USING (word) GROUP BY symbol, word),
ranked AS (
    SELECT *, round(share - other_share, 9) AS lead,
           row_number() OVER (PARTITION BY symbol ORDER BY round(share - other_share, 9) DESC, word)::INTEGER AS rank
    FROM shares WHERE round(share - other_share, 9) > 0)""") + "SELECT * FROM ranked WHERE rank <= 10"


def reference_sql() -> dict[str, str]:
    """SQL per job name."""
    return {
        "trade_wire_decode": TRADE_WIRE_DECODE,
        "trade_record_quarantine": TRADE_RECORD_QUARANTINE,
        "trade_replay_dedup": TRADE_REPLAY_DEDUP,
        "epoch_ms_to_time": EPOCH_MS_TO_TIME,
        "time_bucket": TIME_BUCKET,
        "archive_path_parts": ARCHIVE_PATH_PARTS,
        "straggler_days": STRAGGLER_DAYS,
        "trade_archive_sink": ARCHIVED_TRADES,
        "stream_trade_archive": ARCHIVED_TRADES,
        "ohlcv_candles": OHLCV_CANDLES,
        "ohlcv_all_grains": OHLCV_ALL_GRAINS,
        "price_domain": PRICE_DOMAIN,
        "candle_geometry": CANDLE_GEOMETRY,
        "post_envelope": POST_ENVELOPE,
        "post_parse": POST_PARSE,
        "post_record_quarantine": POST_RECORD_QUARANTINE,
        "post_symbol_extract": POST_SYMBOL_EXTRACT,
        "post_content_extract": POST_CONTENT_EXTRACT,
        "lexicon_sentiment": LEXICON_SENTIMENT,
        "mention_sentiment_rollup": MENTION_SENTIMENT_ROLLUP,
        "mention_sentiment_all_grains": MENTION_SENTIMENT_ALL_GRAINS,
        "trend_history": TREND_HISTORY,
        "symbol_totals": SYMBOL_TOTALS_SQL,
        "top_symbols": TOP_SYMBOLS,
        "rank_symbols": RANK_SYMBOLS,
        "overview": OVERVIEW,
        "trending_symbols": TRENDING_SYMBOLS,
        "sentiment_color": SENTIMENT_COLOR,
        "symbol_sentiment_series": SYMBOL_SENTIMENT_SERIES,
        "candle_mention_join": CANDLE_MENTION_JOIN,
        "price_vs_mentions": PRICE_VS_MENTIONS,
        "candle_chart_series": CANDLE_CHART_SERIES,
        "mention_price_correlation": MENTION_PRICE_CORRELATION,
        "rollup_grain_totals": ROLLUP_GRAIN_TOTALS,
        "symbol_list_scan": SYMBOL_LIST_SCAN,
        "watchlist_semi_join": WATCHLIST_SEMI_JOIN,
        "trade_topic_source": _topic("trade_records"),
        "post_topic_source": _topic("post_records"),
        "iso_time_parse": ISO_TIME_PARSE,
        "request_argument_check": REQUEST_ARGUMENT_CHECK,
        "late_posts": LATE_POSTS,
        "trailing_window_filter": TRAILING_WINDOW_FILTER,
        "time_range_filter": TIME_RANGE_FILTER,
        "symbol_grain_filter": SYMBOL_GRAIN_FILTER,
        "dashboard_refresh": DASHBOARD_REFRESH,
        "stream_feed_candles": FEED_TO_CANDLES,
        "stream_trend_history": TREND_HISTORY,
        "daily_movers": DAILY_MOVERS,
        "mention_surges": MENTION_SURGES,
        "post_price_reaction": POST_PRICE_REACTION,
        "symbol_talking_points": SYMBOL_TALKING_POINTS,
        "rollup_table_scan": MENTION_SENTIMENT_ALL_GRAINS,
    }
