"""Expected-result SQL, in DuckDB's dialect, for jobs whose result plain SQL can state.

Each constant is a full query over views named after the input tables
(``scored_hits``, ``relay_lines``, ``news_tags``, ...). Business days are
UTC+8; timestamps are compared as UTC instants. The test suite runs each one
with DuckDB over the same Parquet files and compares it with the Spark job.
Jobs that need Java regular expressions with look-around (URL rules, quoted
codes) have no entry: DuckDB's regex engine cannot express them.
"""

# Hits per action and business day under the rule-id scheme of each hit's date.
CLASSIFY_BY_ERA_SQL = """
WITH h AS (
  SELECT CAST((ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, rule_id
  FROM scored_hits WHERE rule_id IS NOT NULL),
a AS (
  SELECT day, CASE
    WHEN day < DATE '2016-06-13' THEN CASE
      WHEN TRY_CAST(substr(CAST(rule_id AS VARCHAR), 1, 1) AS INT) BETWEEN 0 AND 5 THEN 'visit'
      WHEN TRY_CAST(substr(CAST(rule_id AS VARCHAR), 1, 1) AS INT) BETWEEN 6 AND 9 THEN 'search' END
    WHEN rule_id BETWEEN 0 AND 41 THEN 'search'
    WHEN rule_id BETWEEN 42 AND 95 THEN 'visit' END AS action
  FROM h)
SELECT action, day, count(*) AS hits FROM a WHERE action IS NOT NULL GROUP BY action, day
"""

# Hits per month, host, action and abnormality.
HOST_QUALITY_SQL = """
SELECT strftime(CAST((ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE), '%Y-%m') AS month, host,
       CASE WHEN rule_id BETWEEN 1 AND 42 THEN 'search' ELSE 'visit' END AS action,
       coalesce(level > 2, false) AS abnormal, count(*) AS rows
FROM scored_hits WHERE rule_id BETWEEN 1 AND 91
GROUP BY ALL
"""

# Visits, abnormal visits and their share per listed stock and business day.
ABNORMAL_SHARE_SQL = """
WITH v AS (
  SELECT CAST((s.ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, s.token AS code, s.level
  FROM scored_hits s
  WHERE s.rule_id BETWEEN 43 AND 91
    AND s.token IN (SELECT code FROM instruments WHERE code <> '000001'))
SELECT day, code, count(*) AS visits, count(*) FILTER (WHERE level > 2) AS abnormal,
       (count(*) FILTER (WHERE level > 2))::DOUBLE / count(*) AS share
FROM v GROUP BY day, code
"""

# Stored hits with a known level of at most 2.
FILTER_LEVEL_SQL = """
SELECT token, ts, rule_id, level FROM scored_hits WHERE level IS NOT NULL AND level <= 2
"""

# Minute visit heat of normal traffic, listed six-digit codes.
VISIT_HEAT_BACKFILL_SQL = """
SELECT token AS code, date_trunc('minute', ts) AS minute, count(*) AS count
FROM scored_hits
WHERE rule_id BETWEEN 43 AND 91 AND level IS NOT NULL AND level <= 2
  AND token IN (SELECT code FROM instruments WHERE code <> '000001')
GROUP BY ALL
"""

# Tag rows naming a stock, an industry and a section.
COLLECT_TAGS_SQL = """
SELECT url, stocks, industries, sections, tag_table FROM news_tags
WHERE trim(stocks) <> '' AND trim(industries) <> '' AND trim(sections) <> ''
"""

# Clicks that carry a search-engine keyword.
KEYWORD_CLICKS_SQL = """
SELECT ad, ts, host, referrer, keyword FROM click_log
WHERE keyword IS NOT NULL AND keyword <> '' AND keyword <> 'NoDef'
"""

# Offsets received versus their span per feed partition, with the longest gap.
SEQUENCE_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT "partition", "offset" FROM relay_lines),
g AS (SELECT "partition", "offset" - lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") - 1 AS gap
      FROM d)
SELECT "partition", count(*) AS rows, max("offset") - min("offset") + 1 AS span,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       coalesce((SELECT max(gap) FROM g WHERE g."partition" = d."partition"), 0) AS longest_gap,
       coalesce((SELECT max(gap) FROM g WHERE g."partition" = d."partition"), 0) > 20 AS gave_up
FROM d GROUP BY "partition"
"""

# Top-news rows with the day's quote, and a sentiment label.
TOP_NEWS_REPORT_SQL = """
WITH q AS (SELECT DISTINCT ON (date, code) date, code, change, volume FROM daily_quotes)
SELECT t.date, strftime(t.date, '%Y-%m') AS month, t.url, t.title,
       CASE WHEN t.sentiment = '0' THEN 'negative' WHEN t.sentiment = '1' THEN 'positive'
            ELSE 'unknown' END AS sentiment_label,
       t.heat, t.code,
       CASE WHEN q.change <> 1.7976931348623157e308 THEN q.change END AS change,
       CASE WHEN q.change <> 1.7976931348623157e308 THEN q.volume END AS volume
FROM top_news t LEFT JOIN q ON q.date = t.date AND q.code = t.code
"""

# The host allow-list, normalised.
ALLOWED_HOST_LIST_SQL = """
WITH n AS (
  SELECT replace(replace(replace(regexp_replace(host, '^[\\s\\x{FEFF}]+|[\\s\\x{FEFF}]+$', '', 'g'),
                                 'www.', ''), 'https://', ''), 'http://', '') AS host,
         regexp_replace(label, '^[\\s\\x{FEFF}]+|[\\s\\x{FEFF}]+$', '', 'g') AS label
  FROM allowed_hosts)
SELECT host, min(label) AS label FROM n WHERE host <> '' GROUP BY host
"""

# Daily visit counts per token, with two days recomputed from normal traffic.
REPLACE_COUNTS_SQL = """
WITH v AS (SELECT token, CAST((ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, level
           FROM scored_hits WHERE rule_id BETWEEN 43 AND 91),
t AS (SELECT token, day, count(*) AS count FROM v GROUP BY ALL),
r AS (SELECT token, day, count(*) AS count FROM v
      WHERE day IN (DATE '2025-03-05', DATE '2025-03-06') AND level IS NOT NULL AND level <= 2
      GROUP BY ALL)
SELECT t.token, t.day, coalesce(r.count, t.count) AS count
FROM t LEFT JOIN r ON r.token = t.token AND r.day = t.day
"""

# The alias lookup: one row per kind and alias with the highest code.
INSTRUMENT_ALIASES_SQL = """
WITH i AS (SELECT * FROM instruments WHERE code <> '000001'),
a AS (
  SELECT 'code' AS kind, code AS alias, code FROM i
  UNION ALL SELECT 'encoded', name_encoded, code FROM i
  UNION ALL SELECT 'short', upper(trim(short_spelling)), code FROM i
  UNION ALL SELECT 'long', upper(trim(long_name)), code FROM i)
SELECT kind, alias, max(code) AS code FROM a
WHERE alias IS NOT NULL AND alias <> '' AND alias <> '0'
GROUP BY kind, alias
"""

# Scored hits resolved to at most one listed stock by the token's shape.
RESOLVE_EXACT_SQL = """
WITH i AS (SELECT * FROM instruments WHERE code <> '000001'),
lk AS (
  SELECT 'code' AS shape, code AS key, 1 AS p, code FROM i
  UNION ALL SELECT 'encoded', name_encoded, 1, code FROM i
  UNION ALL SELECT 'spelling', upper(trim(short_spelling)), 1, code FROM i
  UNION ALL SELECT 'spelling', upper(trim(long_name)), 0, code FROM i),
best AS (
  SELECT shape, key, arg_max(code, (p, code)) AS code FROM lk
  WHERE key IS NOT NULL AND key <> '' AND key <> '0' GROUP BY shape, key),
h AS (
  SELECT ad, ts, token, rule_id, CASE
      WHEN regexp_full_match(token, '[0-9]{6}') THEN 'code'
      WHEN regexp_matches(token, '^[A-Za-z0-9_*]*%') THEN 'encoded'
      WHEN regexp_full_match(token, '[A-Za-z*]+') THEN 'spelling' END AS shape,
    CASE WHEN regexp_full_match(token, '[A-Za-z*]+') THEN upper(token) ELSE token END AS key
  FROM scored_hits)
SELECT h.ad, h.ts, h.token, h.rule_id, best.code
FROM h JOIN best ON best.shape = h.shape AND best.key = h.key
"""

# Existing table (one row per listed code at 09:30 UTC+8 on 2025-03-03) plus visit heat of every level.
ADDITIVE_HEAT_SUPPLY_SQL = """
WITH listed AS (SELECT DISTINCT code FROM instruments WHERE code <> '000001'),
inc AS (
  SELECT token AS code, date_trunc('minute', ts) AS minute, count(*) AS count FROM scored_hits
  WHERE rule_id BETWEEN 43 AND 91 AND token IN (SELECT code FROM listed) GROUP BY ALL),
base AS (SELECT code, TIMESTAMPTZ '2025-03-03 01:30:00+00' AS minute, 1::BIGINT AS count FROM listed)
SELECT code, minute, sum(count)::BIGINT AS count FROM (SELECT * FROM base UNION ALL SELECT * FROM inc)
GROUP BY code, minute
"""

# Rows per day, subscriber, site, URL, token, resolved code, minute, action and abnormality.
DAILY_TRAFFIC_PROFILE_SQL = """
SELECT CAST((ts AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day, ad, host, url, token,
       CASE WHEN token IN (SELECT code FROM instruments WHERE code <> '000001') THEN token END AS code,
       date_trunc('minute', ts) AS minute,
       CASE WHEN rule_id BETWEEN 1 AND 42 THEN 'search' ELSE 'visit' END AS action,
       coalesce(level > 2, false) AS abnormal, count(*) AS rows
FROM scored_hits WHERE rule_id BETWEEN 1 AND 91
GROUP BY ALL
"""

# Industry names, section names and stock terms pooled from all member lists.
ENTITY_VOCABULARY_SQL = """
SELECT DISTINCT kind, term FROM (
  SELECT kind, name AS term FROM entity_dict WHERE kind IN ('industry', 'section')
  UNION ALL
  SELECT 'stock' AS kind, trim(m) AS term
  FROM entity_dict, unnest(string_split(coalesce(members, ''), ',')) AS t(m)
  WHERE kind IN ('industry', 'section', 'stock'))
WHERE term <> ''
"""

# Each relay offset's field count, validity, first failing check and time.
VALIDATE_RELAY_LINES_SQL = """
WITH d AS (SELECT DISTINCT ON ("offset") "offset", line FROM relay_lines),
p AS (SELECT "offset", string_split(line, chr(9)) AS f FROM d),
c AS (SELECT "offset", len(f)::INT AS fields, f[2] AS t,
             CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms FROM p),
r AS (SELECT "offset", fields, ms, CASE
        WHEN fields <> 12 THEN 'field_count'
        WHEN ms IS NULL OR ms < 946684800000 OR ms >= 4133980800000 THEN 'bad_ts' END AS reason FROM c)
SELECT "offset", fields, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN make_timestamptz(ms * 1000) END AS ts
FROM r
"""

# Per arrival minute: lines that parse and are not stale, and those without twelve fields.
INGEST_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT ON ("offset") "offset", arrival, line FROM relay_lines),
p AS (SELECT arrival, string_split(line, chr(9)) AS f FROM d),
c AS (SELECT arrival, len(f) AS n,
             CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ms
      FROM p)
SELECT date_trunc('minute', arrival) AS minute, count(*) AS rows, count(*) FILTER (WHERE n <> 12) AS malformed
FROM c
WHERE ms IS NOT NULL
  AND floor(epoch(arrival) / 3600) - floor(ms / 3600000.0) < 2
GROUP BY 1
"""

# Every landed relay row with its arrival hour and five-second slot.
COMPACT_HOURLY_SQL = """
SELECT date_trunc('hour', arrival) AS hour,
       make_timestamptz((floor(epoch_us(arrival) / 5000000) * 5000000)::BIGINT) AS slot,
       "offset", "partition", arrival, line
FROM relay_lines
"""

# Five-second slots between the first and last arrival with no relay row.
FEED_GAP_REPORT_SQL = """
WITH s AS (SELECT DISTINCT (floor(epoch_us(arrival) / 5000000) * 5)::BIGINT AS slot FROM relay_lines),
g AS (SELECT slot, lag(slot) OVER (ORDER BY slot) AS prev FROM s)
SELECT make_timestamptz(x * 1000000) AS slot_start, make_timestamptz((prev + 5) * 1000000) AS run_start
FROM g, generate_series(prev + 5, slot - 5, 5) AS t(x)
WHERE prev IS NOT NULL AND slot - prev > 5
"""

# Clicks and distinct subscribers per site category.
CATEGORISE_HOSTS_SQL = """
WITH c AS (
  SELECT ad, lower(host) AS h,
         replace(replace(regexp_replace(regexp_replace(lower(host), '^[a-z][a-z0-9+.-]*://', ''), '^www\\.', ''),
                         '.com', ''), '.cn', '') AS bare
  FROM click_log),
k AS (SELECT ad, CASE WHEN contains(h, 'autohome') THEN 'car' WHEN contains(h, 'gov') THEN 'gov'
                      WHEN contains(h, 'weibo') THEN 'weibo'
                      WHEN bare = 'takeout.fooddash.example' THEN 'takeout' END AS category FROM c)
SELECT category, count(*) AS clicks, count(DISTINCT ad) AS subscribers FROM k
WHERE category IS NOT NULL GROUP BY category
"""

# Quoted codes of a page without look-around: split on the double quote; every
# segment but the first and the last lies between two quotes, so the six-digit
# ones are exactly the quoted codes, in page order.
PAGE_CODES_CTE = """
p AS (SELECT snapshot, ts, content, string_split(coalesce(content, ''), '"') AS l FROM page_snapshots),
s AS (SELECT snapshot, ts, content, unnest(l) AS seg, generate_subscripts(l, 1) AS i, len(l) AS n FROM p),
codes AS (SELECT snapshot, ts, content, seg AS code, i FROM s
          WHERE i > 1 AND i < n AND regexp_full_match(seg, '[0-9]{6}'))
"""

# User id and every quoted code occurrence of each stored page.
EXTRACT_FOLLOWS_SQL = "WITH " + PAGE_CODES_CTE + """
SELECT snapshot, ts,
       nullif(regexp_extract(content, '\\[''userid''\\]\\s*=\\s*''([0-9]+)''', 1), '') AS user_id,
       (row_number() OVER (PARTITION BY snapshot ORDER BY i))::INT AS pos, code
FROM codes
"""

# Occurrences of listed codes per code and hour.
FOLLOW_HEAT_SQL = "WITH " + PAGE_CODES_CTE + """
SELECT code, date_trunc('hour', ts) AS hour, count(*) AS count FROM codes
WHERE code IN (SELECT code FROM instruments WHERE code <> '000001')
GROUP BY ALL
"""

# Pages per code and hour that name the listed code at least once.
DISTINCT_FOLLOW_HEAT_SQL = "WITH " + PAGE_CODES_CTE + """
SELECT code, date_trunc('hour', ts) AS hour, count(DISTINCT snapshot) AS pages FROM codes
WHERE code IN (SELECT code FROM instruments WHERE code <> '000001')
GROUP BY ALL
"""

# Pages per hour, pages naming a user and distinct users.
SNAPSHOT_COUNTS_SQL = """
WITH u AS (SELECT date_trunc('hour', ts) AS hour,
                  nullif(regexp_extract(coalesce(content, ''), '\\[''userid''\\]\\s*=\\s*''([0-9]+)''', 1), '')
                  AS uid
           FROM page_snapshots)
SELECT hour, count(*) AS pages, count(uid) AS with_user, count(DISTINCT uid) AS users FROM u GROUP BY hour
"""

# Positive hour-over-hour follow gains by stock-hour, hour, stock-day and day.
FOLLOW_GAINS_ROLLUP_SQL = "WITH " + PAGE_CODES_CTE + """,
f AS (SELECT code, date_trunc('hour', ts) AS hour, count(*) AS n FROM codes
      WHERE code IN (SELECT code FROM instruments WHERE code <> '000001') GROUP BY ALL),
g AS (SELECT c.code, c.hour, CAST((c.hour AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day,
             greatest(c.n - p.n, 0) AS gain
      FROM f c JOIN f p ON p.code = c.code AND p.hour = c.hour - INTERVAL 1 HOUR)
SELECT CASE GROUPING(hour, code) WHEN 0 THEN 'code_hour' WHEN 1 THEN 'hour' WHEN 2 THEN 'code_day' ELSE 'day' END
         AS grain, code, hour, day, sum(gain)::BIGINT AS gain
FROM g GROUP BY GROUPING SETS ((day, hour, code), (day, hour), (day, code), (day))
"""
