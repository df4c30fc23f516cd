"""Reference SQL (DuckDB dialect) for the impression-log queries.

Each constant states, over tables registered under their own names, what the
query of the same name in ``log_reports`` returns; tests run both and
compare. They are written independently of the Spark code: plain SQL over
the raw tables.
"""

from __future__ import annotations

from clickwise.spec import CATEGORICAL_COLS, IMPRESSION_COLS, NUMERIC_COLS, REQUIRED_COLS


def _stamp_parse(col: str) -> str:
    """Start of the event hour of an 8- or 10-digit stamp, else NULL."""
    return f"""(CASE
  WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime('20' || substr({col}, 1, 2) || '-' || substr({col}, 3, 2)
       || '-' || substr({col}, 5, 2) || ' ' || substr({col}, 7, 2), '%Y-%m-%d %H')
  WHEN regexp_full_match({col}, '[0-9]{{10}}') THEN try_strptime(substr({col}, 1, 4) || '-' || substr({col}, 5, 2)
       || '-' || substr({col}, 7, 2) || ' ' || substr({col}, 9, 2), '%Y-%m-%d %H')
END)"""


EVENT_HOUR = _stamp_parse("hour")

LATEST_PER_ID = "SELECT * FROM ad_impressions QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts DESC) = 1"

ELIGIBLE = f"SELECT * FROM ({LATEST_PER_ID}) WHERE click IN (0, 1)"


def _text(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'missing')"


def _long_categoricals(source: str, extra: str = "") -> str:
    parts = [f"SELECT '{c}' AS column_name, {_text(c)} AS value{extra} FROM {source}" for c in CATEGORICAL_COLS]
    return "\nUNION ALL ".join(parts)


CTR_BY_EVENT_HOUR_SQL = f"""
SELECT event_hour, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM (SELECT {EVENT_HOUR} AS event_hour, click FROM ({ELIGIBLE}))
WHERE event_hour IS NOT NULL
GROUP BY event_hour
"""

CTR_BY_HOUR_AND_WEEKDAY_SQL = f"""
SELECT CAST(hour(eh) AS INTEGER) AS hour_of_day, CAST(dayofweek(eh) + 1 AS INTEGER) AS day_of_week,
       count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM (SELECT {EVENT_HOUR} AS eh, click FROM ({ELIGIBLE}))
WHERE eh IS NOT NULL
GROUP BY 1, 2
"""

CTR_BY_CATEGORY_VALUE_SQL = f"""
WITH e AS ({ELIGIBLE}), l AS ({_long_categoricals("e", ", click")})
SELECT column_name, value, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM l GROUP BY column_name, value
"""

CTR_BY_AD_SIZE_SQL = f"""
SELECT C15, C16, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM ({ELIGIBLE}) GROUP BY C15, C16
"""

CTR_BY_DEVICE_SQL = f"""
WITH e AS ({ELIGIBLE}),
g AS (SELECT device_id, count(*) AS impressions, sum(click) AS clicks FROM e GROUP BY device_id)
SELECT device_id, impressions, CAST(clicks AS BIGINT) AS clicks, CAST(clicks AS DOUBLE) / impressions AS ctr,
       impressions / (SELECT CAST(sum(impressions) AS DOUBLE) FROM g) AS share
FROM g
"""

TOP_SITES_BY_IMPRESSIONS_SQL = f"""
WITH g AS (SELECT site_id, count(*) AS impressions, sum(click) AS clicks FROM ({ELIGIBLE})
           WHERE site_id IS NOT NULL GROUP BY site_id),
r AS (SELECT *, row_number() OVER (ORDER BY impressions DESC, site_id ASC) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, site_id, impressions, CAST(clicks AS BIGINT) AS clicks,
       CAST(clicks AS DOUBLE) / impressions AS ctr
FROM r WHERE rank <= 20
"""

CLASS_BALANCE_BY_DAY_SQL = f"""
SELECT CAST(eh AS DATE) AS event_date, count(*) FILTER (WHERE click = 1) AS pos,
       count(*) FILTER (WHERE click = 0) AS neg,
       CAST(count(*) FILTER (WHERE click = 0) AS DOUBLE) / greatest(count(*) FILTER (WHERE click = 1), 1) AS ratio
FROM (SELECT {EVENT_HOUR} AS eh, click FROM ({ELIGIBLE}))
WHERE eh IS NOT NULL
GROUP BY 1
"""

UNSEEN_CATEGORY_RATE_SQL = f"""
WITH seen AS (SELECT DISTINCT column_name, value FROM ({_long_categoricals("ad_impressions")})),
todo AS ({_long_categoricals("unscored_impressions")})
SELECT t.column_name, count(*) AS rows, count(*) FILTER (WHERE s.value IS NULL) AS unseen_rows,
       count(DISTINCT CASE WHEN s.value IS NULL THEN t.value END) AS unseen_values,
       CAST(count(*) FILTER (WHERE s.value IS NULL) AS DOUBLE) / count(*) AS unseen_share
FROM todo t LEFT JOIN seen s ON t.column_name = s.column_name AND t.value = s.value
GROUP BY t.column_name
"""

CATEGORY_DRIFT_SQL = f"""
WITH a AS (SELECT column_name, value, count(*) AS na FROM ({_long_categoricals("ad_impressions")}) GROUP BY 1, 2),
b AS (SELECT column_name, value, count(*) AS nb FROM ({_long_categoricals("unscored_impressions")}) GROUP BY 1, 2),
j AS (SELECT coalesce(a.column_name, b.column_name) AS column_name,
             coalesce(na, 0) + 0.5 AS na, coalesce(nb, 0) + 0.5 AS nb
      FROM a FULL OUTER JOIN b ON a.column_name = b.column_name AND a.value = b.value),
s AS (SELECT column_name, na / ((SELECT count(*) FROM ad_impressions) + 0.5 * count(*) OVER (PARTITION BY column_name)) AS p,
             nb / ((SELECT count(*) FROM unscored_impressions) + 0.5 * count(*) OVER (PARTITION BY column_name)) AS q FROM j)
SELECT column_name, count(*) AS "values", sum((q - p) * ln(q / p)) AS psi FROM s GROUP BY column_name
"""


def _spark_type(c: str) -> str:
    if c in ("click", "C1", "banner_pos", "device_type", "device_conn_type") or c in NUMERIC_COLS:
        return "int"
    return "timestamp_ntz" if c == "ingest_ts" else "string"


TABLE_OVERVIEW_SQL = (
    "SELECT position, column_name, data_type, (SELECT count(*) FROM ad_impressions) AS row_count FROM (VALUES "
    + ", ".join(f"({i + 1}, '{c}', '{_spark_type(c)}')" for i, c in enumerate(IMPRESSION_COLS))
    + ") AS t(position, column_name, data_type)"
)

LABEL_DISTRIBUTION_SQL = "SELECT click, count(*) AS n FROM ad_impressions GROUP BY click"

COLUMN_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM ad_impressions"
    for c in IMPRESSION_COLS
)

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT CAST(eh AS DATE) AS event_date, count(*) AS rows, count(*) FILTER (WHERE d > 3600) AS late_rows,
       max(d) AS max_delay_seconds
FROM (SELECT eh, CAST(floor((epoch_us(ingest_ts) - epoch_us(eh + INTERVAL 1 HOUR)) / 1000000.0) AS BIGINT) AS d
      FROM (SELECT {EVENT_HOUR} AS eh, ingest_ts FROM ad_impressions) WHERE eh IS NOT NULL)
GROUP BY 1
"""

CATEGORY_CARDINALITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_text(c)}) AS distinct_values FROM ad_impressions"
    for c in CATEGORICAL_COLS
)

NUMERIC_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, avg({c}) AS mean, "
    f"count(DISTINCT {c}) AS distinct_values FROM ad_impressions"
    for c in NUMERIC_COLS
)

REQUIRE_COLUMNS_SQL = (
    "WITH req(column_name) AS (VALUES " + ", ".join(f"('{c}')" for c in REQUIRED_COLS) + "),\n"
    "t(table_name) AS (VALUES ('ad_impressions'), ('unscored_impressions'))\n"
    "SELECT t.table_name, req.column_name, EXISTS (SELECT 1 FROM information_schema.columns i "
    "WHERE i.table_name = t.table_name AND i.column_name = req.column_name) AS present FROM t, req"
)

CAST_NUMERICS_SQL = "SELECT id, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_COLS) + " FROM ad_impressions"

FILL_CATEGORICALS_SQL = (
    "SELECT id, " + ", ".join(f"{_text(c)} AS {c}" for c in CATEGORICAL_COLS) + " FROM ad_impressions"
)


def _prepared_select(source: str) -> str:
    cols = []
    for c in IMPRESSION_COLS:
        if c in CATEGORICAL_COLS:
            cols.append(f"{_text(c)} AS {c}")
        elif c in NUMERIC_COLS:
            cols.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            cols.append(c)
    eh = _stamp_parse("hour")
    cols.append(f"CAST(hour({eh}) AS INTEGER) AS hour_of_day")
    cols.append(f"CAST(dayofweek({eh}) + 1 AS INTEGER) AS day_of_week")
    return "SELECT " + ", ".join(cols) + f" FROM {source}"


PREPARE_IMPRESSIONS_SQL = _prepared_select("ad_impressions")

FILTER_LABEL_SQL = "SELECT id, ingest_ts, CAST(click AS DOUBLE) AS label FROM ad_impressions WHERE click IN (0, 1)"

TIME_FEATURES_SQL = f"""
SELECT id, hour, eh AS event_hour, CAST(hour(eh) AS INTEGER) AS hour_of_day,
       CAST(dayofweek(eh) + 1 AS INTEGER) AS day_of_week
FROM (SELECT id, hour, {EVENT_HOUR} AS eh FROM ad_impressions)
"""

SCORING_TIME_FEATURES_SQL = f"""
SELECT id, hour,
       CAST(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) % 100 END AS INTEGER)
         AS hour_of_day_mod,
       CAST(isodow(eh) AS INTEGER) AS iso_day_of_week
FROM (SELECT id, hour, regexp_replace(hour, '^\\s+|\\s+$', '', 'g') AS t, {EVENT_HOUR} AS eh
      FROM unscored_impressions)
"""

DEDUPE_IMPRESSIONS_SQL = LATEST_PER_ID

QUARANTINE_BAD_IMPRESSIONS_SQL = f"""
SELECT id, ingest_ts, reason FROM (
  SELECT id, ingest_ts, CASE
    WHEN click IS NULL OR click NOT IN (0, 1) THEN 'bad_label'
    WHEN {EVENT_HOUR} IS NULL THEN 'bad_hour'
    WHEN {" OR ".join(f"{c} IS NULL" for c in NUMERIC_COLS)} THEN 'null_numeric'
  END AS reason FROM ad_impressions)
WHERE reason IS NOT NULL
"""


def keyed_draw(key: str, seed: int, salt: str) -> str:
    """The per-key uniform draw in [0, 1) (first 8 hex digits of md5 over 2^32)."""
    return (
        f"(('0x' || substr(md5('{salt}' || ':' || '{seed}' || ':' || CAST({key} AS VARCHAR)), 1, 8))"
        f"::UBIGINT::DOUBLE / 4294967296.0)"
    )


SAMPLE_ROWS_SQL = f"SELECT * FROM ad_impressions WHERE {keyed_draw('id', 42, 'sample')} < 0.05"

SAMPLED_CTR_ESTIMATE_SQL = f"""
SELECT banner_pos, count(*) FILTER (WHERE s) AS sampled,
       CASE WHEN count(*) FILTER (WHERE s) > 0
            THEN CAST(sum(click) FILTER (WHERE s) AS DOUBLE) / count(*) FILTER (WHERE s) END AS est_ctr
FROM (SELECT banner_pos, click, {keyed_draw('id', 42, 'sample')} < 0.05 AS s FROM ad_impressions
      WHERE click IN (0, 1))
GROUP BY banner_pos
"""

TRAINING_SIDE_METRICS_SQL = f"""
SELECT 42 AS seed, f AS sample_fraction, count_if(click = 1) AS train_pos, count_if(click = 0) AS train_neg
FROM (SELECT unnest([0.02, 0.05, 0.1])::DOUBLE AS f) LEFT JOIN ({ELIGIBLE}) ON {keyed_draw('id', 42, 'sample')} < f
  AND {keyed_draw('id', 42, 'split')} < 0.9 AND {EVENT_HOUR} IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_COLS)}
GROUP BY f
"""


def _earlier(key: str, name: str) -> str:
    """Impressions and clicks with the same key in strictly earlier hours."""
    frame = f"(PARTITION BY {key} ORDER BY eh RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)"
    return f"""CASE WHEN {key} IS NOT NULL THEN count(*) OVER {frame} END AS {name}_impressions,
      CASE WHEN {key} IS NOT NULL THEN coalesce(sum(click) OVER {frame}, 0)::BIGINT END AS {name}_clicks"""


IMPRESSION_HISTORY_SQL = f"""
SELECT id, eh AS event_hour, {_earlier('device_id', 'device')}, {_earlier('site_id', 'site')}, {_earlier('app_id', 'app')}
FROM (SELECT *, {EVENT_HOUR} AS eh FROM ({ELIGIBLE})) WHERE eh IS NOT NULL
"""

TRAIN_VAL_SPLIT_SQL = (
    f"SELECT id, ingest_ts, CASE WHEN {keyed_draw('id', 42, 'split')} < 0.9 THEN 'train' ELSE 'validation' END "
    "AS side FROM ad_impressions"
)

CLASS_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE click = 1) AS pos, count(*) FILTER (WHERE click = 0) AS neg,
       CAST(count(*) FILTER (WHERE click = 0) AS DOUBLE) / greatest(count(*) FILTER (WHERE click = 1), 1) AS ratio
FROM ad_impressions
"""

CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT id, ingest_ts, CAST(click AS DOUBLE) AS label FROM ad_impressions WHERE click IN (0, 1)),
r AS (SELECT CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE)
             / greatest(count(*) FILTER (WHERE label = 1), 1) AS ratio FROM l)
SELECT id, ingest_ts, label, CASE WHEN label = 1 THEN (SELECT ratio FROM r) ELSE 1.0 END AS weight FROM l
"""

ROC_AUC_SQL = """
WITH s AS (SELECT CAST(C14 AS DOUBLE) AS s, click AS y FROM ad_impressions WHERE click IN (0, 1) AND C14 IS NOT NULL),
g AS (SELECT s, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY s),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives
FROM c
"""


def _pmod(x: str, n: int) -> str:
    return f"((({x}) % {n} + {n}) % {n})"


BUILD_IMPRESSIONS_VIEW_SQL = f"""
WITH b AS (SELECT *, TRY_CAST(regexp_extract(props, '([0-9]+)', 1) AS BIGINT) AS k FROM events)
SELECT CAST(event_id AS VARCHAR) AS id,
       CAST(CASE WHEN event_type IS NULL THEN NULL WHEN event_type = 'click' THEN 1 ELSE 0 END AS INTEGER) AS click,
       strftime(ts, '%y%m%d%H') AS hour,
       CAST(1000 + {_pmod('k', 7)} AS VARCHAR) AS C1,
       CAST({_pmod('k', 3)} AS VARCHAR) AS banner_pos,
       's' || CAST(k AS VARCHAR) AS site_id,
       'sd' || CAST({_pmod('k', 20)} AS VARCHAR) AS site_domain,
       CASE WHEN {_pmod('event_id', 17)} <> 0 THEN 'sc' || CAST({_pmod('k', 5)} AS VARCHAR) END AS site_category,
       'a' || CAST({_pmod('user_id', 40)} AS VARCHAR) AS app_id,
       'ad' || CAST({_pmod('user_id', 10)} AS VARCHAR) AS app_domain,
       'ac' || CAST({_pmod('user_id', 5)} AS VARCHAR) AS app_category,
       'd' || CAST(user_id AS VARCHAR) AS device_id,
       'ip' || CAST(user_id AS VARCHAR) || '-' || CAST({_pmod('k', 4)} AS VARCHAR) AS device_ip,
       'm' || CAST({_pmod('user_id', 25)} AS VARCHAR) AS device_model,
       CASE WHEN {_pmod('event_id', 23)} <> 0 THEN CAST({_pmod('user_id', 4)} AS VARCHAR) END AS device_type,
       CAST({_pmod('k', 4)} AS VARCHAR) AS device_conn_type,
       CAST(value AS DOUBLE) AS C14,
       CAST(300 + 20 * {_pmod('k', 2)} AS DOUBLE) AS C15,
       CAST(50 + 100 * {_pmod('k', 3)} AS DOUBLE) AS C16,
       CAST(k AS DOUBLE) AS C17,
       CAST({_pmod('user_id', 4)} AS DOUBLE) AS C18,
       CAST({_pmod('user_id', 64)} AS DOUBLE) AS C19,
       CAST({_pmod('k', 10)} - 1 AS DOUBLE) AS C20,
       CAST(floor(value) AS DOUBLE) AS C21
FROM b
"""
