"""Reference SQL for DuckDB, stating what each job returns in a second, independent form.

Each constant is a complete DuckDB query over the landed tables registered
as views under their own names (macro_obs, indicator_meta, price_bars,
ticker_ref, pull_log, indicator_themes). They are written differently from
the Spark jobs on purpose: newest deliveries by ``row_number``, anchors by
DuckDB's ``ASOF JOIN``, half-up ratios by integer arithmetic. The tests run
both and compare. Jobs whose result is approximate or numerical (sketches,
model fits) have no entry; they are tested against brute force and NumPy.
"""

from __future__ import annotations

# --- shared common table expressions -------------------------------------------------

_CURRENT = """
current_obs AS (
  SELECT area, indicator_code, obs_date, value, batch_id
  FROM macro_obs
  QUALIFY row_number() OVER (PARTITION BY area, indicator_code, obs_date ORDER BY pulled_at DESC, batch_id DESC) = 1
)"""

_LOADED = _CURRENT + """,
loaded AS (
  SELECT area, indicator_code, obs_date, value, batch_id FROM current_obs
  WHERE value IS NOT NULL AND NOT isnan(value)
)"""

_META = """
meta AS (
  SELECT * FROM indicator_meta
  QUALIFY row_number() OVER (PARTITION BY area, indicator_code ORDER BY pulled_at DESC, batch_id DESC) = 1
)"""

_EPISODES = _LOADED + """,
regime AS (
  SELECT area, obs_date, CAST(round(value) AS INTEGER) AS state FROM loaded WHERE indicator_code = 'RECFLG'
),
flagged AS (
  SELECT area, obs_date, state, lag(state) OVER (PARTITION BY area ORDER BY obs_date) AS previous_state FROM regime
),
transitions AS (
  SELECT * FROM flagged WHERE previous_state IS NULL OR state <> previous_state
),
episodes AS (
  SELECT area,
         CAST(row_number() OVER w AS INTEGER) AS episode_number,
         state,
         obs_date AS start_date,
         coalesce(lead(obs_date) OVER w, DATE '2026-12-15') AS end_date,
         CAST((year(coalesce(lead(obs_date) OVER w, DATE '2026-12-15')) * 12 + month(coalesce(lead(obs_date) OVER w, DATE '2026-12-15')))
              - (year(obs_date) * 12 + month(obs_date)) AS INTEGER) AS duration_months,
         lead(obs_date) OVER w IS NULL AS is_ongoing
  FROM transitions
  WINDOW w AS (PARTITION BY area ORDER BY obs_date)
),
events AS (
  SELECT area, episode_number, start_date AS event_date FROM episodes WHERE state = 1
)"""

_BARS = """
bars AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY pulled_at DESC, batch_id DESC) = 1
),
priced AS (
  SELECT r.area, b.ticker, b.trade_date, b.close
  FROM bars b JOIN ticker_ref r ON b.ticker = r.ticker
  WHERE b.close IS NOT NULL AND NOT isnan(b.close)
)"""

_PANEL = _LOADED + """,
monthly AS (
  SELECT area, indicator_code, last_day(obs_date) AS month_end, arg_max(value, obs_date) AS value
  FROM loaded GROUP BY ALL
),
spans AS (
  SELECT area, min(month_end) AS first_m, max(month_end) AS last_m FROM monthly GROUP BY area
),
grid AS (
  SELECT s.area, s.indicator_code, last_day(CAST(g.m AS DATE)) AS month_end
  FROM (SELECT DISTINCT area, indicator_code FROM monthly) s
  JOIN spans USING (area)
  CROSS JOIN LATERAL generate_series(date_trunc('month', spans.first_m), date_trunc('month', spans.last_m), INTERVAL 1 MONTH) AS g(m)
),
resampled AS (
  SELECT g.area, g.indicator_code, g.month_end, m.value
  FROM grid g LEFT JOIN monthly m USING (area, indicator_code, month_end)
),
panel AS (
  SELECT * FROM (
    SELECT area, indicator_code, month_end,
           last_value(value IGNORE NULLS) OVER (PARTITION BY area, indicator_code ORDER BY month_end
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
    FROM resampled)
  WHERE month_end >= DATE '1990-01-31'
),
flags AS (
  SELECT area, month_end,
         CAST(max(CASE WHEN indicator_code = 'TRIGRT' AND value >= 0.5 THEN 1 ELSE 0 END) AS INTEGER) AS trigger_flag,
         CAST(max(CASE WHEN indicator_code = 'CURV2S' AND value < 0 THEN 1 ELSE 0 END) AS INTEGER) AS is_inverted
  FROM panel GROUP BY area, month_end
),
labels AS (
  SELECT area, month_end, h.horizon,
         CAST(CASE WHEN h.horizon = 3 AND c3 = 3 THEN m3 WHEN h.horizon = 6 AND c6 = 6 THEN m6
                   WHEN h.horizon = 12 AND c12 = 12 THEN m12 END AS INTEGER) AS label
  FROM (
    SELECT area, month_end,
      count(trigger_flag) OVER (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS c3,
      max(trigger_flag) OVER (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS m3,
      count(trigger_flag) OVER (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS c6,
      max(trigger_flag) OVER (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING) AS m6,
      count(trigger_flag) OVER (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS c12,
      max(trigger_flag) OVER (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS m12
    FROM flags) f
  CROSS JOIN (VALUES (3), (6), (12)) AS h(horizon)
),
model_input AS (
  SELECT w.area, w.month_end, w.crsprd, w.actidx, w.claims, f.is_inverted, w.payroll, w.indprod, l.label
  FROM (
    SELECT area, month_end,
      max(CASE WHEN indicator_code = 'CRSPRD' THEN value END) AS crsprd,
      max(CASE WHEN indicator_code = 'ACTIDX' THEN value END) AS actidx,
      max(CASE WHEN indicator_code = 'CLAIMS' THEN value END) AS claims,
      max(CASE WHEN indicator_code = 'PAYROLL' THEN value END) AS payroll,
      max(CASE WHEN indicator_code = 'INDPROD' THEN value END) AS indprod
    FROM panel GROUP BY area, month_end) w
  JOIN flags f USING (area, month_end)
  JOIN labels l ON l.area = w.area AND l.month_end = w.month_end AND l.horizon = 6
  WHERE l.label IS NOT NULL AND w.crsprd IS NOT NULL AND w.actidx IS NOT NULL AND w.claims IS NOT NULL
    AND w.payroll IS NOT NULL AND w.indprod IS NOT NULL
),
indexed AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY month_end) - 1 AS idx,
         count(*) OVER (PARTITION BY area) AS n
  FROM model_input
),
holdout AS (
  SELECT *, CASE WHEN idx >= n - n // 6 THEN 'test' ELSE 'train' END AS role FROM indexed WHERE n >= 6
)"""

# --- ingestion -------------------------------------------------------------------------

INGEST_INDICATOR_CATALOG_SQL = f"""
WITH {_META.strip()},
firsts AS (SELECT area, indicator_code, min(batch_id) AS first_batch FROM indicator_meta GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY f.first_batch) AS INTEGER) AS indicator_id,
       m.area, m.indicator_code, m.title AS indicator_name, 'FRED' AS source, m.frequency, m.units,
       m.seasonal_adjustment, try_strptime(m.observation_start, '%Y-%m-%d')::DATE AS start_date, m.notes
FROM meta m JOIN firsts f USING (area, indicator_code)
"""

INGEST_OBSERVATIONS_SQL = f"""
WITH {_LOADED.strip()},
firsts AS (SELECT area, indicator_code, min(batch_id) AS first_batch FROM indicator_meta GROUP BY ALL),
ids AS (SELECT area, indicator_code, CAST(row_number() OVER (ORDER BY first_batch) AS INTEGER) AS indicator_id FROM firsts)
SELECT i.indicator_id, l.area, l.indicator_code, l.obs_date, CAST(l.value AS DECIMAL(14,4)) AS value
FROM loaded l JOIN ids i USING (area, indicator_code)
"""

LOAD_REPORT_SQL = f"""
WITH {_LOADED.strip()},
requests AS (
  SELECT area, request_code, count(*) AS pulls, count(*) FILTER (WHERE status = 'failed') AS failed_pulls,
         arg_max(status, (started_at, batch_id)) AS last_status
  FROM pull_log WHERE request_kind = 'series' GROUP BY ALL
),
described AS (SELECT DISTINCT area, indicator_code FROM indicator_meta),
fact AS (SELECT l.area, l.indicator_code FROM loaded l JOIN described USING (area, indicator_code)),
loaded_counts AS (SELECT area, indicator_code, count(*) AS n FROM fact GROUP BY ALL),
landed AS (SELECT DISTINCT area, indicator_code FROM macro_obs)
SELECT r.area, r.request_code, CAST(r.pulls AS BIGINT) AS pulls, CAST(r.failed_pulls AS BIGINT) AS failed_pulls,
       r.last_status, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_loaded,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded'
            WHEN la.area IS NOT NULL AND d.area IS NULL THEN 'no_metadata'
            ELSE 'failed' END AS status
FROM requests r
LEFT JOIN loaded_counts c ON c.area = r.area AND c.indicator_code = r.request_code
LEFT JOIN landed la ON la.area = r.area AND la.indicator_code = r.request_code
LEFT JOIN described d ON d.area = r.area AND d.indicator_code = r.request_code
"""

INGEST_PRICES_SQL = """
WITH bars AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY pulled_at DESC, batch_id DESC) = 1
)
SELECT ticker, trade_date,
       CAST(CASE WHEN isnan(open) THEN NULL ELSE open END AS DECIMAL(12,4)) AS open,
       CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS DECIMAL(12,4)) AS high,
       CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS DECIMAL(12,4)) AS low,
       CAST(CASE WHEN isnan(close) THEN NULL ELSE close END AS DECIMAL(12,4)) AS close,
       CAST(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS DECIMAL(12,4)) AS adj_close,
       volume
FROM bars WHERE ticker IN (SELECT ticker FROM ticker_ref)
"""

CONFORM_TICKER_DIM_SQL = """
SELECT ticker, ticker_name, coalesce(source, 'Yahoo Finance') AS source, area FROM ticker_ref
"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'macro_obs' AS table_name, 'area+indicator_code+obs_date' AS column_name, 'pk' AS rule,
       CAST((SELECT count(*) FROM macro_obs) - (SELECT count(*) FROM (SELECT DISTINCT area, indicator_code, obs_date FROM macro_obs)) AS BIGINT) AS violations
UNION ALL SELECT 'macro_obs', 'area+indicator_code', 'fk',
       CAST((SELECT count(*) FROM macro_obs m WHERE NOT EXISTS (SELECT 1 FROM indicator_meta i WHERE i.area = m.area AND i.indicator_code = m.indicator_code)) AS BIGINT)
UNION ALL SELECT 'macro_obs', 'value', 'not_null', CAST((SELECT count(*) FROM macro_obs WHERE value IS NULL OR isnan(value)) AS BIGINT)
UNION ALL SELECT 'indicator_meta', 'indicator_code', 'max_len_20', CAST((SELECT count(*) FROM indicator_meta WHERE length(indicator_code) > 20) AS BIGINT)
UNION ALL SELECT 'indicator_meta', 'title', 'max_len_200', CAST((SELECT count(*) FROM indicator_meta WHERE length(title) > 200) AS BIGINT)
UNION ALL SELECT 'indicator_meta', 'frequency', 'max_len_30', CAST((SELECT count(*) FROM indicator_meta WHERE length(frequency) > 30) AS BIGINT)
UNION ALL SELECT 'indicator_meta', 'units', 'max_len_50', CAST((SELECT count(*) FROM indicator_meta WHERE length(units) > 50) AS BIGINT)
UNION ALL SELECT 'indicator_meta', 'seasonal_adjustment', 'max_len_40', CAST((SELECT count(*) FROM indicator_meta WHERE length(seasonal_adjustment) > 40) AS BIGINT)
UNION ALL SELECT 'price_bars', 'ticker+trade_date', 'pk',
       CAST((SELECT count(*) FROM price_bars) - (SELECT count(*) FROM (SELECT DISTINCT ticker, trade_date FROM price_bars)) AS BIGINT)
UNION ALL SELECT 'price_bars', 'ticker', 'fk', CAST((SELECT count(*) FROM price_bars WHERE ticker NOT IN (SELECT ticker FROM ticker_ref)) AS BIGINT)
UNION ALL SELECT 'ticker_ref', 'ticker', 'max_len_10', CAST((SELECT count(*) FROM ticker_ref WHERE length(ticker) > 10) AS BIGINT)
UNION ALL SELECT 'ticker_ref', 'ticker_name', 'max_len_100', CAST((SELECT count(*) FROM ticker_ref WHERE length(ticker_name) > 100) AS BIGINT)
UNION ALL SELECT 'ticker_ref', 'source', 'max_len_20', CAST((SELECT count(*) FROM ticker_ref WHERE length(source) > 20) AS BIGINT)
"""

UPSERT_OBSERVATIONS_SQL = f"""
WITH {_LOADED.strip()}
SELECT area, indicator_code, obs_date, value, batch_id FROM loaded
"""

PULL_RESTART_PLAN_SQL = """
SELECT request_kind, area, request_code, batch_id AS last_batch_id, run_id AS last_run_id,
       status AS last_status, started_at AS last_started_at
FROM pull_log
QUALIFY row_number() OVER (PARTITION BY request_kind, area, request_code ORDER BY started_at DESC, batch_id DESC) = 1
    AND status <> 'ok'
"""

PULL_RECONCILIATION_SQL = """
WITH obs AS (
  SELECT batch_id, count(*) AS rows_landed, sum(c) AS copies_landed
  FROM (SELECT area, indicator_code, obs_date, value, batch_id, pulled_at, count(*) AS c FROM macro_obs GROUP BY ALL)
  GROUP BY batch_id
),
px AS (
  SELECT batch_id, count(*) AS rows_landed, sum(c) AS copies_landed
  FROM (SELECT ticker, trade_date, open, high, low, close, adj_close, volume, batch_id, pulled_at, count(*) AS c FROM price_bars GROUP BY ALL)
  GROUP BY batch_id
)
SELECT p.batch_id, p.request_kind, p.status, p.rows_received,
       CAST(coalesce(CASE WHEN p.request_kind = 'series' THEN o.rows_landed WHEN p.request_kind = 'prices' THEN x.rows_landed END, 0) AS BIGINT) AS rows_landed,
       CAST(coalesce(CASE WHEN p.request_kind = 'series' THEN o.copies_landed WHEN p.request_kind = 'prices' THEN x.copies_landed END, 0) AS BIGINT) AS copies_landed,
       coalesce(p.rows_received = coalesce(CASE WHEN p.request_kind = 'series' THEN o.rows_landed WHEN p.request_kind = 'prices' THEN x.rows_landed END, 0), false) AS reconciled
FROM pull_log p LEFT JOIN obs o ON o.batch_id = p.batch_id LEFT JOIN px x ON x.batch_id = p.batch_id
"""

# --- profiles and snapshots ------------------------------------------------------------------

SERIES_PROFILE_SQL = f"""
WITH {_CURRENT.strip()},
prof AS (
  SELECT area, indicator_code, count(*) AS rows,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS nulls,
         min(obs_date) AS first_date, max(obs_date) AS last_date
  FROM current_obs GROUP BY ALL
)
SELECT area, indicator_code, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls,
       CAST(rows - nulls AS BIGINT) AS non_null, first_date, last_date,
       CAST(row_number() OVER (ORDER BY rows - nulls DESC, area COLLATE C, indicator_code COLLATE C) AS INTEGER) AS rank
FROM prof
"""

SERIES_HEAD_TAIL_SQL = f"""
WITH {_LOADED.strip()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, indicator_code ORDER BY obs_date) AS h,
            row_number() OVER (PARTITION BY area, indicator_code ORDER BY obs_date DESC) AS t
  FROM loaded
)
SELECT area, indicator_code, 'head' AS side, CAST(h AS INTEGER) AS position, obs_date, value FROM ranked WHERE h <= 3
UNION ALL
SELECT area, indicator_code, 'tail', CAST(t AS INTEGER), obs_date, value FROM ranked WHERE t <= 3
"""

OBSERVATIONS_IN_PERIOD_SQL = f"""
WITH {_LOADED.strip()}
SELECT area, indicator_code, obs_date, value FROM loaded
WHERE obs_date BETWEEN DATE '1990-01-01' AND DATE '2020-06-30'
"""

PRICE_PROFILE_SQL = """
WITH bars AS (
  SELECT * FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY pulled_at DESC, batch_id DESC) = 1
),
landed AS (SELECT ticker, count(*) AS landed_rows FROM price_bars GROUP BY ticker)
SELECT b.ticker, CAST(count(*) AS BIGINT) AS bars,
       CAST(count(*) FILTER (WHERE b.close IS NULL OR isnan(b.close)) AS BIGINT) AS missing_close,
       CAST(any_value(l.landed_rows) AS BIGINT) AS landed_rows,
       min(b.trade_date) AS first_date, max(b.trade_date) AS last_date,
       b.ticker IN (SELECT ticker FROM ticker_ref) AS registered
FROM bars b JOIN landed l USING (ticker) GROUP BY b.ticker
"""

LATEST_INDICATOR_VALUES_SQL = f"""
WITH {_LOADED.strip()}, {_META.strip()}
SELECT l.area, l.indicator_code, m.title AS indicator_name, l.obs_date, l.value
FROM loaded l JOIN meta m USING (area, indicator_code)
QUALIFY row_number() OVER (PARTITION BY l.area, l.indicator_code ORDER BY l.obs_date DESC) = 1
"""

_LAST_IN_MONTH = _LOADED + """,
lim AS (
  SELECT area, indicator_code, date_trunc('month', obs_date)::DATE AS month_date, obs_date, value
  FROM loaded
  QUALIFY row_number() OVER (PARTITION BY area, indicator_code, date_trunc('month', obs_date) ORDER BY obs_date DESC) = 1
)"""

LAST_IN_MONTH_SQL = f"""
WITH {_LAST_IN_MONTH.strip()}
SELECT area, indicator_code, month_date, obs_date, value FROM lim
"""

_LAGS = _LAST_IN_MONTH + ", " + _META.strip() + """,
tagged AS (
  SELECT lim.*, coalesce(lower(trim(m.frequency)) LIKE 'quarterly%', false) AS q
  FROM lim LEFT JOIN meta m USING (area, indicator_code)
),
lags AS (
  SELECT area, indicator_code, month_date, obs_date, value,
    CASE WHEN q THEN NULL ELSE lag(value, 1) OVER w END AS prev_1m_value,
    CASE WHEN q THEN lag(value, 1) OVER w ELSE lag(value, 3) OVER w END AS prev_3m_value,
    CASE WHEN q THEN lag(value, 4) OVER w ELSE lag(value, 12) OVER w END AS prev_12m_value,
    CASE WHEN q THEN lag(value, 12) OVER w ELSE lag(value, 36) OVER w END AS prev_36m_value,
    CASE WHEN q THEN lag(value, 20) OVER w ELSE lag(value, 60) OVER w END AS prev_60m_value,
    CASE WHEN q THEN lag(value, 40) OVER w ELSE lag(value, 120) OVER w END AS prev_120m_value
  FROM tagged
  WINDOW w AS (PARTITION BY area, indicator_code ORDER BY month_date)
)"""

HORIZON_LAGS_SQL = f"""
WITH {_LAGS.strip()}
SELECT area, indicator_code, month_date, value, prev_1m_value, prev_3m_value, prev_12m_value,
       prev_36m_value, prev_60m_value, prev_120m_value
FROM lags
"""

_CHANGE = _LAGS + """,
change AS (
  SELECT l.area, l.indicator_code, m.title AS indicator_name, l.obs_date, l.value AS current_value,
         l.prev_1m_value AS previous_1m_value, l.prev_3m_value AS previous_3m_value,
         l.prev_12m_value AS previous_12m_value, l.prev_36m_value AS previous_36m_value,
         l.prev_60m_value AS previous_60m_value, l.prev_120m_value AS previous_120m_value
  FROM lags l JOIN meta m USING (area, indicator_code)
  QUALIFY row_number() OVER (PARTITION BY l.area, l.indicator_code ORDER BY l.month_date DESC) = 1
)"""

INDICATOR_CHANGE_SQL = f"""
WITH {_CHANGE.strip()}
SELECT * FROM change
"""

HORIZON_CHANGES_SQL = f"""
WITH {_CHANGE.strip()},
long AS (
  SELECT area, indicator_code, 1 AS horizon_months, current_value, previous_1m_value AS previous_value FROM change
  UNION ALL SELECT area, indicator_code, 3, current_value, previous_3m_value FROM change
  UNION ALL SELECT area, indicator_code, 12, current_value, previous_12m_value FROM change
  UNION ALL SELECT area, indicator_code, 36, current_value, previous_36m_value FROM change
  UNION ALL SELECT area, indicator_code, 60, current_value, previous_60m_value FROM change
  UNION ALL SELECT area, indicator_code, 120, current_value, previous_120m_value FROM change
)
SELECT area, indicator_code, CAST(horizon_months AS INTEGER) AS horizon_months, current_value, previous_value,
       current_value - previous_value AS change
FROM long
"""

# --- regimes and event studies ------------------------------------------------------------

REGIME_TRANSITIONS_SQL = f"""
WITH {_EPISODES.strip()}
SELECT area, obs_date, state, previous_state FROM transitions
"""

CYCLE_EPISODES_SQL = f"""
WITH {_EPISODES.strip()}
SELECT area, episode_number, state, start_date, end_date, duration_months, is_ongoing FROM episodes
"""

CURRENT_REGIME_SQL = f"""
WITH {_EPISODES.strip()},
changes AS (
  SELECT * FROM flagged WHERE previous_state IS NOT NULL AND state <> previous_state
  QUALIFY row_number() OVER (PARTITION BY area ORDER BY obs_date DESC) = 1
),
counted AS (
  SELECT area, obs_date, state,
         (year(DATE '2026-12-15') * 12 + month(DATE '2026-12-15')) - (year(obs_date) * 12 + month(obs_date)) AS m0
  FROM changes
)
SELECT area, obs_date AS transition_date, state AS current_status,
       CAST(CASE WHEN CAST(obs_date + to_months(CAST(m0 AS INTEGER)) AS DATE) <= DATE '2026-12-15' THEN m0 ELSE m0 - 1 END AS INTEGER)
         AS months_since_transition
FROM counted
"""

EPISODE_DURATION_STATS_SQL = f"""
WITH {_EPISODES.strip()},
eras AS (SELECT * FROM (VALUES ('since_1945', DATE '1945-01-01'), ('since_1980', DATE '1980-01-01')) AS e(era, era_start))
SELECT e.area, r.era, e.state,
       CAST(count(*) FILTER (WHERE NOT e.is_ongoing) AS BIGINT) AS finished_episodes,
       avg(e.duration_months) FILTER (WHERE NOT e.is_ongoing) AS avg_months,
       CAST(max(e.duration_months) FILTER (WHERE e.is_ongoing) AS INTEGER) AS current_months
FROM episodes e JOIN eras r ON e.start_date >= r.era_start
GROUP BY e.area, r.era, e.state
"""

REGIME_OVERLAY_SQL = f"""
WITH {_EPISODES.strip()}, {_BARS.strip()}
SELECT p.ticker, p.trade_date, p.close, e.episode_number, e.state
FROM priced p
LEFT JOIN episodes e ON e.area = p.area AND e.start_date <= p.trade_date
                     AND (e.is_ongoing OR p.trade_date < e.end_date)
"""

_ANCHORS = _EPISODES + """,
series AS (SELECT DISTINCT area, indicator_code FROM loaded),
probes AS (SELECT e.area, e.episode_number, e.event_date, s.indicator_code FROM events e JOIN series s USING (area)),
anchors AS (
  SELECT p.area, p.episode_number, p.event_date, p.indicator_code, l.obs_date AS anchor_date, l.value AS anchor_value
  FROM probes p ASOF JOIN loaded l
    ON p.area = l.area AND p.indicator_code = l.indicator_code AND p.event_date >= l.obs_date
)"""

ASOF_ANCHOR_SQL = f"""
WITH {_ANCHORS.strip()}
SELECT area, episode_number, event_date, indicator_code, anchor_date, anchor_value FROM anchors
"""

_WINDOW = _EPISODES + """,
banded AS (
  SELECT e.area, e.episode_number, e.event_date, l.indicator_code, l.obs_date, l.value,
         CAST(l.obs_date - e.event_date AS INTEGER) AS days_from_event,
         CAST((year(l.obs_date) * 12 + month(l.obs_date)) - (year(e.event_date) * 12 + month(e.event_date)) AS INTEGER) AS months_from_event
  FROM events e JOIN loaded l ON l.area = e.area AND l.obs_date BETWEEN e.event_date - 365 AND e.event_date + 365
)"""

EVENT_WINDOW_SQL = f"""
WITH {_WINDOW.strip()}
SELECT * FROM banded
"""

MARKET_EVENT_STUDY_SQL = f"""
WITH {_EPISODES.strip()}, {_BARS.strip()},
px AS (SELECT area, ticker, trade_date, CAST(close AS DECIMAL(12,4)) AS price FROM priced),
probes AS (SELECT e.area, e.episode_number, e.event_date, t.ticker FROM events e JOIN (SELECT DISTINCT area, ticker FROM px) t USING (area)),
anchors AS (
  SELECT p.area, p.episode_number, p.event_date, p.ticker, x.price AS price_at_event
  FROM probes p ASOF JOIN px x ON p.area = x.area AND p.ticker = x.ticker AND p.event_date >= x.trade_date
),
rows AS (
  SELECT a.area, a.episode_number, a.event_date, a.ticker, x.trade_date,
         CAST(x.trade_date - a.event_date AS INTEGER) AS days_from_event, x.price, a.price_at_event,
         CAST(x.price * 10000 AS HUGEINT) AS pn, CAST(a.price_at_event * 10000 AS HUGEINT) AS an
  FROM anchors a JOIN px x ON x.area = a.area AND x.ticker = a.ticker
   AND x.trade_date BETWEEN a.event_date - 365 AND a.event_date + 365
)
SELECT area, episode_number, event_date, ticker, trade_date, days_from_event, price, price_at_event,
       CASE WHEN an = 0 THEN NULL ELSE
         CAST(sign(pn) * sign(an) * ((abs(pn) * 20000 + abs(an)) // (2 * abs(an))) AS DECIMAL(38,0)) / 100 END::DECIMAL(12,2)
         AS normalized_price
FROM rows
"""

_INDICATOR_STUDY = _ANCHORS + """,
study AS (
  SELECT e.area, e.episode_number, e.event_date, l.indicator_code, l.obs_date,
         CAST((year(l.obs_date) * 12 + month(l.obs_date)) - (year(e.event_date) * 12 + month(e.event_date)) AS INTEGER) AS months_from_event,
         CAST(l.value AS DECIMAL(14,4)) AS value, CAST(a.anchor_value AS DECIMAL(14,4)) AS value_at_event
  FROM events e
  JOIN loaded l ON l.area = e.area AND l.obs_date BETWEEN e.event_date - 365 AND e.event_date + 365
  JOIN anchors a ON a.area = e.area AND a.episode_number = e.episode_number AND a.indicator_code = l.indicator_code
  WHERE l.indicator_code IN (SELECT indicator_code FROM indicator_themes)
),
study_rows AS (SELECT * FROM study WHERE months_from_event BETWEEN -12 AND 12)"""

INDICATOR_EVENT_STUDY_SQL = f"""
WITH {_INDICATOR_STUDY.strip()}
SELECT area, episode_number, event_date, indicator_code, obs_date, months_from_event, value, value_at_event,
       CASE WHEN value_at_event = 0 THEN NULL ELSE
         CAST(sign(CAST(value * 10000 AS HUGEINT)) * sign(CAST(value_at_event * 10000 AS HUGEINT))
              * ((abs(CAST(value * 10000 AS HUGEINT)) * 20000 + abs(CAST(value_at_event * 10000 AS HUGEINT)))
                 // (2 * abs(CAST(value_at_event * 10000 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2)
         AS normalized_value
FROM study_rows
"""

INDICATOR_EVENT_STUDY_DIFF_SQL = f"""
WITH {_INDICATOR_STUDY.strip()}
SELECT area, episode_number, event_date, indicator_code, obs_date, months_from_event, value, value_at_event,
       CAST(value - value_at_event AS DECIMAL(15,4)) AS diff_from_event
FROM study_rows
"""

EVENT_STUDY_BY_THEME_SQL = f"""
WITH {_INDICATOR_STUDY.strip()}
SELECT t.theme, s.area, s.episode_number, s.event_date, s.indicator_code, s.obs_date, s.months_from_event,
       s.value, s.value_at_event, CAST(s.value - s.value_at_event AS DECIMAL(15,4)) AS diff_from_event
FROM study_rows s JOIN indicator_themes t USING (indicator_code)
WHERE t.theme = 'Credit Conditions'
"""

EVENT_STUDY_AVERAGE_PATH_SQL = f"""
WITH {_INDICATOR_STUDY.strip()}
SELECT area, indicator_code, months_from_event,
       CAST(count(DISTINCT episode_number) AS BIGINT) AS events, CAST(count(*) AS BIGINT) AS observations,
       avg(CAST(value - value_at_event AS DOUBLE)) AS mean_diff,
       min(CAST(value - value_at_event AS DOUBLE)) AS min_diff,
       max(CAST(value - value_at_event AS DOUBLE)) AS max_diff
FROM study_rows GROUP BY area, indicator_code, months_from_event
"""


def _market_average_path_sql() -> str:
    # Built from the market study SQL: average the rebased closes per ticker and day offset.
    inner = MARKET_EVENT_STUDY_SQL.strip()
    return f"""
WITH study AS ({inner})
SELECT area, ticker, days_from_event, CAST(count(DISTINCT episode_number) AS BIGINT) AS events,
       avg(CAST(normalized_price AS DOUBLE)) AS mean_normalized,
       min(CAST(normalized_price AS DOUBLE)) AS min_normalized,
       max(CAST(normalized_price AS DOUBLE)) AS max_normalized
FROM study GROUP BY area, ticker, days_from_event
"""


MARKET_EVENT_AVERAGE_PATH_SQL = _market_average_path_sql()


def _side_by_side_sql() -> str:
    # Built from the market study SQL: rank tickers per area and kind, keep the smallest symbol.
    inner = MARKET_EVENT_STUDY_SQL.strip()
    return f"""
WITH study AS ({inner}),
kinds AS (SELECT *, CASE WHEN suffix(ticker, 'V') THEN 'volatility' ELSE 'equity' END AS kind FROM study),
counted AS (SELECT area, kind, min(ticker COLLATE C) AS ticker FROM kinds GROUP BY area, kind),
used AS (SELECT k.* FROM kinds k JOIN counted c ON c.area = k.area AND c.kind = k.kind AND c.ticker = k.ticker)
SELECT area, episode_number, days_from_event,
       max(normalized_price) FILTER (WHERE kind = 'equity') AS equity_normalized,
       max(normalized_price) FILTER (WHERE kind = 'volatility') AS volatility_normalized
FROM used GROUP BY area, episode_number, days_from_event
"""


EVENT_STUDY_SIDE_BY_SIDE_SQL = _side_by_side_sql()

# --- panels, labels, folds ------------------------------------------------------------------------

PIVOT_WIDE_SQL = f"""
WITH {_LOADED.strip()}
SELECT area, obs_date,
  max(value) FILTER (WHERE indicator_code = 'CRSPRD') AS crsprd,
  max(value) FILTER (WHERE indicator_code = 'ACTIDX') AS actidx,
  max(value) FILTER (WHERE indicator_code = 'CLAIMS') AS claims,
  max(value) FILTER (WHERE indicator_code = 'CURV2S') AS curv2s,
  max(value) FILTER (WHERE indicator_code = 'PAYROLL') AS payroll,
  max(value) FILTER (WHERE indicator_code = 'INDPROD') AS indprod
FROM loaded WHERE indicator_code IN ('CRSPRD', 'ACTIDX', 'CLAIMS', 'CURV2S', 'PAYROLL', 'INDPROD')
GROUP BY area, obs_date
"""

RESAMPLE_MONTH_END_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, indicator_code, month_end, value FROM resampled
"""

MONTHLY_PANEL_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, indicator_code, month_end, value FROM panel
"""

THRESHOLD_FLAGS_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, month_end, trigger_flag, is_inverted FROM flags
"""

FORWARD_LABELS_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, month_end, CAST(horizon AS INTEGER) AS horizon, label FROM labels
"""

FORWARD_LABELS_PARTIAL_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, month_end,
  CAST(CASE WHEN count(trigger_flag) OVER w >= 1 THEN max(trigger_flag) OVER w END AS INTEGER) AS label
FROM flags
WINDOW w AS (PARTITION BY area ORDER BY month_end ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING)
"""

FEATURE_LABEL_PAIRS_SQL = f"""
WITH {_PANEL.strip()}
SELECT p.area, p.indicator_code, CAST(l.horizon AS INTEGER) AS horizon, p.month_end, p.value AS x, l.label
FROM panel p JOIN labels l USING (area, month_end)
WHERE p.value IS NOT NULL AND l.label IS NOT NULL
  AND p.indicator_code IN ('CURV2S', 'CURV3M', 'CLAIMS', 'SENTIX', 'ACTIDX', 'RGDPQ', 'CPIX', 'HSTART', 'PERMITS',
                           'CRSPRD', 'FINCOND', 'PAYROLL', 'INDPROD')
"""

MODEL_INPUT_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, month_end, crsprd, actidx, claims, is_inverted, payroll, indprod, label FROM model_input
"""

WALK_FORWARD_SPLITS_SQL = f"""
WITH {_PANEL.strip()},
folds AS (
  SELECT i.area, CAST(f.fold AS INTEGER) AS fold, i.month_end,
         CASE WHEN i.idx < i.n - (5 - f.fold) * (i.n // 6) THEN 'train'
              WHEN i.idx < i.n - (4 - f.fold) * (i.n // 6) THEN 'test' END AS role,
         i.label
  FROM indexed i CROSS JOIN range(5) AS f(fold)
  WHERE i.n >= 6
)
SELECT area, fold, month_end, role FROM folds WHERE role IS NOT NULL
"""

FOLD_DIAGNOSTICS_SQL = f"""
WITH {_PANEL.strip()},
folds AS (
  SELECT i.area, CAST(f.fold AS INTEGER) AS fold, i.month_end,
         CASE WHEN i.idx < i.n - (5 - f.fold) * (i.n // 6) THEN 'train'
              WHEN i.idx < i.n - (4 - f.fold) * (i.n // 6) THEN 'test' END AS role,
         i.label
  FROM indexed i CROSS JOIN range(5) AS f(fold)
  WHERE i.n >= 6
)
SELECT area, fold, role, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       min(month_end) AS first_month, max(month_end) AS last_month
FROM folds WHERE role IS NOT NULL GROUP BY area, fold, role
"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, month_end, role FROM holdout
"""

PANEL_MISSING_COUNTS_SQL = f"""
WITH {_LOADED.strip()},
m AS (SELECT area, indicator_code, year(obs_date) * 12 + month(obs_date) AS mi FROM loaded),
grid AS (SELECT area, max(mi) - min(mi) + 1 AS grid_months FROM m GROUP BY area),
have AS (SELECT area, indicator_code, count(DISTINCT mi) AS n FROM m GROUP BY ALL)
SELECT h.area, h.indicator_code, CAST(g.grid_months AS BIGINT) AS grid_months, CAST(g.grid_months - h.n AS BIGINT) AS missing_months
FROM have h JOIN grid g USING (area)
"""

PANEL_COMPLETE_SPAN_SQL = f"""
WITH {_PANEL.strip()},
core AS (
  SELECT * FROM panel WHERE indicator_code IN ('CURV2S', 'CURV3M', 'JOBRT', 'CLAIMS', 'SENTIX', 'ACTIDX', 'RGDPQ', 'CPIX',
                                                'RECFLG', 'TRIGRT', 'HSTART', 'PERMITS', 'CRSPRD', 'FINCOND', 'PAYROLL', 'INDPROD')
),
n_core AS (SELECT area, count(DISTINCT indicator_code) AS core_series FROM core GROUP BY area),
complete AS (
  SELECT c.area, c.month_end FROM core c JOIN n_core n USING (area)
  GROUP BY c.area, c.month_end, n.core_series HAVING count(c.value) = n.core_series
)
SELECT n.area, CAST(n.core_series AS INTEGER) AS core_series, CAST(count(c.month_end) AS BIGINT) AS complete_months,
       min(c.month_end) AS first_month, max(c.month_end) AS last_month
FROM n_core n LEFT JOIN complete c USING (area) GROUP BY n.area, n.core_series
"""

CLASS_BALANCE_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, label, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM labels WHERE horizon = 6 AND label IS NOT NULL GROUP BY area, label
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_PANEL.strip()},
stats AS (
  SELECT area,
    avg(crsprd) AS m1, CASE WHEN coalesce(stddev_pop(crsprd), 0) = 0 THEN 1 ELSE stddev_pop(crsprd) END AS s1,
    avg(actidx) AS m2, CASE WHEN coalesce(stddev_pop(actidx), 0) = 0 THEN 1 ELSE stddev_pop(actidx) END AS s2,
    avg(claims) AS m3, CASE WHEN coalesce(stddev_pop(claims), 0) = 0 THEN 1 ELSE stddev_pop(claims) END AS s3,
    avg(indprod) AS m4, CASE WHEN coalesce(stddev_pop(indprod), 0) = 0 THEN 1 ELSE stddev_pop(indprod) END AS s4
  FROM holdout WHERE role = 'train' GROUP BY area
)
SELECT h.area, h.month_end, h.role, (h.crsprd - s.m1) / s.s1 AS z_crsprd, (h.actidx - s.m2) / s.s2 AS z_actidx,
       (h.claims - s.m3) / s.s3 AS z_claims, (h.indprod - s.m4) / s.s4 AS z_indprod
FROM holdout h JOIN stats s USING (area)
"""

BALANCED_WEIGHTS_SQL = f"""
WITH {_PANEL.strip()},
c AS (
  SELECT area, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0
  FROM holdout WHERE role = 'train' GROUP BY area
)
SELECT h.area, h.month_end, h.label, c.n / (2.0 * CASE WHEN h.label = 1 THEN c.n1 ELSE c.n0 END) AS weight
FROM holdout h JOIN c USING (area)
WHERE h.role = 'train' AND c.n1 > 0 AND c.n0 > 0
"""

TARGET_RATE_BY_INVERSION_SQL = f"""
WITH {_PANEL.strip()}
SELECT area, is_inverted, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM model_input GROUP BY area, is_inverted
"""

_CV = _PANEL + """,
pairs AS (
  SELECT p.area, p.indicator_code, l.horizon, p.month_end, p.value AS x, l.label
  FROM panel p JOIN labels l USING (area, month_end)
  WHERE p.value IS NOT NULL AND l.label IS NOT NULL
    AND p.indicator_code IN ('CURV2S', 'CURV3M', 'CLAIMS', 'SENTIX', 'ACTIDX', 'RGDPQ', 'CPIX', 'HSTART', 'PERMITS',
                             'CRSPRD', 'FINCOND', 'PAYROLL', 'INDPROD')
),
pidx AS (
  SELECT *, row_number() OVER (PARTITION BY area, indicator_code, horizon ORDER BY month_end) - 1 AS idx,
            count(*) OVER (PARTITION BY area, indicator_code, horizon) AS n
  FROM pairs
),
pfold AS (
  SELECT p.*, f.fold,
         CASE WHEN p.idx < p.n - (5 - f.fold) * (p.n // 6) THEN 'train'
              WHEN p.idx < p.n - (4 - f.fold) * (p.n // 6) THEN 'test' END AS role
  FROM pidx p CROSS JOIN range(5) AS f(fold) WHERE p.n >= 6
),
dirs AS (
  SELECT area, indicator_code, horizon, fold,
         CASE WHEN avg(x) FILTER (WHERE label = 1) IS NULL OR avg(x) FILTER (WHERE label = 0) IS NULL THEN NULL
              ELSE sign(avg(x) FILTER (WHERE label = 1) - avg(x) FILTER (WHERE label = 0)) END AS sgn
  FROM pfold WHERE role = 'train' GROUP BY ALL
),
scored AS (
  SELECT t.area, t.indicator_code, t.horizon, t.fold, CASE WHEN d.sgn = 0 THEN 0.0 ELSE d.sgn * t.x END AS score, t.label
  FROM pfold t JOIN dirs d USING (area, indicator_code, horizon, fold)
  WHERE t.role = 'test' AND d.sgn IS NOT NULL
),
steps AS (
  SELECT area, indicator_code, horizon, fold, score, count(*) AS k, count(*) FILTER (WHERE label = 1) AS pos
  FROM scored GROUP BY ALL
),
cum AS (
  SELECT *, sum(k) OVER w AS sel, sum(pos) OVER w AS tp, sum(pos) OVER (PARTITION BY area, indicator_code, horizon, fold) AS P
  FROM steps
  WINDOW w AS (PARTITION BY area, indicator_code, horizon, fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ap AS (
  SELECT area, indicator_code, horizon, fold,
         sum(CASE WHEN P > 0 THEN pos / P * (tp / sel) ELSE 0 END) AS pr_auc
  FROM cum GROUP BY ALL
),
cv AS (
  SELECT d.area, d.indicator_code, CAST(d.horizon AS INTEGER) AS horizon, CAST(d.fold AS INTEGER) AS fold,
         CASE WHEN d.sgn IS NULL THEN NULL ELSE a.pr_auc END AS pr_auc
  FROM dirs d LEFT JOIN ap a USING (area, indicator_code, horizon, fold)
),
screened AS (
  SELECT area, indicator_code, horizon,
         CASE WHEN count(pr_auc) = 5 THEN avg(pr_auc) END AS mean_pr_auc,
         CASE WHEN count(pr_auc) = 5 THEN stddev_pop(pr_auc) END AS std_pr_auc,
         CASE WHEN count(pr_auc) = 5 THEN min(pr_auc) END AS min_pr_auc
  FROM cv GROUP BY area, indicator_code, horizon HAVING count(*) = 5
)"""

CROSS_VALIDATE_INDICATORS_SQL = f"""
WITH {_CV.strip()}
SELECT area, indicator_code, horizon, fold, pr_auc FROM cv
"""

SCREEN_INDICATORS_SQL = f"""
WITH {_CV.strip()}
SELECT area, indicator_code, horizon, mean_pr_auc, std_pr_auc, min_pr_auc,
       CAST(row_number() OVER (PARTITION BY area ORDER BY mean_pr_auc DESC NULLS LAST, indicator_code COLLATE C, horizon) AS INTEGER) AS rank
FROM screened
"""

STABILITY_RANKING_SQL = f"""
WITH {_CV.strip()}
SELECT area, indicator_code, horizon, mean_pr_auc, min_pr_auc, mean_pr_auc - min_pr_auc AS stability_gap,
       CAST(row_number() OVER (PARTITION BY area ORDER BY mean_pr_auc - min_pr_auc ASC NULLS LAST, indicator_code COLLATE C, horizon) AS INTEGER)
         AS stability_rank
FROM screened
"""

# --- streams (final state) ------------------------------------------------------------------------

STREAM_OBSERVATION_UPSERT_SQL = UPSERT_OBSERVATIONS_SQL

STREAM_LATEST_VALUES_SQL = f"""
WITH {_LOADED.strip()}
SELECT area, indicator_code, obs_date, value FROM loaded
QUALIFY row_number() OVER (PARTITION BY area, indicator_code ORDER BY obs_date DESC) = 1
"""

STREAM_TRIGGER_ONSETS_SQL = f"""
WITH {_LOADED.strip()},
t AS (
  SELECT area, obs_date, value, lag(value) OVER (PARTITION BY area ORDER BY obs_date) AS prev
  FROM loaded WHERE indicator_code = 'TRIGRT'
)
SELECT area, obs_date, value FROM t WHERE value >= 0.5 AND (prev IS NULL OR prev < 0.5)
"""

STREAM_RUN_SUMMARY_SQL = """
SELECT run_id, CAST(count(*) AS BIGINT) AS pulls,
       CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'running') AS BIGINT) AS running,
       CAST(sum(coalesce(rows_received, 0)) AS BIGINT) AS rows_received,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM pull_log GROUP BY run_id
"""


# --- event calendar, breadth, drawdowns, revisions ---------------------------------------------------

MARKET_EVENT_STUDY_MANY_EVENTS_SQL = f"""
WITH {_BARS.strip()},
px AS (SELECT area, ticker, trade_date, TRY_CAST(close AS DECIMAL(12,4)) AS price FROM priced),
probes AS (
  SELECT e.event_id, e.area, e.event_date, t.ticker
  FROM market_events e JOIN (SELECT DISTINCT area, ticker FROM px) t USING (area) WHERE e.event_date IS NOT NULL
),
rows AS (
  SELECT p.event_id, p.area, p.event_date, p.ticker, x.trade_date, x.price, a.price AS price_at_event,
         CAST(x.price * 10000 AS HUGEINT) AS pn, CAST(a.price * 10000 AS HUGEINT) AS an
  FROM probes p
  ASOF JOIN px a ON p.area = a.area AND p.ticker = a.ticker AND p.event_date >= a.trade_date
  JOIN px x ON x.area = p.area AND x.ticker = p.ticker AND x.trade_date BETWEEN p.event_date - 365 AND p.event_date + 365
)
SELECT event_id, area, event_date, ticker, trade_date, CAST(trade_date - event_date AS INTEGER) AS days_from_event,
       price, price_at_event,
       CASE WHEN an = 0 THEN NULL ELSE
         TRY_CAST(CAST(sign(pn) * sign(an) * ((abs(pn) * 20000 + abs(an)) // (2 * abs(an))) AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END
         AS normalized_price
FROM rows
"""

RECESSION_BREADTH_SQL = f"""
WITH {_EPISODES.strip()},
months AS (
  SELECT CAST(m AS DATE) AS month_date
  FROM generate_series((SELECT date_trunc('month', min(start_date)) FROM episodes), DATE '2026-12-01', INTERVAL 1 MONTH) AS g(m)
)
SELECT m.month_date, count(*) FILTER (WHERE e.area <> 'NATL') AS areas,
       CAST(coalesce(sum(e.state) FILTER (WHERE e.area <> 'NATL'), 0) AS BIGINT) AS in_recession,
       CAST(in_recession AS DOUBLE) / areas AS share, max(e.state) FILTER (WHERE e.area = 'NATL') AS national_state
FROM months m JOIN episodes e ON e.start_date <= m.month_date AND m.month_date < e.end_date
GROUP BY m.month_date HAVING count(*) FILTER (WHERE e.area <> 'NATL') > 0
"""

RECESSION_DRAWDOWNS_SQL = f"""
WITH study AS ({MARKET_EVENT_STUDY_SQL.strip()}),
path AS (SELECT * FROM study WHERE days_from_event BETWEEN 0 AND 365 AND normalized_price IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area, episode_number, ticker ORDER BY normalized_price, days_from_event) AS lowest,
         row_number() OVER (PARTITION BY area, episode_number, ticker ORDER BY normalized_price DESC, days_from_event) AS highest
  FROM path
)
SELECT l.area, l.episode_number, l.event_date, l.ticker, l.normalized_price AS low, l.days_from_event AS low_day,
       h.normalized_price AS high, h.days_from_event AS high_day,
       CASE WHEN l.normalized_price < 100 THEN
         (SELECT min(p.days_from_event) FROM path p
          WHERE p.area = l.area AND p.episode_number = l.episode_number AND p.ticker = l.ticker
            AND p.days_from_event > l.days_from_event AND p.normalized_price >= 100) END AS recovery_day
FROM ranked l JOIN ranked h ON l.area = h.area AND l.episode_number = h.episode_number AND l.ticker = h.ticker
WHERE l.lowest = 1 AND h.highest = 1
"""

REVISION_REPORT_SQL = f"""
WITH {_LOADED.strip()},
firsts AS (
  SELECT area, indicator_code, obs_date, value AS first_value FROM macro_obs WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY area, indicator_code, obs_date ORDER BY pulled_at, batch_id) = 1
),
both_values AS (SELECT *, value <> first_value AS changed, abs(value - first_value) AS moved FROM loaded JOIN firsts USING (area, indicator_code, obs_date))
SELECT area, indicator_code, count(*) AS observations, count(*) FILTER (WHERE changed) AS revised,
       avg(moved) FILTER (WHERE changed) AS mean_abs_revision, max(moved) FILTER (WHERE changed) AS max_abs_revision,
       max(obs_date) FILTER (WHERE changed) AS last_revised_date
FROM both_values GROUP BY area, indicator_code
"""

INDICATOR_IN_HISTORY_SQL = f"""
WITH fact AS ({INGEST_OBSERVATIONS_SQL.strip()}),
newest AS (SELECT * FROM fact QUALIFY row_number() OVER (PARTITION BY area, indicator_code ORDER BY obs_date DESC) = 1)
SELECT n.area, n.indicator_code, n.obs_date, n.value, count(*) AS observations,
       count(*) FILTER (WHERE f.value <= n.value) / count(*) AS percentile,
       max(f.obs_date) FILTER (WHERE f.obs_date < n.obs_date AND f.value >= n.value) AS high_since,
       max(f.obs_date) FILTER (WHERE f.obs_date < n.obs_date AND f.value <= n.value) AS low_since
FROM newest n JOIN fact f ON f.area = n.area AND f.indicator_code = n.indicator_code
GROUP BY n.area, n.indicator_code, n.obs_date, n.value
"""

RETURNS_BY_REGIME_SQL = f"""
WITH {_EPISODES.strip()},
fact AS ({INGEST_PRICES_SQL.strip()}),
closes AS (
  SELECT ticker, trade_date, CAST(close AS DOUBLE) AS close,
         lag(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous
  FROM fact WHERE close IS NOT NULL
),
returns AS (
  SELECT r.area, c.ticker, e.state, c.trade_date, c.close / c.previous - 1 AS r
  FROM closes c JOIN ticker_ref r ON r.ticker = c.ticker
  JOIN episodes e ON e.area = r.area AND e.start_date <= c.trade_date AND (c.trade_date < e.end_date OR e.is_ongoing)
  WHERE c.previous <> 0
)
SELECT area, ticker, state, count(*) AS returns, avg(r) AS mean_return, stddev_pop(r) AS volatility, min(r) AS worst_return,
       first(trade_date ORDER BY r, trade_date) AS worst_date
FROM returns GROUP BY area, ticker, state
"""

SIGNAL_LEAD_TIMES_SQL = f"""
WITH starts AS ({CYCLE_EPISODES_SQL.strip()}),
flags AS ({THRESHOLD_FLAGS_SQL.strip()}),
series AS (SELECT DISTINCT area, indicator_code FROM ({MONTHLY_PANEL_SQL.strip()})),
signals AS (
  SELECT area, month_end, 'inversion' AS signal, is_inverted AS flag FROM flags
  WHERE area IN (SELECT area FROM series WHERE indicator_code = 'CURV2S')
  UNION ALL
  SELECT area, month_end, 'trigger', trigger_flag FROM flags WHERE area IN (SELECT area FROM series WHERE indicator_code = 'TRIGRT')
),
leads AS (
  SELECT e.area, e.episode_number, e.start_date AS event_date, s.signal, s.flag,
         CAST(date_diff('month', date_trunc('month', s.month_end), date_trunc('month', e.start_date)) AS INTEGER) AS lead
  FROM starts e JOIN signals s ON s.area = e.area WHERE e.state = 1
)
SELECT area, episode_number, event_date, signal, CAST(count(*) AS INTEGER) AS window_months,
       CAST(count(*) FILTER (WHERE flag = 1) AS INTEGER) AS signal_months,
       max(lead) FILTER (WHERE flag = 1) AS first_lead, min(lead) FILTER (WHERE flag = 1) AS last_lead
FROM leads WHERE lead BETWEEN 1 AND 24 GROUP BY area, episode_number, event_date, signal
"""


def _fact_before(cutoff: str) -> str:
    """The observation fact table from what had been delivered before a time."""
    return f"""
  SELECT area, indicator_code, obs_date, CAST(value AS DECIMAL(14,4)) AS value FROM (
    SELECT * FROM macro_obs WHERE pulled_at < {cutoff}
    QUALIFY row_number() OVER (PARTITION BY area, indicator_code, obs_date ORDER BY pulled_at DESC, batch_id DESC) = 1)
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND (area, indicator_code) IN (SELECT (area, indicator_code) FROM indicator_meta WHERE pulled_at < {cutoff})"""


WAREHOUSE_CHANGES_SQL = f"""
WITH before AS ({_fact_before("TIMESTAMPTZ '2026-12-10 00:00:00+00'")}),
now_loaded AS ({_fact_before("TIMESTAMPTZ '9999-01-01 00:00:00+00'")})
SELECT area, indicator_code, obs_date,
       CASE WHEN b.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value AS old_value, n.value AS new_value
FROM before b FULL JOIN now_loaded n USING (area, indicator_code, obs_date)
WHERE b.value IS DISTINCT FROM n.value
"""

SCREENING_BY_THEME_SQL = f"""
WITH {_CV.strip()},
themed AS (
  SELECT cv.*, t.theme, count(*) FILTER (WHERE pr_auc IS NULL) OVER (PARTITION BY area, cv.indicator_code, horizon) = 0 AS complete
  FROM cv JOIN (SELECT DISTINCT * FROM indicator_themes) t ON t.indicator_code = cv.indicator_code
),
summary AS (
  SELECT area, theme, horizon, count(DISTINCT indicator_code) AS indicators,
         count(DISTINCT indicator_code) FILTER (WHERE complete) AS scored,
         avg(pr_auc) FILTER (WHERE complete) AS mean_pr_auc, stddev_pop(pr_auc) FILTER (WHERE complete) AS std_pr_auc,
         min(pr_auc) FILTER (WHERE complete) AS min_pr_auc
  FROM themed GROUP BY area, theme, horizon
)
SELECT *, CAST(row_number() OVER (PARTITION BY area, horizon ORDER BY round(mean_pr_auc, 9) DESC NULLS LAST, theme COLLATE C) AS INTEGER) AS rank
FROM summary
"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every job whose result SQL can state exactly."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value.strip()
    return out
