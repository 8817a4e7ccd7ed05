"""SQL oracles (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant computes the same rows as the job of the same name in
:mod:`cardwatch.plans.jobs`, over tables registered as views under their
table names. Tests run both and compare; the SQL is written independently of
the Spark plans (window functions and ``GROUP BY`` where the jobs use
profiles and two-level scans).
"""

NORMAL_HISTORY_SQL = """
SELECT card_id, user_id, location_1, location_2, amount, card_limit, transaction_time, anomaly_flag
FROM card_history
WHERE anomaly_flag = 'N'
"""

HISTORY_FLAG_MIX_SQL = """
SELECT card_id,
       count(*) AS rows,
       count(*) FILTER (WHERE anomaly_flag = 'N') AS normal_rows,
       count(*) FILTER (WHERE anomaly_flag = 'Y') AS anomalous_rows,
       count(*) FILTER (WHERE anomaly_flag IS NULL OR anomaly_flag NOT IN ('N', 'Y')) AS other_rows,
       min(transaction_time) AS first_time,
       max(transaction_time) AS last_time
FROM card_history
GROUP BY card_id
"""

CARD_PROFILE_SQL = """
WITH n AS (SELECT * FROM card_history WHERE anomaly_flag = 'N'),
agg AS (
  -- exact sums in the columns' own units, divided once in double
  SELECT card_id,
         count(*) AS normal_rows,
         (sum(amount) * 100)::BIGINT::DOUBLE / (count(amount) * 100)::DOUBLE AS avg_amount,
         (sum(location_1) * 1000000)::BIGINT::DOUBLE / (count(location_1) * 1000000)::DOUBLE AS avg_loc1,
         (sum(location_2) * 1000000)::BIGINT::DOUBLE / (count(location_2) * 1000000)::DOUBLE AS avg_loc2,
         CASE WHEN count(transaction_time) >= 2
              THEN ((max(transaction_time) - min(transaction_time)) * 10000)::BIGINT::DOUBLE
                   / ((count(transaction_time) - 1) * 10000)::DOUBLE
              ELSE 0 END AS avg_time
  FROM n GROUP BY card_id
),
latest AS (
  SELECT card_id, coalesce(card_limit, 0) AS last_limit
  FROM (SELECT card_id, card_limit,
               row_number() OVER (PARTITION BY card_id ORDER BY transaction_time DESC NULLS FIRST) AS rn
        FROM n) WHERE rn = 1
),
cards AS (SELECT DISTINCT card_id FROM card_history)
SELECT c.card_id,
       coalesce(a.normal_rows, 0) AS normal_rows,
       coalesce(a.avg_amount, 0) AS avg_amount,
       coalesce(a.avg_loc1, 0) AS avg_loc1,
       coalesce(a.avg_loc2, 0) AS avg_loc2,
       coalesce(a.avg_time, 0) AS avg_time,
       coalesce(l.last_limit, 0) AS last_limit
FROM cards c LEFT JOIN agg a USING (card_id) LEFT JOIN latest l USING (card_id)
"""

LATEST_LIMIT_SQL = """
SELECT card_id, transaction_time AS last_time, coalesce(card_limit, 0) AS last_limit
FROM (SELECT card_id, card_limit, transaction_time,
             row_number() OVER (PARTITION BY card_id ORDER BY transaction_time DESC NULLS FIRST) AS rn
      FROM card_history WHERE anomaly_flag = 'N')
WHERE rn = 1
"""

HISTORY_GAPS_SQL = """
SELECT card_id, transaction_time, prev_time, (transaction_time - prev_time)::DECIMAL(18,4) AS gap_ms
FROM (SELECT card_id, transaction_time,
             lag(transaction_time) OVER (PARTITION BY card_id ORDER BY transaction_time) AS prev_time
      FROM card_history WHERE anomaly_flag = 'N' AND transaction_time IS NOT NULL)
WHERE prev_time IS NOT NULL
"""

DAILY_CARD_SUMMARY_SQL = """
SELECT card_id,
       (DATE '1970-01-01' + CAST(floor(transaction_time / 86400000) AS INTEGER)) AS day,
       count(*) AS normal_rows,
       sum(amount) AS amount_sum,
       count(amount) AS amount_rows,
       sum(location_1) FILTER (WHERE location_1 IS NOT NULL AND location_2 IS NOT NULL) AS loc1_sum,
       sum(location_2) FILTER (WHERE location_1 IS NOT NULL AND location_2 IS NOT NULL) AS loc2_sum,
       count(*) FILTER (WHERE location_1 IS NOT NULL AND location_2 IS NOT NULL) AS loc_rows,
       min(transaction_time) AS min_time,
       max(transaction_time) AS max_time
FROM card_history
WHERE anomaly_flag = 'N' AND transaction_time IS NOT NULL
GROUP BY 1, 2
"""
