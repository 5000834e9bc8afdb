"""DuckDB statements of what the claims jobs return, used to test them."""

from __future__ import annotations

from coverwise.plans.roster_sql import CLEAN_EMPLOYEES_SQL, strip_sql

_STAGED = "(SELECT DISTINCT * FROM claims)"
_CO = strip_sql("company_ein")

VALIDATE_CLAIMS_SQL = f"""
WITH s AS (SELECT * FROM {_STAGED}), r AS (
  SELECT claim_id, ingested_at, 'missing_company' AS rule FROM s WHERE company_ein IS NULL OR {_CO} = ''
  UNION ALL SELECT claim_id, ingested_at, 'missing_date' FROM s WHERE service_date IS NULL
  UNION ALL SELECT claim_id, ingested_at, 'date_out_of_range' FROM s
      WHERE service_date < DATE '2000-01-01' OR service_date > CAST(ingested_at AS DATE)
  UNION ALL SELECT claim_id, ingested_at, 'missing_amount' FROM s WHERE amount IS NULL
  UNION ALL SELECT claim_id, ingested_at, 'unknown_type' FROM s
      WHERE claim_type IS NULL OR lower({strip_sql('claim_type')}) NOT IN
            ('medical', 'pharmacy', 'dental', 'vision', 'behavioral')
) SELECT * FROM r
"""

CLAIM_AMOUNT_OUTLIERS_SQL = f"""
WITH s AS (SELECT *, {_CO} AS company FROM {_STAGED} WHERE amount > 0 AND {_CO} <> ''),
st AS (SELECT company, COUNT(*) AS n, AVG(CAST(amount AS DOUBLE)) AS m, STDDEV_POP(CAST(amount AS DOUBLE)) AS sd
       FROM s GROUP BY company)
SELECT s.claim_id, s.ingested_at, s.company AS company_ein, s.amount, st.m AS company_mean, st.sd AS company_sd
FROM s JOIN st USING (company) WHERE st.n >= 30 AND CAST(s.amount AS DOUBLE) > st.m + 3 * st.sd
"""

DUPLICATE_CLAIMS_REPORT_SQL = """
SELECT claim_id, COUNT(*) AS deliveries,
       COUNT(DISTINCT {'a': claim_id, 'b': company_ein, 'c': service_date, 'd': amount, 'e': claim_type, 'f': ingested_at}) AS versions,
       MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at,
       COUNT(DISTINCT amount) + MAX(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 AS amounts_differ
FROM claims GROUP BY claim_id HAVING COUNT(*) > 1
"""

UPSERT_CLAIMS_SQL = """
SELECT claim_id, company_ein, service_date, amount, claim_type, ingested_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY ingested_at DESC) AS rn FROM claims
) WHERE rn = 1
"""

INCREMENTAL_CLAIMS_SQL = """
SELECT * FROM claims WHERE ingested_at > (
  SELECT CAST(last_ts AS TIMESTAMP) FROM load_marks WHERE source = 'claims')
"""

LATE_CLAIMS_SQL = f"""
SELECT claim_id, ingested_at, company_ein, service_date,
       CAST(CAST(ingested_at AS DATE) - service_date AS BIGINT) AS lag_days
FROM {_STAGED} WHERE service_date IS NOT NULL AND CAST(ingested_at AS DATE) - service_date > 30
"""

DAILY_CLAIM_COST_SQL = """
SELECT company_ein, service_date, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims WHERE service_date IS NOT NULL GROUP BY company_ein, service_date
"""

MONTHLY_CLAIMS_BY_TYPE_SQL = f"""
WITH s AS (
  SELECT company_ein, CAST(date_trunc('month', service_date) AS DATE) AS month,
         upper(substr({strip_sql('claim_type')}, 1, 1)) || lower(substr({strip_sql('claim_type')}, 2)) AS claim_type,
         amount
  FROM {_STAGED} WHERE service_date IS NOT NULL
)
SELECT company_ein, month, claim_type, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM s GROUP BY company_ein, month, claim_type
"""

TOP_COST_COMPANIES_SQL = f"""
WITH t AS (
  SELECT CAST(year(service_date) AS INTEGER) AS year, company_ein, SUM(amount) AS total_amount
  FROM {_STAGED} WHERE service_date IS NOT NULL AND company_ein IS NOT NULL
  GROUP BY 1, 2 HAVING SUM(amount) IS NOT NULL
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_amount DESC, company_ein) AS INTEGER) AS rank FROM t
)
SELECT year, rank, company_ein, CAST(total_amount AS DECIMAL(28,2)) AS total_amount FROM r WHERE rank <= 10
"""

COMPANY_CLAIM_SUMMARY_SQL = f"""
SELECT {_CO} AS company_ein, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount,
       MIN(service_date) AS first_service_date, MAX(service_date) AS last_service_date,
       COUNT(DISTINCT service_date) AS service_days, COUNT(*) FILTER (WHERE amount < 0) AS reversals
FROM {_STAGED} WHERE {_CO} <> '' GROUP BY 1
"""

CLAIMS_FRESHNESS_SQL = """
WITH t AS (SELECT TIMESTAMP '2025-06-30 00:00:00' AS a),
c AS (SELECT 'claims' AS source, MAX(ingested_at) FILTER (WHERE ingested_at <= (SELECT a FROM t)) AS latest_arrival,
             COUNT(*) FILTER (WHERE ingested_at > (SELECT a FROM t) - INTERVAL 24 HOUR AND ingested_at <= (SELECT a FROM t)) AS rows_last_day
      FROM claims),
e AS (SELECT 'employees' AS source, MAX(updated_at) FILTER (WHERE updated_at <= (SELECT a FROM t)) AS latest_arrival,
             COUNT(*) FILTER (WHERE updated_at > (SELECT a FROM t) - INTERVAL 24 HOUR AND updated_at <= (SELECT a FROM t)) AS rows_last_day
      FROM employees),
u AS (SELECT * FROM c UNION ALL SELECT * FROM e)
SELECT source, latest_arrival, rows_last_day,
       epoch_us((SELECT a FROM t) - latest_arrival) / 3.6e9 AS lag_hours,
       COALESCE(epoch_us((SELECT a FROM t) - latest_arrival) / 3.6e9 > 24, true) AS stale
FROM u
"""

DAILY_VOLUME_CHANGE_SQL = """
WITH c AS (SELECT CAST(ingested_at AS DATE) AS d, COUNT(*) AS n FROM claims GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
x AS (SELECT cal.d, COALESCE(c.n, 0) AS rows FROM cal LEFT JOIN c USING (d)),
y AS (SELECT d, rows, COALESCE(LAG(rows) OVER (ORDER BY d), 0) AS prev_rows FROM x)
SELECT d AS arrival_date, rows, prev_rows,
       CASE WHEN prev_rows <> 0 THEN (rows - prev_rows) * 100.0 / prev_rows END AS change_pct,
       prev_rows >= 100 AND (rows > 2 * prev_rows OR 2 * rows < prev_rows) AS alert
FROM y
"""

CLAIM_AMOUNT_DRIFT_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', service_date) AS DATE) AS month,
         CASE WHEN amount <= 50 THEN 0 WHEN amount <= 100 THEN 1 WHEN amount <= 250 THEN 2
              WHEN amount <= 500 THEN 3 WHEN amount <= 1000 THEN 4 WHEN amount <= 2500 THEN 5
              WHEN amount <= 5000 THEN 6 WHEN amount <= 10000 THEN 7 ELSE 8 END AS b
  FROM {_STAGED} WHERE amount > 0 AND service_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
), m AS (SELECT month, COUNT(*) AS claims FROM s GROUP BY month),
g AS (SELECT m.month, m.claims, bins.b FROM m CROSS JOIN (SELECT unnest(range(9)) AS b) bins),
p AS (
  SELECT g.month, g.claims, g.b,
         GREATEST(COALESCE(COUNT(s.b), 0) / g.claims, 0.0001) AS p
  FROM g LEFT JOIN s ON s.month = g.month AND s.b = g.b GROUP BY g.month, g.claims, g.b
), j AS (
  SELECT a.month, a.claims, SUM((a.p - q.p) * ln(a.p / q.p)) AS psi, COUNT(q.p) AS nq
  FROM p a LEFT JOIN p q ON q.month = a.month - INTERVAL 1 MONTH AND q.b = a.b
  GROUP BY a.month, a.claims
)
SELECT month, claims, CASE WHEN nq = 9 THEN psi END AS psi, CASE WHEN nq = 9 THEN psi > 0.2 END AS drift FROM j
"""

CLAIM_COST_PER_EMPLOYEE_SQL = f"""
WITH c AS (
  SELECT {_CO} AS company, CAST(year(service_date) AS INTEGER) AS year, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
  FROM {_STAGED} WHERE {_CO} <> '' AND service_date IS NOT NULL AND year(service_date) BETWEEN 2021 AND 2024
  GROUP BY 1, 2
), e AS (
  SELECT {strip_sql('company_ein')} AS company, employee_id, start_date FROM ({CLEAN_EMPLOYEES_SQL})
  WHERE {strip_sql('company_ein')} <> '' AND start_date IS NOT NULL
), n AS (
  SELECT c.company, c.year, COUNT(DISTINCT e.employee_id) AS employees
  FROM c LEFT JOIN e ON e.company = c.company AND e.start_date <= make_date(c.year, 12, 31)
  GROUP BY c.company, c.year
)
SELECT c.company AS company_ein, c.year, c.total_amount, n.employees,
       CASE WHEN n.employees > 0 THEN CAST(c.total_amount AS DOUBLE) / n.employees END AS cost_per_employee
FROM c JOIN n USING (company, year)
"""

WRITE_CLAIMS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', service_date) AS DATE) AS month, COUNT(*) AS rows
FROM {_STAGED} GROUP BY 1
"""

APPROX_TOP_CLAIM_COMPANIES_EXACT_SQL = """
SELECT company_ein, COUNT(*) AS approx_claims FROM claims WHERE company_ein IS NOT NULL
GROUP BY company_ein ORDER BY approx_claims DESC, company_ein LIMIT 20
"""

# Daily claim cost of the days that the backfill replaces.
BACKFILL_CLAIM_DAYS_SQL = """
SELECT company_ein, service_date, COUNT(*) AS claims, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims WHERE service_date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
GROUP BY company_ein, service_date
"""

# Months are numbered from 2021-01 (0) to 2024-12 (47); known(m, k) looks at what had arrived k months after m.
EXPECTED_CLAIM_COST_SQL = """
WITH c AS (
  SELECT DISTINCT claim_id, ingested_at, amount, datediff('month', DATE '2021-01-01', service_date) AS m,
         datediff('month', DATE '2021-01-01', ingested_at::DATE) AS a FROM claims
), latest AS (
  SELECT cutoff, m, amount, row_number() OVER (PARTITION BY cutoff, claim_id ORDER BY ingested_at DESC) AS r
  FROM c JOIN range(48) t(cutoff) ON a <= cutoff
), sums AS (SELECT cutoff, m, sum(amount) AS s FROM latest WHERE r = 1 GROUP BY 1, 2),
known AS (
  SELECT a.m, k, coalesce(s, 0) AS s
  FROM (SELECT m, k FROM range(48) x(m), range(48) y(k) WHERE m + k < 48) a LEFT JOIN sums ON sums.m = a.m AND cutoff = a.m + k
), factors AS (
  SELECT a.k, CASE WHEN sum(a.s) > 0 THEN sum(b.s)::DOUBLE / sum(a.s)::DOUBLE ELSE 1 END AS f
  FROM known a JOIN known b ON a.m = b.m AND b.k = a.k + 1 GROUP BY 1
), grown AS (SELECT m, s, coalesce((SELECT product(f) FROM factors WHERE factors.k >= 47 - known.m), 1) AS growth FROM known WHERE k = 47 - m)
SELECT (DATE '2021-01-01' + to_months(m::INTEGER))::DATE AS service_month, s AS known_amount, growth, s::DOUBLE * growth AS expected_amount FROM grown
"""
