"""DuckDB statements of what the plan-interval jobs return, used to test them."""

from __future__ import annotations

from coverwise.plans.roster_sql import CLEAN_EMPLOYEES_SQL, strip_sql

_STAGED = "(SELECT DISTINCT * FROM plans)"


def _norm_sql(x: str) -> str:
    """Carrier spelling rule: collapse white space, capitalise each piece."""
    collapsed = strip_sql(f"regexp_replace({x}, '{_WS_RUN}', ' ', 'g')")
    return (f"array_to_string(list_transform(string_split({collapsed}, ' '), "
            f"lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), ' ')")


_WS_RUN = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

VALIDATE_PLAN_INTERVALS_SQL = f"""
WITH s AS (SELECT * FROM {_STAGED})
SELECT *, 'missing_company' AS rule FROM s WHERE company_ein IS NULL OR {strip_sql('company_ein')} = ''
UNION ALL SELECT *, 'missing_start' FROM s WHERE start_date IS NULL
UNION ALL SELECT *, 'end_before_start' FROM s WHERE end_date < start_date
UNION ALL SELECT *, 'unknown_plan_type' FROM s
    WHERE plan_type IS NULL OR lower({strip_sql('plan_type')}) NOT IN ('medical', 'dental', 'vision', 'life', 'disability')
UNION ALL SELECT *, 'missing_carrier' FROM s WHERE carrier_name IS NULL OR {strip_sql('carrier_name')} = ''
"""

NORMALIZE_CARRIER_NAMES_SQL = f"""
SELECT carrier_name, {_norm_sql('carrier_name')} AS carrier_norm, COUNT(*) AS plans
FROM plans WHERE carrier_name IS NOT NULL GROUP BY carrier_name
"""

PLAN_OVERLAPS_SQL = f"""
WITH s AS (
  SELECT *, {_norm_sql('carrier_name')} AS cn FROM {_STAGED}
  WHERE company_ein IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND end_date >= start_date AND carrier_name IS NOT NULL
)
SELECT a.company_ein, a.plan_type, a.cn AS carrier_a, b.cn AS carrier_b,
       GREATEST(a.start_date, b.start_date) AS overlap_start, LEAST(a.end_date, b.end_date) AS overlap_end
FROM s a JOIN s b ON a.company_ein = b.company_ein AND a.plan_type = b.plan_type
 AND a.cn < b.cn AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

CARRIER_SWITCHES_SQL = f"""
WITH s AS (
  SELECT company_ein, {_norm_sql('carrier_name')} AS cn,
         LAG({_norm_sql('carrier_name')}) OVER (PARTITION BY company_ein, plan_type
             ORDER BY start_date NULLS LAST, end_date NULLS LAST, carrier_name NULLS LAST) AS pn
  FROM {_STAGED} WHERE company_ein IS NOT NULL AND start_date IS NOT NULL
)
SELECT pn AS from_carrier, cn AS to_carrier, COUNT(*) AS switches, COUNT(DISTINCT company_ein) AS companies
FROM s WHERE pn IS NOT NULL AND cn IS NOT NULL AND pn <> cn GROUP BY 1, 2
"""

COVERED_DAYS_BY_PLAN_TYPE_SQL = """
WITH p AS (SELECT * FROM plans WHERE company_ein IS NOT NULL AND start_date IS NOT NULL),
d AS (
  SELECT DISTINCT company_ein, plan_type, CAST(unnest(generate_series(
      GREATEST(start_date, DATE '2021-01-01'),
      LEAST(COALESCE(end_date, DATE '2024-12-31'), DATE '2024-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM p WHERE GREATEST(start_date, DATE '2021-01-01') <= LEAST(COALESCE(end_date, DATE '2024-12-31'), DATE '2024-12-31')
), g AS (SELECT DISTINCT company_ein, plan_type FROM p),
c AS (SELECT company_ein, plan_type, COUNT(*) AS covered FROM d GROUP BY 1, 2)
SELECT g.company_ein, g.plan_type, COALESCE(c.covered, 0) AS covered_days,
       1461 - COALESCE(c.covered, 0) AS uncovered_days
FROM g LEFT JOIN c ON c.company_ein = g.company_ein AND c.plan_type = g.plan_type
"""

CLAIMS_WITHOUT_COVERAGE_SQL = f"""
WITH c AS (
  SELECT *, {strip_sql('company_ein')} AS co,
         CASE WHEN lower({strip_sql('claim_type')}) IN ('pharmacy', 'behavioral') THEN 'medical'
              ELSE lower({strip_sql('claim_type')}) END AS need
  FROM (SELECT DISTINCT * FROM claims)
  WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND claim_type IS NOT NULL
), p AS (
  SELECT {strip_sql('company_ein')} AS co, lower({strip_sql('plan_type')}) AS t, start_date, end_date
  FROM plans WHERE start_date IS NOT NULL AND company_ein IS NOT NULL
)
SELECT claim_id, ingested_at, company_ein, service_date, claim_type FROM c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.co = c.co AND p.t = c.need AND p.start_date <= c.service_date
                  AND (p.end_date IS NULL OR c.service_date <= p.end_date))
"""

HIRES_WITHOUT_MEDICAL_SQL = f"""
WITH h AS (
  SELECT * FROM ({CLEAN_EMPLOYEES_SQL})
  WHERE start_date IS NOT NULL AND COALESCE({strip_sql('company_ein')}, '') <> ''
), p AS (
  SELECT {strip_sql('company_ein')} AS co, start_date, end_date FROM plans
  WHERE lower({strip_sql('plan_type')}) = 'medical' AND start_date IS NOT NULL
)
SELECT line_no, employee_id, company_ein, start_date FROM h
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.co = {strip_sql('h.company_ein')} AND p.start_date <= h.start_date
                  AND (p.end_date IS NULL OR h.start_date <= p.end_date))
"""

CARRIER_COVERAGE_DAYS_SQL = f"""
WITH p AS (SELECT *, {_norm_sql('carrier_name')} AS carrier FROM plans
           WHERE company_ein IS NOT NULL AND start_date IS NOT NULL AND carrier_name IS NOT NULL),
d AS (
  SELECT DISTINCT company_ein, plan_type, carrier, CAST(unnest(generate_series(
      GREATEST(start_date, DATE '2021-01-01'),
      LEAST(COALESCE(end_date, DATE '2024-12-31'), DATE '2024-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM p WHERE GREATEST(start_date, DATE '2021-01-01') <= LEAST(COALESCE(end_date, DATE '2024-12-31'), DATE '2024-12-31')
), g AS (SELECT DISTINCT company_ein, plan_type, carrier FROM p),
c AS (SELECT company_ein, plan_type, carrier, COUNT(*) AS covered FROM d GROUP BY 1, 2, 3)
SELECT g.company_ein, g.plan_type, g.carrier, COALESCE(c.covered, 0) AS covered_days
FROM g LEFT JOIN c ON c.company_ein = g.company_ein AND c.plan_type = g.plan_type AND c.carrier = g.carrier
"""

# The covering plan with the latest start, then the latest end, then the first carrier, of each claim.
CLAIMS_BY_PLAN_CARRIER_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS id, {strip_sql('company_ein')} AS ein, service_date AS day, amount,
         CASE WHEN lower({strip_sql('claim_type')}) IN ('pharmacy', 'behavioral') THEN 'medical'
              ELSE lower({strip_sql('claim_type')}) END AS type
  FROM (SELECT DISTINCT * FROM claims)
  WHERE company_ein IS NOT NULL AND service_date IS NOT NULL AND claim_type IS NOT NULL
), p AS (
  SELECT {strip_sql('company_ein')} AS ein, lower({strip_sql('plan_type')}) AS type, start_date, end_date,
         {_norm_sql('carrier_name')} AS carrier FROM plans
), ranked AS (
  SELECT c.*, p.carrier, row_number() OVER (PARTITION BY id ORDER BY start_date DESC, end_date DESC NULLS FIRST, carrier NULLS LAST) AS r
  FROM c JOIN p ON p.ein = c.ein AND p.type = c.type AND start_date <= day AND (end_date IS NULL OR day <= end_date)
)
SELECT ein AS company_ein, carrier, count(*) AS claims, sum(amount) AS total_amount FROM ranked WHERE r = 1 GROUP BY 1, 2
"""

# Runs of coverage that hold 2024-12-31 and end by 2025-03-31; breaks of up to seven days do not end a run.
COVERAGE_ENDING_SOON_SQL = f"""
WITH p AS (
  SELECT {strip_sql('company_ein')} AS ein, upper(substr({strip_sql('plan_type')}, 1, 1)) || lower(substr({strip_sql('plan_type')}, 2)) AS type,
         start_date AS s, coalesce(end_date, DATE '9999-12-31') AS e, {_norm_sql('carrier_name')} AS carrier
  FROM plans WHERE {strip_sql('company_ein')} <> '' AND start_date IS NOT NULL
), ordered AS (
  SELECT *, max(e) OVER (PARTITION BY ein, type ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM p WHERE s <= e
), numbered AS (
  SELECT *, sum(CASE WHEN s - reach <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY ein, type ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run
  FROM ordered
), runs AS (
  SELECT ein, type, run, min(s) AS s, max(e) AS e, arg_min(carrier, (-(e - DATE '2000-01-01'), carrier IS NULL, carrier)) AS carrier
  FROM numbered GROUP BY 1, 2, 3
), following AS (SELECT *, lead(s) OVER (PARTITION BY ein, type ORDER BY run) AS next_start FROM runs)
SELECT ein AS company_ein, type AS plan_type, e AS last_day, carrier, next_start FROM following
WHERE s <= DATE '2024-12-31' AND e BETWEEN DATE '2024-12-31' AND DATE '2025-03-31'
"""
