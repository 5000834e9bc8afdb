"""DuckDB statements of what the roster jobs return, used to test them.

Each constant runs over views named like the raw tables.
"""

from __future__ import annotations

# Python's white space set (see coverwise.functions.text) in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_DOMAIN = f"CASE WHEN contains(email, '@') THEN {strip_sql('lower(string_split(email, chr(64))[-1])')} END"
_VALID = f"COALESCE(regexp_matches({strip_sql('email')}, '^[^@]+@[^@]+\\.[^@]+'), false)"
_SD = strip_sql("start_date")
EMAIL_IS_VALID = _VALID
START_DATE = f"CASE WHEN regexp_full_match({_SD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({_SD} AS DATE) END"

STAGED_SQL = f"""
WITH e AS (
  SELECT person_id, full_name, title, email, company_ein,
         CASE WHEN regexp_full_match({_SD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_SD} AS DATE) END AS start_date,
         notes, updated_at, line_no
  FROM employees
)
SELECT person_id, full_name, title, email, company_ein, start_date, notes, updated_at,
       MIN(line_no) AS line_no
FROM e GROUP BY person_id, full_name, title, email, company_ein, start_date, notes, updated_at
"""

KEPT_SQL = f"SELECT *, {_DOMAIN} AS domain FROM ({STAGED_SQL}) WHERE {_VALID}"

IMPUTED_SQL = f"""
SELECT k.person_id, k.full_name, k.title, k.email,
       CASE WHEN (k.company_ein IS NULL OR k.company_ein = '') AND l.domain IS NOT NULL
            THEN l.company_ein ELSE k.company_ein END AS company_ein,
       k.start_date, k.notes, k.updated_at, k.line_no, k.domain
FROM ({KEPT_SQL}) k LEFT JOIN company_lookup l ON l.domain = k.domain
"""

REPAIRED_SQL = f"""
SELECT * REPLACE (COALESCE(title, LAST_VALUE(title IGNORE NULLS) OVER (
           ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS title)
FROM ({IMPUTED_SQL})
"""

CLEAN_EMPLOYEES_SQL = f"""
SELECT r.person_id AS employee_id, r.full_name, r.title, r.email, r.company_ein, r.start_date,
       r.notes, r.updated_at, r.line_no,
       CASE WHEN c.domain IS NOT NULL THEN c.industry ELSE (SELECT sample_response.industry FROM enrichment_template) END AS industry,
       CASE WHEN c.domain IS NOT NULL THEN c.revenue ELSE (SELECT sample_response.revenue FROM enrichment_template) END AS revenue,
       CASE WHEN c.domain IS NOT NULL THEN c.headcount ELSE (SELECT sample_response.headcount FROM enrichment_template) END AS headcount
FROM ({REPAIRED_SQL}) r LEFT JOIN enrichment_cache c ON c.domain = r.domain
"""

CLEAN_EMPLOYEES_REJECT_MODE_SQL = f"SELECT * FROM ({CLEAN_EMPLOYEES_SQL}) WHERE start_date IS NOT NULL"

EMPLOYEE_VALIDATION_ERRORS_SQL = f"""
SELECT person_id AS row_id, 'email' AS field,
       'bad_email:' || COALESCE({strip_sql('email')}, 'nan') AS error_reason
FROM ({STAGED_SQL}) WHERE NOT {_VALID}
UNION ALL
SELECT employee_id, 'start_date', 'missing' FROM ({CLEAN_EMPLOYEES_SQL}) WHERE start_date IS NULL
"""

FILL_TITLES_WITHIN_COMPANY_SQL = f"""
SELECT line_no, person_id AS employee_id,
       COALESCE(title, LAST_VALUE(title IGNORE NULLS) OVER (
           PARTITION BY company_ein, full_name ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS title
FROM ({IMPUTED_SQL})
"""

INCREMENTAL_EMPLOYEES_SQL = f"""
WITH e AS (
  SELECT person_id, full_name, title, email, company_ein,
         CASE WHEN regexp_full_match({_SD}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_SD} AS DATE) END AS start_date,
         notes, updated_at, line_no
  FROM employees
)
SELECT * FROM e
WHERE CAST(start_date AS TIMESTAMP) > (SELECT CAST(last_ts AS TIMESTAMP) FROM load_marks
                                       WHERE source = 'employees')
"""

EMAIL_DOMAIN_COUNTS_SQL = f"""
SELECT {_DOMAIN} AS domain, COUNT(DISTINCT line_no) AS lines, COUNT(DISTINCT person_id) AS people
FROM employees WHERE contains(email, '@') GROUP BY 1
"""

EIN_DOMAIN_CONFLICTS_SQL = f"""
SELECT k.line_no, k.person_id AS employee_id, k.domain, k.company_ein, l.company_ein AS lookup_ein
FROM ({KEPT_SQL}) k JOIN company_lookup l ON l.domain = k.domain
WHERE k.company_ein IS NOT NULL AND l.company_ein IS NOT NULL
  AND {strip_sql('k.company_ein')} <> '' AND {strip_sql('l.company_ein')} <> ''
  AND {strip_sql('k.company_ein')} <> {strip_sql('l.company_ein')}
"""

UNRESOLVED_DOMAINS_SQL = f"""
SELECT domain, COUNT(DISTINCT line_no) AS lines, COUNT(DISTINCT person_id) AS people
FROM ({IMPUTED_SQL}) WHERE company_ein IS NULL OR company_ein = '' GROUP BY domain
"""

EXTEND_COMPANY_LOOKUP_SQL = f"""
WITH lines AS (SELECT *, {strip_sql('company_ein')} AS ein FROM ({KEPT_SQL}) ANTI JOIN (SELECT domain FROM company_lookup WHERE company_ein <> '') USING (domain)),
vote AS (SELECT domain, person_id, arg_max(ein, (updated_at, line_no)) AS ein FROM lines WHERE ein <> '' GROUP BY ALL),
counted AS (SELECT domain, ein, count(*) AS votes FROM vote GROUP BY domain, ein),
votes AS (SELECT *, sum(votes) OVER (PARTITION BY domain)::BIGINT AS voters FROM counted)
SELECT domain, ein AS company_ein, votes, voters,
       (SELECT count(*) FROM lines WHERE lines.domain = votes.domain AND coalesce(company_ein, '') = '') AS fills
FROM votes WHERE votes >= 2 AND 2 * votes > voters
"""

COMPANY_ENRICHED_SQL = f"""
WITH p AS (
  SELECT company_ein, COUNT(DISTINCT employee_id) AS employees
  FROM ({CLEAN_EMPLOYEES_SQL}) GROUP BY company_ein
)
SELECT l.domain, l.company_ein,
       CASE WHEN c.domain IS NOT NULL THEN c.industry ELSE (SELECT sample_response.industry FROM enrichment_template) END AS industry,
       CASE WHEN c.domain IS NOT NULL THEN c.revenue ELSE (SELECT sample_response.revenue FROM enrichment_template) END AS revenue,
       CASE WHEN c.domain IS NOT NULL THEN c.headcount ELSE (SELECT sample_response.headcount FROM enrichment_template) END AS headcount,
       COALESCE(p.employees, 0) AS employees, x.expected
FROM company_lookup l
LEFT JOIN enrichment_cache c ON c.domain = l.domain
LEFT JOIN p ON p.company_ein = l.company_ein
LEFT JOIN expected_headcount x ON x.company_ein = l.company_ein
WHERE l.company_ein IS NOT NULL AND l.company_ein <> ''
"""

MONTHLY_HEADCOUNT_SQL = f"""
WITH c AS (
  SELECT company_ein, employee_id, date_trunc('month', start_date)::DATE AS month
  FROM ({CLEAN_EMPLOYEES_SQL}) WHERE start_date IS NOT NULL
), h AS (
  SELECT company_ein, month, COUNT(DISTINCT employee_id) AS hires FROM c GROUP BY company_ein, month
), f AS (
  SELECT company_ein, employee_id, MIN(month) AS first_month FROM c GROUP BY company_ein, employee_id
)
SELECT h.company_ein, h.month, h.hires,
       (SELECT COUNT(*) FROM f WHERE f.company_ein IS NOT DISTINCT FROM h.company_ein
                                 AND f.first_month <= h.month) AS headcount
FROM h
"""

EMPLOYEE_LOAD_MARK_SQL = f"""
WITH m AS (SELECT strftime(MAX(start_date), '%Y-%m-%d 00:00:00') AS v FROM ({CLEAN_EMPLOYEES_SQL}))
SELECT source, last_ts FROM load_marks
WHERE source <> 'employees' OR (SELECT v FROM m) IS NULL
UNION ALL
SELECT 'employees', v FROM m WHERE v IS NOT NULL
"""

MONOTONIC_LOAD_MARK_SQL = f"""
WITH m AS (SELECT strftime(MAX(start_date), '%Y-%m-%d 00:00:00') AS v FROM ({CLEAN_EMPLOYEES_SQL})),
o AS (SELECT last_ts FROM load_marks WHERE source = 'employees')
SELECT source, last_ts FROM load_marks
WHERE source <> 'employees' OR (SELECT v FROM m) IS NULL
UNION ALL
SELECT 'employees', CASE WHEN (SELECT last_ts FROM o) IS NULL
                           OR CAST((SELECT last_ts FROM o) AS TIMESTAMP) < CAST(v AS TIMESTAMP)
                         THEN v ELSE (SELECT last_ts FROM o) END
FROM m WHERE v IS NOT NULL
"""

UPSERT_EMPLOYEES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY updated_at DESC, line_no DESC) AS rn
  FROM employees) WHERE rn = 1
"""

EMPLOYEE_HISTORY_SQL = """
WITH l AS (
  SELECT person_id, full_name, title, email, company_ein, start_date, notes, updated_at,
         MIN(line_no) AS line_no
  FROM (SELECT DISTINCT * FROM employees)
  GROUP BY person_id, full_name, title, email, company_ein, start_date, notes, updated_at
), s AS (
  SELECT *, LAG({'a': full_name, 'b': title, 'c': email, 'd': company_ein, 'e': start_date, 'f': notes})
            OVER (PARTITION BY person_id ORDER BY updated_at, line_no) AS p,
         ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY updated_at, line_no) AS rn
  FROM l
), k AS (
  SELECT * FROM s
  WHERE rn = 1 OR p IS DISTINCT FROM {'a': full_name, 'b': title, 'c': email, 'd': company_ein,
                                      'e': start_date, 'f': notes}
)
SELECT line_no, person_id, full_name, title, email, company_ein, start_date, notes,
       updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at, line_no) AS valid_to,
       LEAD(updated_at) OVER (PARTITION BY person_id ORDER BY updated_at, line_no) IS NULL AS is_current
FROM k
"""


# Components by repeated min-label spreading; fixed point reached by recursion.
COMPANY_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE e0 AS (
  SELECT '1|' || domain AS a, '0|' || {strip_sql('company_ein')} AS b FROM company_lookup
  WHERE COALESCE({strip_sql('company_ein')}, '') <> ''
  UNION
  SELECT '1|' || domain, '0|' || {strip_sql('company_ein')} FROM ({KEPT_SQL})
  WHERE COALESCE({strip_sql('company_ein')}, '') <> '' AND domain IS NOT NULL
), e AS (SELECT a, b FROM e0 UNION SELECT b, a FROM e0),
walk(node, reach) AS (
  SELECT a, a FROM e
  UNION
  SELECT w.node, e.b FROM walk w JOIN e ON e.a = w.reach
)
SELECT substr(node, 3) AS node, CASE WHEN substr(node, 1, 1) = '0' THEN 'ein' ELSE 'domain' END AS kind,
       substr(MIN(reach), 3) AS group_id
FROM walk GROUP BY node
"""

EMPLOYEE_NOTE_PAIRS_SQL = f"""
WITH l AS (SELECT DISTINCT line_no, notes FROM employees),
a AS (SELECT line_no, list_filter(string_split_regex(COALESCE(notes, ''), '[;|,]'),
                                  lambda x: contains(x, ':')) AS parts FROM l),
p AS (SELECT line_no, unnest(parts) AS part, unnest(generate_series(1, len(parts))) AS pos FROM a),
kv AS (SELECT line_no, pos, {strip_sql("split_part(part, ':', 1)")} AS note_key,
              {strip_sql("substr(part, instr(part, ':') + 1)")} AS note_value FROM p)
SELECT line_no, note_key, arg_max(note_value, pos) AS note_value FROM kv GROUP BY line_no, note_key
"""

NOTE_KEY_FREQUENCY_SQL = f"""
SELECT note_key, COUNT(DISTINCT line_no) AS lines, COUNT(DISTINCT note_value) AS distinct_values
FROM ({EMPLOYEE_NOTE_PAIRS_SQL}) GROUP BY note_key
"""

REFRESH_ENRICHMENT_CACHE_SQL = f"""
SELECT domain, industry, revenue, headcount FROM enrichment_cache
UNION ALL
SELECT d.domain, t.sample_response.industry, t.sample_response.revenue, t.sample_response.headcount
FROM (SELECT DISTINCT domain FROM ({KEPT_SQL}) WHERE domain IS NOT NULL) d, enrichment_template t
WHERE d.domain NOT IN (SELECT domain FROM enrichment_cache)
"""

# Parsed notes per line as a map, keys in order of first appearance.
NOTES_MAP_SQL = f"""
WITH l AS (SELECT DISTINCT line_no, notes FROM employees),
a AS (SELECT line_no, list_filter(string_split_regex(COALESCE(notes, ''), '[;|,]'),
                                  lambda x: contains(x, ':')) AS parts FROM l),
p AS (SELECT line_no, unnest(parts) AS part, unnest(generate_series(1, len(parts))) AS pos FROM a),
kv AS (SELECT line_no, pos, {strip_sql("split_part(part, ':', 1)")} AS k,
              {strip_sql("substr(part, instr(part, ':') + 1)")} AS v FROM p),
g AS (SELECT line_no, k, arg_max(v, pos) AS v, MIN(pos) AS first_pos FROM kv GROUP BY line_no, k)
SELECT line_no, map_from_entries(list({{'key': k, 'value': v}} ORDER BY first_pos)) AS notes_parsed
FROM g GROUP BY line_no
"""

CLEAN_EMPLOYEES_FULL_SQL = f"""
SELECT c.employee_id, c.full_name, c.title, c.email, c.company_ein, c.start_date, c.notes,
       c.updated_at, c.line_no, COALESCE(m.notes_parsed, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS notes_parsed,
       c.industry, c.revenue, c.headcount
FROM ({CLEAN_EMPLOYEES_SQL}) c LEFT JOIN ({NOTES_MAP_SQL}) m ON m.line_no = c.line_no
"""

CLEAN_EMPLOYEES_REJECT_MODE_FULL_SQL = f"SELECT * FROM ({CLEAN_EMPLOYEES_FULL_SQL}) WHERE start_date IS NOT NULL"

EMPLOYEE_EMAIL_CHECK_SQL = f"""
SELECT DISTINCT line_no, person_id, {_VALID} AS valid,
       CASE WHEN NOT {_VALID} THEN 'bad_email:' || COALESCE({strip_sql('email')}, 'nan') END AS error_reason
FROM employees
"""

ROSTER_CHANGE_EVENTS_SQL = f"""
WITH h AS ({EMPLOYEE_HISTORY_SQL}),
l AS (
  SELECT person_id, CAST(date_trunc('month', valid_from) AS DATE) AS month,
         company_ein, title, email,
         LAG(company_ein) OVER w AS pe, LAG(title) OVER w AS pt, LAG(email) OVER w AS pm,
         ROW_NUMBER() OVER w AS rn
  FROM h WINDOW w AS (PARTITION BY person_id ORDER BY valid_from, line_no)
), e AS (
  SELECT person_id, month, 'employer_change' AS event FROM l WHERE rn > 1 AND company_ein IS DISTINCT FROM pe
  UNION ALL SELECT person_id, month, 'title_change' FROM l WHERE rn > 1 AND title IS DISTINCT FROM pt
  UNION ALL SELECT person_id, month, 'email_change' FROM l WHERE rn > 1 AND email IS DISTINCT FROM pm
)
SELECT month, event, COUNT(*) AS changes, COUNT(DISTINCT person_id) AS people FROM e GROUP BY month, event
"""

# Lines on which the current email rule and the one that allows a single '@' disagree.
EMAIL_RULE_IMPACT_SQL = f"""
WITH e AS (
  SELECT DISTINCT line_no, person_id, email, {_VALID} AS valid_now,
         coalesce(regexp_full_match({strip_sql('email')}, '[^@]+@[^@]+[.][^@]+'), false) AS valid_then FROM employees
)
SELECT * FROM e WHERE valid_now <> valid_then
"""
