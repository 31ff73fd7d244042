"""Independent DuckDB statements of what the batch analyses return.

They read the tables as views named after them (``pay_reports``, ``level_codes``) and
serve as test oracles: each is a direct, row-level statement of the result, with
positions of quantiles taken by ``row_number`` and halves rounded away from zero on a
decimal. They are not used when the analyses run.
"""

# Rounds a double to cents, halves away from zero.
_R2 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def r2(expr: str) -> str:
    return _R2.format(x=expr)


def _band(col: str = "salary_in_usd") -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN 'Executive Level' WHEN {col} <= 50000 THEN 'Entry Level' "
        f"WHEN {col} <= 100000 THEN 'Mid Level' WHEN {col} <= 150000 THEN 'Senior Level' "
        "ELSE 'Executive Level' END"
    )


def _lower_quantile(keys: list[str], probs: dict[str, float], src: str = "pay_reports") -> str:
    """Per group, value at 1-based position ceil(p*m) of its non-NULL salaries."""
    k = ", ".join(keys)
    part = f"PARTITION BY {k}" if keys else ""
    sel_keys = f"{k}, " if keys else ""
    picks = ", ".join(
        f"max(CASE WHEN rn = greatest(ceil({p} * m), 1) THEN salary_in_usd END) AS {name}" for name, p in probs.items()
    )
    group = f"GROUP BY {k}" if keys else ""
    return f"""SELECT {sel_keys}max(m) AS m, {picks} FROM (
        SELECT {sel_keys}salary_in_usd,
               row_number() OVER ({part} ORDER BY salary_in_usd) AS rn,
               count(*) OVER ({part}) AS m
        FROM {src} WHERE salary_in_usd IS NOT NULL) {group}"""


def _group_stats(keys: list[str], having: str = "", src: str = "pay_reports", n: bool = True) -> str:
    k = ", ".join(keys)
    join = " AND ".join(f"s.{c} IS NOT DISTINCT FROM q.{c}" for c in keys)
    n_col = "s.n, " if n else ""
    return f"""SELECT {', '.join('s.' + c for c in keys)}, {n_col}s.mean, q.median, s.min, s.max FROM (
        SELECT {k}, count(*) AS n, avg(salary_in_usd) AS mean, min(salary_in_usd) AS min,
               max(salary_in_usd) AS max
        FROM {src} GROUP BY {k} {having}) s
    LEFT JOIN ({_lower_quantile(keys, {'median': 0.5}, src)}) q ON {join}"""


SALARY_SUMMARY = f"""
WITH s AS (SELECT count(salary_in_usd) AS n, avg(salary_in_usd) AS mean, stddev_samp(salary_in_usd) AS sd,
                  min(salary_in_usd) AS mn, max(salary_in_usd) AS mx FROM pay_reports),
q AS ({_lower_quantile([], {'q25': 0.25, 'q50': 0.5, 'q75': 0.75})})
SELECT statistic, value FROM (
  SELECT 1 AS o, 'count' AS statistic, CAST(n AS DOUBLE) AS value FROM s
  UNION ALL SELECT 2, 'mean', mean FROM s
  UNION ALL SELECT 3, 'stddev', sd FROM s
  UNION ALL SELECT 4, 'min', CAST(mn AS DOUBLE) FROM s
  UNION ALL SELECT 5, '25%', (SELECT CAST(q25 AS DOUBLE) FROM q)
  UNION ALL SELECT 6, '50%', (SELECT CAST(q50 AS DOUBLE) FROM q)
  UNION ALL SELECT 7, '75%', (SELECT CAST(q75 AS DOUBLE) FROM q)
  UNION ALL SELECT 8, 'max', CAST(mx AS DOUBLE) FROM s) ORDER BY o
"""

TOP_JOB_TITLES = """
SELECT job_title, count(*) AS count FROM pay_reports GROUP BY job_title
ORDER BY count DESC, job_title ASC NULLS FIRST LIMIT 20
"""

EXPERIENCE_LEVEL_COUNTS = """
SELECT experience_level, count(*) AS count FROM pay_reports GROUP BY experience_level
ORDER BY experience_level NULLS FIRST
"""

LEVEL_SALARY_STATS = _group_stats(["experience_level"], n=False) + " ORDER BY 1 NULLS FIRST"

_HIGH_PAYING = """
WITH g AS (SELECT {key}, avg(salary_in_usd) AS mean, count(*) AS n FROM pay_reports GROUP BY {key})
SELECT {key}, {rounded} AS avg_salary, n AS {count_name} FROM g
WHERE n >= 5 AND mean > (SELECT avg(salary_in_usd) FROM pay_reports)
ORDER BY avg_salary DESC, {key} ASC NULLS FIRST LIMIT 20
"""

HIGH_PAYING_TITLES = _HIGH_PAYING.format(key="job_title", rounded=r2("mean"), count_name="job_count")

HIGH_PAYING_LOCATIONS = _HIGH_PAYING.format(key="company_location", rounded=r2("mean"), count_name="row_count")

ABOVE_AVERAGE_TITLES = """
WITH g AS (SELECT job_title, avg(salary_in_usd) AS mean, count(*) AS n FROM pay_reports GROUP BY job_title),
a AS (SELECT avg(salary_in_usd) AS gm FROM pay_reports)
SELECT job_title, mean AS avg_salary, n AS job_count, a.gm AS global_mean FROM g, a
WHERE n >= 5 AND mean > a.gm
"""


def _band_dist(keys: list[str], share: str, stddev: bool = True) -> str:
    k = ", ".join(keys)
    sd = f", {r2('stddev_samp(salary_in_usd)')} AS salary_stddev" if stddev else ""
    part = f"PARTITION BY {k}" if keys else ""
    sel = f"{k}, " if keys else ""
    return f"""
SELECT {sel}salary_range, count, avg_salary{', salary_stddev' if stddev else ''},
       {r2(f'count * 100.0 / sum(count) OVER ({part})')} AS {share}
FROM (SELECT {sel}{_band()} AS salary_range, count(*) AS count,
             {r2('avg(salary_in_usd)')} AS avg_salary{sd}
      FROM pay_reports GROUP BY ALL)
"""


LEVEL_BAND_DISTRIBUTION = _band_dist(["experience_level"], "pct_of_level")
COMPANY_SIZE_BAND_DISTRIBUTION = _band_dist(["company_size"], "pct_of_size")
LEVEL_BAND_DISTRIBUTION_BY_YEAR = _band_dist(["work_year", "experience_level"], "pct_of_level")
GLOBAL_BAND_DISTRIBUTION = _band_dist([], "pct_of_total", stddev=False)

SALARY_BAND_LABELS = f"""
SELECT report_id, received_at, salary_in_usd, {_band()} AS salary_range FROM pay_reports
"""

TOP_TITLE_BAND_DISTRIBUTION = f"""
WITH top AS (SELECT job_title FROM pay_reports GROUP BY job_title
             ORDER BY count(*) DESC, job_title ASC NULLS FIRST LIMIT 20),
r AS (SELECT p.* FROM pay_reports p JOIN top t ON p.job_title IS NOT DISTINCT FROM t.job_title)
SELECT job_title, salary_range, count, avg_salary,
       {r2('count * 100.0 / sum(count) OVER (PARTITION BY job_title)')} AS pct_of_title
FROM (SELECT job_title, {_band()} AS salary_range, count(*) AS count, {r2('avg(salary_in_usd)')} AS avg_salary
      FROM r GROUP BY ALL)
"""

RESIDENCE_ABROAD_SHARE = f"""
SELECT company_location, count(*) AS rows,
       count(*) FILTER (WHERE employee_residence <> company_location) AS abroad,
       {r2("count(*) FILTER (WHERE employee_residence <> company_location) * 100.0 / count(*)")} AS pct_abroad
FROM pay_reports GROUP BY company_location ORDER BY company_location
"""

LEVEL_SHARE_BY_YEAR = f"""
SELECT work_year, experience_level, count, {r2('count * 100.0 / sum(count) OVER (PARTITION BY work_year)')} AS pct_of_year
FROM (SELECT work_year, experience_level, count(*) AS count FROM pay_reports GROUP BY ALL)
"""

MONTHLY_ARRIVALS = """
SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS rows,
       count(DISTINCT report_id) AS answers,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 7 * 86400000000) AS late
FROM pay_reports GROUP BY 1 ORDER BY 1
"""

SALARY_LEVEL_PERCENTILE = """
SELECT report_id, received_at, experience_level, salary_in_usd,
       CASE WHEN count(*) OVER (PARTITION BY experience_level) = 1 THEN 0.0
            ELSE percent_rank() OVER (PARTITION BY experience_level ORDER BY salary_in_usd) END AS pct_rank
FROM pay_reports WHERE salary_in_usd IS NOT NULL
"""

SIZE_LEVEL_SALARY_STATS = _group_stats(["company_size", "experience_level"])
YEAR_LEVEL_SALARY_STATS = _group_stats(["work_year", "experience_level"])
REMOTE_RATIO_SALARY_STATS = _group_stats(["remote_ratio"])
COMPANY_LOCATION_SALARY_STATS = _group_stats(["company_location"], "HAVING count(*) >= 5")
LOCATION_LEVEL_SALARY_STATS = _group_stats(["company_location", "experience_level"], "HAVING count(*) >= 5")
TITLE_LEVEL_SALARY_STATS = _group_stats(["job_title", "experience_level"], "HAVING count(*) >= 5")

EMPLOYMENT_TYPE_COUNTS = f"""
SELECT employment_type, count(*) AS count, {r2('count(*) * 100.0 / (SELECT count(*) FROM pay_reports)')} AS pct_of_total
FROM pay_reports GROUP BY employment_type
"""

TOP_COMPANY_LOCATIONS = """
SELECT company_location, count(*) AS count FROM pay_reports GROUP BY company_location
ORDER BY count DESC, company_location LIMIT 20
"""

TOP_TITLES_PER_LEVEL = """
SELECT experience_level, CAST(rank AS INTEGER) AS rank, job_title, count FROM (
  SELECT experience_level, job_title, count,
         row_number() OVER (PARTITION BY experience_level ORDER BY count DESC, job_title ASC NULLS FIRST) AS rank
  FROM (SELECT experience_level, job_title, count(*) AS count FROM pay_reports GROUP BY ALL)) WHERE rank <= 5
"""

TOP_TITLES_PER_YEAR = """
SELECT work_year, CAST(rank AS INTEGER) AS rank, job_title, count FROM (
  SELECT work_year, job_title, count,
         row_number() OVER (PARTITION BY work_year ORDER BY count DESC, job_title ASC NULLS FIRST) AS rank
  FROM (SELECT work_year, job_title, count(*) AS count FROM pay_reports GROUP BY ALL)) WHERE rank <= 10
"""

HIGH_PAYING_TITLES_PER_LEVEL = f"""
WITH lv AS (SELECT experience_level, avg(salary_in_usd) AS lm FROM pay_reports GROUP BY ALL),
g AS (SELECT experience_level, job_title, avg(salary_in_usd) AS mean, count(*) AS n FROM pay_reports GROUP BY ALL),
k AS (SELECT g.experience_level, job_title, {r2('mean')} AS avg_salary, n AS job_count FROM g
      JOIN lv ON g.experience_level IS NOT DISTINCT FROM lv.experience_level
      WHERE n >= 5 AND mean > lm)
SELECT experience_level, job_title, avg_salary, job_count FROM (
  SELECT *, row_number() OVER (PARTITION BY experience_level ORDER BY avg_salary DESC, job_title ASC NULLS FIRST) AS rk
  FROM k) WHERE rk <= 10
"""

TITLE_SALARY_QUARTILES = f"""
SELECT job_title, m, q25, q50, q75 FROM ({_lower_quantile(['job_title'], {'q25': 0.25, 'q50': 0.5, 'q75': 0.75})})
WHERE m >= 5
"""

LEVEL_MEAN_YEAR_OVER_YEAR = f"""
WITH m AS (SELECT experience_level, work_year, avg(salary_in_usd) AS mean FROM pay_reports
           WHERE work_year IS NOT NULL AND experience_level IS NOT NULL AND salary_in_usd IS NOT NULL GROUP BY ALL)
SELECT a.experience_level, a.work_year, a.mean, b.mean AS prev_mean,
       {r2('(a.mean - b.mean) * 100.0 / b.mean')} AS change_pct
FROM m a LEFT JOIN m b ON a.experience_level = b.experience_level AND b.work_year = a.work_year - 1
"""

SALARY_HISTOGRAM = """
SELECT CAST(floor(salary_in_usd / 10000) * 10000 AS BIGINT) AS bin_start, count(*) AS count
FROM pay_reports WHERE salary_in_usd IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DISTINCT_TITLE_COUNTS = """
SELECT experience_level, count(*) AS rows, count(DISTINCT job_title) AS titles FROM pay_reports
GROUP BY experience_level
"""

LEVEL_LABEL_STATS = f"""
SELECT s.experience_level, c.level_label, c.seniority, s.n, s.mean, s.median, s.min, s.max
FROM ({_group_stats(['experience_level'])}) s LEFT JOIN level_codes c ON s.experience_level = c.level_code
ORDER BY c.seniority NULLS LAST, s.experience_level NULLS FIRST
"""

LEVEL_SALARY_SUMMARY = f"""
SELECT s.experience_level, s.count, s.mean, s.stddev, s.min, q.q25, q.q50, q.q75, s.max FROM (
  SELECT experience_level, count(salary_in_usd) AS count, avg(salary_in_usd) AS mean,
         stddev_samp(salary_in_usd) AS stddev, min(salary_in_usd) AS min, max(salary_in_usd) AS max
  FROM pay_reports GROUP BY ALL) s
LEFT JOIN ({_lower_quantile(['experience_level'], {'q25': 0.25, 'q50': 0.5, 'q75': 0.75})}) q
  ON s.experience_level IS NOT DISTINCT FROM q.experience_level
"""

REMOTE_SHARE_BY_YEAR = f"""
SELECT work_year, count(*) AS rows,
       {r2('count(*) FILTER (WHERE remote_ratio = 100) * 100.0 / count(*)')} AS pct_remote,
       {r2('count(*) FILTER (WHERE remote_ratio = 50) * 100.0 / count(*)')} AS pct_hybrid,
       {r2('count(*) FILTER (WHERE remote_ratio = 0) * 100.0 / count(*)')} AS pct_onsite
FROM pay_reports GROUP BY work_year
"""

LEVEL_SIZE_CROSSTAB = """
SELECT experience_level,
       count(*) FILTER (WHERE company_size = 'S') AS size_s,
       count(*) FILTER (WHERE company_size = 'M') AS size_m,
       count(*) FILTER (WHERE company_size = 'L') AS size_l,
       count(*) FILTER (WHERE company_size IS NULL OR company_size NOT IN ('S', 'M', 'L')) AS size_other
FROM pay_reports GROUP BY experience_level
"""

CURRENCY_SALARY_STATS = f"""
SELECT s.salary_currency, s.rows, q.median AS median_usd, s.paired,
       CASE WHEN s.paired > 0 THEN CAST(s.usd AS DOUBLE) / CAST(s.loc AS DOUBLE) END AS usd_per_unit
FROM (SELECT salary_currency, count(*) AS rows,
             count(*) FILTER (WHERE salary > 0 AND salary_in_usd IS NOT NULL) AS paired,
             sum(salary_in_usd) FILTER (WHERE salary > 0 AND salary_in_usd IS NOT NULL) AS usd,
             sum(salary) FILTER (WHERE salary > 0 AND salary_in_usd IS NOT NULL) AS loc
      FROM pay_reports GROUP BY ALL) s
LEFT JOIN ({_lower_quantile(['salary_currency'], {'median': 0.5})}) q ON s.salary_currency = q.salary_currency
"""

SALARY_ZSCORE_OUTLIERS = """
WITH s AS (SELECT experience_level, avg(salary_in_usd) AS mean, stddev_samp(salary_in_usd) AS sd
           FROM pay_reports GROUP BY ALL)
SELECT p.report_id, p.received_at, p.experience_level, p.salary_in_usd,
       (p.salary_in_usd - s.mean) / s.sd AS z
FROM pay_reports p JOIN s ON p.experience_level IS NOT DISTINCT FROM s.experience_level
WHERE p.salary_in_usd IS NOT NULL AND s.sd IS NOT NULL AND s.sd <> 0
  AND abs((p.salary_in_usd - s.mean) / s.sd) > 3
"""

SALARY_CONVERSION_OUTLIERS = """
WITH r AS (SELECT salary_currency, CAST(sum(salary_in_usd) AS DOUBLE) / CAST(sum(salary) AS DOUBLE) AS rate
           FROM pay_reports WHERE salary > 0 AND salary_in_usd IS NOT NULL GROUP BY ALL),
x AS (SELECT p.report_id, p.received_at, p.salary_currency, p.salary, p.salary_in_usd,
             (CAST(p.salary_in_usd AS DOUBLE) / CAST(p.salary AS DOUBLE)) / r.rate AS rate_ratio
      FROM pay_reports p JOIN r ON p.salary_currency = r.salary_currency
      WHERE p.salary > 0 AND p.salary_in_usd > 0)
SELECT * FROM x WHERE rate_ratio >= 10 OR rate_ratio <= 0.1
"""

REMOTE_PAY_PREMIUM = f"""
WITH q AS ({_lower_quantile(['experience_level', 'remote_ratio'], {'median': 0.5},
                           "(SELECT * FROM pay_reports WHERE remote_ratio IN (0, 100))")})
SELECT experience_level,
       coalesce(max(m) FILTER (WHERE remote_ratio = 100), 0) AS remote_n,
       max(median) FILTER (WHERE remote_ratio = 100) AS remote_median,
       coalesce(max(m) FILTER (WHERE remote_ratio = 0), 0) AS onsite_n,
       max(median) FILTER (WHERE remote_ratio = 0) AS onsite_median,
       CASE WHEN max(median) FILTER (WHERE remote_ratio = 0) <> 0
            THEN CAST(max(median) FILTER (WHERE remote_ratio = 100) AS DOUBLE)
                 / CAST(max(median) FILTER (WHERE remote_ratio = 0) AS DOUBLE) END AS ratio
FROM q GROUP BY experience_level
"""

CURRENCY_RATE_BY_YEAR = """
SELECT salary_currency, work_year, count(*) AS paired,
       CAST(sum(salary_in_usd) AS DOUBLE) / CAST(sum(salary) AS DOUBLE) AS usd_per_unit
FROM pay_reports WHERE salary > 0 AND salary_in_usd IS NOT NULL GROUP BY ALL
"""

LATE_REPORT_DETECTION = """
SELECT report_id, submitted_at, received_at,
       (epoch_us(received_at) - epoch_us(submitted_at)) / 3.6e9 AS delay_hours
FROM pay_reports WHERE epoch_us(received_at) - epoch_us(submitted_at) > 7 * 86400000000
"""

DUPLICATE_REPORT_IDS = """
SELECT report_id, count(*) AS rows,
       count(DISTINCT (submitted_at, received_at, work_year, experience_level, employment_type, job_title,
                       salary, salary_currency, salary_in_usd, employee_residence, remote_ratio,
                       company_location, company_size)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM pay_reports GROUP BY report_id HAVING count(*) > 1
"""

LATEST_REPORT_VERSIONS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC,
      report_id DESC NULLS LAST, submitted_at DESC NULLS LAST, received_at DESC NULLS LAST,
      work_year DESC NULLS LAST, experience_level DESC NULLS LAST, employment_type DESC NULLS LAST,
      job_title DESC NULLS LAST, salary DESC NULLS LAST, salary_currency DESC NULLS LAST,
      salary_in_usd DESC NULLS LAST, employee_residence DESC NULLS LAST, remote_ratio DESC NULLS LAST,
      company_location DESC NULLS LAST, company_size DESC NULLS LAST) AS rn
  FROM pay_reports) WHERE rn = 1
"""

LEVEL_STATS_LATEST_VERSIONS = _group_stats(
    ["experience_level"], src=f"({LATEST_REPORT_VERSIONS})"
)

LEVEL_CODE_CONFORMANCE = """
SELECT p.experience_level, p.rows, c.level_code IS NOT NULL AS conforms, s.level_code AS suggested_code
FROM (SELECT experience_level, count(*) AS rows FROM pay_reports GROUP BY ALL) p
LEFT JOIN level_codes c ON p.experience_level = c.level_code
LEFT JOIN level_codes s ON upper(regexp_replace(p.experience_level, '^\\s+|\\s+$', '', 'g')) = s.level_code
"""

_PROFILE_COLUMNS = (
    "report_id", "submitted_at", "received_at", "work_year", "experience_level", "employment_type", "job_title",
    "salary", "salary_currency", "salary_in_usd", "employee_residence", "remote_ratio", "company_location",
    "company_size",
)

NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values "
    "FROM pay_reports"
    for c in _PROFILE_COLUMNS
)

_OTHER_COLUMNS = ", ".join(c for c in _PROFILE_COLUMNS if c not in ("report_id", "received_at"))

REPORT_VERSION_HISTORY = f"""
WITH arrivals AS (
  SELECT *, row({_OTHER_COLUMNS}) AS content FROM pay_reports
  QUALIFY row_number() OVER (PARTITION BY report_id, received_at
                             ORDER BY {_OTHER_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM arrivals
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY report_id ORDER BY received_at))
SELECT report_id, row_number() OVER w AS version_no, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       {_OTHER_COLUMNS}
FROM starts WINDOW w AS (PARTITION BY report_id ORDER BY received_at)
"""

_PEER_KEYS = (
    "job_title, experience_level, company_location",
    "job_title, experience_level",
    "experience_level, company_location",
    "experience_level",
)
_PEER_WINDOWS = [f"(PARTITION BY {k})" for k in _PEER_KEYS] + ["()"]

PEER_PAY_BENCHMARK = f"""
WITH peers AS (
  SELECT report_id, salary_in_usd,
         {", ".join(f"count(*) OVER {w} AS n{i}, quantile_disc(salary_in_usd, 0.5) OVER {w} AS m{i}" for i, w in enumerate(_PEER_WINDOWS, 1))}
  FROM ({LATEST_REPORT_VERSIONS}) WHERE salary_in_usd IS NOT NULL),
chosen AS (
  SELECT *, CASE WHEN n1 >= 5 THEN 1 WHEN n2 >= 5 THEN 2 WHEN n3 >= 5 THEN 3 WHEN n4 >= 5 THEN 4 ELSE 5 END AS peer_group
  FROM peers)
SELECT report_id, salary_in_usd, peer_group, [n1, n2, n3, n4, n5][peer_group] AS peers,
       [m1, m2, m3, m4, m5][peer_group] AS peer_median,
       salary_in_usd / nullif([m1, m2, m3, m4, m5][peer_group], 0) AS pay_ratio
FROM chosen
"""

ANONYMOUS_SURVEY_RELEASE = f"""
WITH r1 AS (
  SELECT work_year, experience_level, employment_type, job_title, employee_residence, remote_ratio, company_location,
         company_size, salary_in_usd,
         count(*) OVER (PARTITION BY work_year, experience_level, employment_type, job_title, employee_residence,
                        remote_ratio, company_location, company_size) AS n
  FROM ({LATEST_REPORT_VERSIONS})),
r2 AS (
  SELECT * REPLACE (NULL AS job_title, count(*) OVER (PARTITION BY work_year, experience_level, employment_type,
                    employee_residence, remote_ratio, company_location, company_size) AS n) FROM r1 WHERE n < 5),
r3 AS (
  SELECT * REPLACE (NULL AS employee_residence, count(*) OVER (PARTITION BY work_year, experience_level,
                    employment_type, remote_ratio, company_location, company_size) AS n) FROM r2 WHERE n < 5),
r4 AS (
  SELECT * REPLACE (NULL AS company_location, count(*) OVER (PARTITION BY work_year, experience_level,
                    employment_type, remote_ratio, company_size) AS n) FROM r3 WHERE n < 5)
SELECT * EXCLUDE (n) FROM (FROM r1 UNION ALL FROM r2 UNION ALL FROM r3 UNION ALL FROM r4) WHERE n >= 5
"""

SALARY_AT_CONTEMPORARY_RATE = """
WITH days AS (
  SELECT salary_currency, submitted_at::DATE AS day, quantile_disc(salary_in_usd / salary, 0.5) AS rate
  FROM pay_reports WHERE salary > 0 AND salary_in_usd > 0 GROUP BY ALL)
SELECT r.report_id, r.submitted_at, r.received_at, r.salary, r.salary_currency, r.salary_in_usd, d.day AS rate_day,
       d.rate AS usd_per_unit, r.salary * d.rate AS usd_at_rate
FROM pay_reports r ASOF LEFT JOIN days d ON r.salary_currency = d.salary_currency AND r.submitted_at::DATE > d.day
"""

MEDIAN_PAY_INTERVALS = f"""
WITH ranked AS (
  SELECT experience_level, salary_in_usd AS s, row_number() OVER (PARTITION BY experience_level ORDER BY salary_in_usd) AS r,
         count(*) OVER (PARTITION BY experience_level) AS n
  FROM ({LATEST_REPORT_VERSIONS}) WHERE salary_in_usd IS NOT NULL)
SELECT experience_level, n, max(s) FILTER (r = ceil(n / 2)) AS median,
       max(s) FILTER (r = greatest(floor(n / 2 - 0.98 * sqrt(n)), 1)) AS low,
       max(s) FILTER (r = least(ceil(n / 2 + 0.98 * sqrt(n)), n)) AS high
FROM ranked GROUP BY experience_level, n
"""

TITLE_TURNOVER_BY_MONTH = """
WITH titles AS (SELECT DISTINCT date_trunc('month', submitted_at)::DATE AS month, job_title FROM pay_reports WHERE job_title IS NOT NULL),
turns AS (
  SELECT coalesce(a.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month, a.job_title AS now, b.job_title AS before
  FROM titles a FULL JOIN titles b ON a.job_title = b.job_title AND a.month = b.month + INTERVAL 1 MONTH)
SELECT month, count(*) FILTER (now IS NOT NULL AND before IS NOT NULL) AS stayed, count(*) FILTER (before IS NULL) AS appeared,
       count(*) FILTER (now IS NULL) AS vanished
FROM turns WHERE month IN (SELECT month FROM titles) GROUP BY month
"""

_VERSION_ROWS = f"""
SELECT *, lead(received_at) OVER (PARTITION BY report_id ORDER BY received_at) AS replaced,
       date_trunc('month', submitted_at)::DATE AS month, date_trunc('month', submitted_at) + INTERVAL 1 MONTH AS month_end
FROM (SELECT * FROM pay_reports
      QUALIFY row_number() OVER (PARTITION BY report_id, received_at
                                 ORDER BY {_OTHER_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1)
"""

PUBLISHED_FIGURE_REVISIONS = f"""
WITH marked AS (
  SELECT month, experience_level, salary_in_usd AS s, replaced IS NULL AS final,
         received_at < month_end AND (replaced IS NULL OR replaced >= month_end) AS first
  FROM ({_VERSION_ROWS}))
SELECT month, experience_level, count(s) FILTER (first) AS first_n, avg(s) FILTER (first) AS first_mean,
       quantile_disc(s, 0.5) FILTER (first) AS first_median, count(s) FILTER (final) AS final_n,
       avg(s) FILTER (final) AS final_mean, quantile_disc(s, 0.5) FILTER (final) AS final_median
FROM marked WHERE first OR final GROUP BY month, experience_level
"""
