"""Reference SQL (DuckDB dialect) stating what the loading and reporting jobs return.

Each constant is a complete query over views named after the extracts
(``roster_extract``, ``reserve_extract``, ``area_sites``, ``payroll_extract``,
``model_specs``). The test suite runs them in DuckDB and compares the Spark
jobs with them; they are written independently of the Spark code.
"""

# Characters stripped around numbers before they are read.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _int_part(c: str) -> str:
    s = f"trim({c}, {_WS})"
    return (f"CASE WHEN regexp_full_match({s}, {_DEC}) "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER) END")


def _count(c: str) -> str:
    return f"CASE WHEN {c} = 'NULL' THEN 0 ELSE {_int_part(c)} END"


def _day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({c} AS DATE) END")


def _cleaned_roster(extra: str = "") -> str:
    """Cleaned roster; ``extra`` adds raw columns carried alongside."""
    return f"""
SELECT batch_id, CAST(loaded_at AS TIMESTAMP) AS loaded_at, day, area, shift, role, contract,
       posts, no_shows, vacations, early_leaves, trainings, suspensions, remarks,
       no_shows + early_leaves + suspensions AS employee_absences,
       no_shows + early_leaves + suspensions + vacations + trainings AS total_absences{extra}
FROM (
  SELECT batch_id, loaded_at, {_day('day')} AS day, trim(area, ' ') AS area,
         trim(shift, ' ') AS shift, trim(role, ' ') AS role, contract,
         {_int_part('posts')} AS posts, {_count('no_shows')} AS no_shows,
         {_count('vacations')} AS vacations, {_count('early_leaves')} AS early_leaves,
         {_count('trainings')} AS trainings, {_count('suspensions')} AS suspensions, remarks,
         posts AS raw_posts, no_shows AS raw_no_shows, vacations AS raw_vacations,
         early_leaves AS raw_early_leaves, trainings AS raw_trainings,
         suspensions AS raw_suspensions, remarks AS raw_remarks
  FROM roster_extract) r
"""


CLEANED_ROSTER = _cleaned_roster()

CLEANED_RESERVE = f"""
SELECT trim(area, ' ') AS area, trim(shift, ' ') AS shift, trim(role, ' ') AS role,
       {_day('day')} AS day, {_int_part('posts')} AS posts, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM reserve_extract
"""

CLEANED_AREAS = """
SELECT trim(area, ' ') AS area, trim(city, ' ') AS city, trim(state, ' ') AS state FROM area_sites
"""

SEGMENT_AREA_ROWS = f"""
SELECT area FROM ({CLEANED_AREAS}) a WHERE state = 'QX' AND city = 'NOVA ÁRVORE'
"""

STANDBY_DAILY = f"""
SELECT r.day, CAST(sum(r.posts) AS BIGINT) AS standby
FROM ({CLEANED_RESERVE}) r JOIN ({SEGMENT_AREA_ROWS}) a ON r.area = a.area
WHERE r.role = 'GUARD' AND r.shift = 'DAY'
GROUP BY r.day
"""

_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in (
    "posts", "no_shows", "vacations", "early_leaves", "trainings", "suspensions",
    "employee_absences", "total_absences"))

DAILY_BASE = f"""
SELECT d.day, d.posts, s.standby, d.no_shows, d.vacations, d.early_leaves, d.trainings,
       d.suspensions, d.employee_absences, d.total_absences
FROM (SELECT day, {_SUMS} FROM ({CLEANED_ROSTER}) r
      WHERE day BETWEEN DATE '2020-01-01' AND DATE '2021-12-31' AND role = 'GUARD'
        AND shift = 'DAY' AND area IN (SELECT area FROM ({SEGMENT_AREA_ROWS}) x)
      GROUP BY day) d
JOIN ({STANDBY_DAILY}) s ON s.day = d.day
"""

AREA_MEAN_SALARY = f"""
SELECT area, avg(CASE WHEN regexp_full_match(trim(mean_salary, {_WS}), {_DEC})
                      THEN TRY_CAST(trim(mean_salary, {_WS}) AS DOUBLE) END) AS mean_salary
FROM payroll_extract
WHERE {_day('closed_on')} IS NULL AND role = 'GUARD' AND shift = 'DAY'
GROUP BY area
"""

TABLE_AUDIT = f"""
SELECT 'roster' AS label, count(*) AS row_count FROM ({CLEANED_ROSTER}) r
UNION SELECT 'roster_train', count(*) FROM ({CLEANED_ROSTER}) r
      WHERE day BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
UNION SELECT 'roster_holdout', count(*) FROM ({CLEANED_ROSTER}) r
      WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
UNION SELECT 'reserve', count(*) FROM reserve_extract
UNION SELECT 'area_sites', count(*) FROM area_sites
UNION SELECT 'standby_daily', count(*) FROM ({STANDBY_DAILY}) s
UNION SELECT 'area_mean_salary', count(*) FROM ({AREA_MEAN_SALARY}) m
UNION SELECT 'daily_base', count(*) FROM ({DAILY_BASE}) d
"""

HOLDOUT_ROSTER = f"""
SELECT * FROM ({CLEANED_ROSTER}) r
WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-03-31' AND role = 'GUARD' AND shift = 'DAY'
  AND area IN (SELECT area FROM ({SEGMENT_AREA_ROWS}) x)
"""

STANDBY_BY_KEY_DAILY = f"""
SELECT area, shift, role, day, count(*) AS assignments, CAST(sum(posts) AS BIGINT) AS standby
FROM ({CLEANED_RESERVE}) r
WHERE day IS NOT NULL AND area IS NOT NULL AND shift IS NOT NULL AND role IS NOT NULL
GROUP BY area, shift, role, day
"""

DAILY_BASE_BY_KEY = f"""
SELECT d.area, d.shift, d.role, d.day, d.posts, s.standby, d.no_shows, d.vacations,
       d.early_leaves, d.trainings, d.suspensions, d.employee_absences, d.total_absences
FROM (SELECT area, shift, role, day, {_SUMS} FROM ({CLEANED_ROSTER}) r
      WHERE day BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
        AND area IS NOT NULL AND shift IS NOT NULL AND role IS NOT NULL
      GROUP BY area, shift, role, day) d
JOIN ({STANDBY_BY_KEY_DAILY}) s USING (area, shift, role, day)
"""

SERIES_COVERAGE = f"""
SELECT area, shift, role, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS days_present,
       CAST(max(day) - min(day) + 1 - count(DISTINCT day) AS BIGINT) AS days_missing,
       count(*) AS rows
FROM ({CLEANED_ROSTER}) r
WHERE day IS NOT NULL AND area IS NOT NULL AND shift IS NOT NULL AND role IS NOT NULL
GROUP BY area, shift, role
"""

_MEASURES = ("no_shows", "early_leaves", "suspensions", "employee_absences")

KEYED_SERIES = f"""
WITH rows AS (
  SELECT * FROM ({CLEANED_ROSTER}) r
  WHERE day BETWEEN DATE '2020-01-01' AND DATE '2022-03-31'
    AND area IS NOT NULL AND shift IS NOT NULL AND role IS NOT NULL),
keys AS (SELECT DISTINCT area, shift, role FROM rows),
days AS (SELECT CAST(d AS DATE) AS day
         FROM range(DATE '2020-01-01', DATE '2022-04-01', INTERVAL 1 DAY) t(d)),
measures AS (SELECT unnest(['no_shows', 'early_leaves', 'suspensions', 'employee_absences']) AS measure),
long AS (
  SELECT area, shift, role, day, 'no_shows' AS measure, no_shows AS v FROM rows
  UNION ALL SELECT area, shift, role, day, 'early_leaves', early_leaves FROM rows
  UNION ALL SELECT area, shift, role, day, 'suspensions', suspensions FROM rows
  UNION ALL SELECT area, shift, role, day, 'employee_absences', employee_absences FROM rows),
sums AS (SELECT area, shift, role, measure, day, sum(v) AS v FROM long
         GROUP BY area, shift, role, measure, day)
SELECT k.area, k.shift, k.role, m.measure, d.day, CAST(coalesce(s.v, 0) AS BIGINT) AS value
FROM keys k CROSS JOIN days d CROSS JOIN measures m
LEFT JOIN sums s ON s.area = k.area AND s.shift = k.shift AND s.role = k.role
                AND s.measure = m.measure AND s.day = d.day
"""

SEGMENT_SERIES = f"""
WITH seg AS (SELECT * FROM ({KEYED_SERIES}) s
             WHERE role = 'GUARD' AND shift = 'DAY'
               AND area IN (SELECT area FROM ({SEGMENT_AREA_ROWS}) x))
SELECT m.measure, d.day, CAST(coalesce(sum(seg.value), 0) AS BIGINT) AS value
FROM (SELECT CAST(d AS DATE) AS day
      FROM range(DATE '2020-01-01', DATE '2022-04-01', INTERVAL 1 DAY) t(d)) d
CROSS JOIN (SELECT unnest(['no_shows', 'early_leaves', 'suspensions', 'employee_absences']) AS measure) m
LEFT JOIN seg ON seg.day = d.day AND seg.measure = m.measure
GROUP BY m.measure, d.day
"""

_WINDOWS = f"""
SELECT s.*, sp.window_days,
       CAST(sp.window_days - (DATE '2021-12-31' - s.day) AS INTEGER) AS position
FROM ({KEYED_SERIES}) s
JOIN (SELECT measure, window_days FROM model_specs WHERE selected AND NOT auto) sp
  ON sp.measure = s.measure
WHERE s.day <= DATE '2021-12-31' AND s.day > DATE '2021-12-31' - sp.window_days
"""

TRAILING_WINDOW = f"""
SELECT area, shift, role, measure, day, position, value FROM ({_WINDOWS}) w
"""

HOLDOUT_STEPS = f"""
SELECT area, shift, role, measure, CAST(day - DATE '2021-12-31' AS INTEGER) AS step, day,
       value AS actual
FROM ({KEYED_SERIES}) s
WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-01-07'
"""

MEAN_BASELINE = f"""
SELECT area, shift, role, measure, avg(value) AS window_mean,
       CAST(ceil(round(avg(value), 9)) AS BIGINT) AS baseline
FROM ({_WINDOWS}) w GROUP BY area, shift, role, measure
"""

SERIES_SUMMARY = f"""
SELECT area, shift, role, measure, CAST(min(value) AS DOUBLE) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       avg(value) AS mean, quantile_cont(value, 0.75) AS q3, CAST(max(value) AS DOUBLE) AS max
FROM ({_WINDOWS}) w GROUP BY area, shift, role, measure
"""

AUTOCORRELATION = f"""
WITH w AS (SELECT *, avg(value) OVER (PARTITION BY area, shift, role, measure) AS m,
                  count(*) OVER (PARTITION BY area, shift, role, measure) AS n
           FROM ({_WINDOWS}) x),
lags AS (SELECT DISTINCT area, shift, role, measure, n,
                unnest(range(0, least(CAST(floor(10 * log10(n)) AS INTEGER), n - 1) + 1)) AS lag
         FROM w),
den AS (SELECT area, shift, role, measure, sum((value - m) * (value - m)) AS ss
        FROM w GROUP BY ALL),
num AS (SELECT l.area, l.shift, l.role, l.measure, l.lag, sum((a.value - a.m) * (b.value - b.m)) AS s
        FROM lags l
        JOIN w a ON a.area = l.area AND a.shift = l.shift AND a.role = l.role AND a.measure = l.measure
        JOIN w b ON b.area = a.area AND b.shift = a.shift AND b.role = a.role
                AND b.measure = a.measure AND b.position = a.position - l.lag
        GROUP BY ALL)
SELECT l.area, l.shift, l.role, l.measure, CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN d.ss = 0 THEN NULL ELSE num.s / d.ss END AS acf, 1.959964 / sqrt(l.n) AS bound
FROM lags l JOIN den d USING (area, shift, role, measure)
LEFT JOIN num USING (area, shift, role, measure, lag)
"""

# Durbin-Levinson recursion over each window's ACF list (lag 0 at list index 1).
_PACF_NUM = ("(r.r[d.k + 2] - coalesce(list_sum(list_transform(d.phi, "
             "lambda p, j: p * r.r[d.k + 2 - j])), 0))")
_PACF_DEN = "(1 - coalesce(list_sum(list_transform(d.phi, lambda p, j: p * r.r[j + 1])), 0))"
_PACF_STEP = f"(CASE WHEN {_PACF_DEN} = 0 THEN NULL ELSE {_PACF_NUM} / {_PACF_DEN} END)"

PARTIAL_AUTOCORRELATION = f"""
WITH RECURSIVE acf AS ({AUTOCORRELATION}),
r AS (SELECT area, shift, role, measure, list(acf ORDER BY lag) AS r, max(lag) AS lmax,
             any_value(bound) AS bound, bool_or(acf IS NULL) AS constant
      FROM acf GROUP BY area, shift, role, measure),
dl AS (SELECT area, shift, role, measure, 0 AS k, CAST([] AS DOUBLE[]) AS phi,
              CAST(NULL AS DOUBLE) AS pkk
       FROM r WHERE NOT constant
       UNION ALL
       SELECT d.area, d.shift, d.role, d.measure, d.k + 1,
              list_append(list_transform(d.phi, lambda p, i: p - {_PACF_STEP} * d.phi[d.k + 1 - i]),
                          {_PACF_STEP}),
              {_PACF_STEP}
       FROM dl d JOIN r ON r.area = d.area AND r.shift = d.shift AND r.role = d.role
                       AND r.measure = d.measure
       WHERE d.k < r.lmax),
lags AS (SELECT area, shift, role, measure, bound, constant, unnest(range(1, lmax + 1)) AS lag
         FROM r)
SELECT l.area, l.shift, l.role, l.measure, CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN l.constant THEN NULL ELSE dl.pkk END AS pacf, l.bound
FROM lags l LEFT JOIN dl ON dl.area = l.area AND dl.shift = l.shift AND dl.role = l.role
                        AND dl.measure = l.measure AND dl.k = l.lag
"""

ROSTER_EXACT_DEDUP = "SELECT DISTINCT * FROM roster_extract"

_VERSION_ORDER = ("loaded_at DESC, batch_id DESC, " + ", ".join(
    f"raw_{c} DESC NULLS LAST" for c in ("posts", "no_shows", "vacations", "early_leaves",
                                         "trainings", "suspensions", "remarks")))

ROSTER_UPSERT_LATEST = f"""
WITH c AS ({_cleaned_roster(", raw_posts, raw_no_shows, raw_vacations, raw_early_leaves, raw_trainings, raw_suspensions, raw_remarks")})
SELECT batch_id, loaded_at, day, area, shift, role, contract, posts, no_shows, vacations,
       early_leaves, trainings, suspensions, remarks, employee_absences, total_absences
FROM (SELECT *, row_number() OVER (PARTITION BY day, area, shift, role, contract
                                   ORDER BY {_VERSION_ORDER}) AS rk
      FROM c WHERE day IS NOT NULL AND area IS NOT NULL AND shift IS NOT NULL
                AND role IS NOT NULL AND contract IS NOT NULL) t
WHERE rk = 1
"""

RESERVE_DEDUP_BY_ID = """
SELECT reserve_id, site_id, area, shift, role, day, posts, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY reserve_id ORDER BY loaded_at DESC,
         area DESC NULLS LAST, shift DESC NULLS LAST, role DESC NULLS LAST, day DESC NULLS LAST,
         posts DESC NULLS LAST, site_id DESC NULLS LAST) AS rk
  FROM reserve_extract) t WHERE rk = 1
"""

AREA_DICTIONARY_DUPLICATES = f"""
SELECT area, count(*) AS listings, count(DISTINCT (city, state)) AS variants,
       count(DISTINCT (city, state)) > 1 AS conflict
FROM ({CLEANED_AREAS}) a GROUP BY area HAVING count(*) > 1
"""

ORPHAN_AREAS = f"""
WITH r AS (SELECT area, count(*) AS n FROM ({CLEANED_ROSTER}) x WHERE area IS NOT NULL GROUP BY area),
s AS (SELECT area, count(*) AS n FROM ({CLEANED_RESERVE}) x WHERE area IS NOT NULL GROUP BY area),
u AS (SELECT coalesce(r.area, s.area) AS area, coalesce(r.n, 0) AS roster_rows,
             coalesce(s.n, 0) AS reserve_rows FROM r FULL OUTER JOIN s ON r.area = s.area)
SELECT * FROM u WHERE area NOT IN (SELECT area FROM ({CLEANED_AREAS}) a WHERE area IS NOT NULL)
"""

ABSENCE_RATES_BY_AREA_MONTH = f"""
SELECT area, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(sum(posts) AS BIGINT) AS posts, CAST(sum(no_shows) AS BIGINT) AS no_shows,
       CAST(sum(early_leaves) AS BIGINT) AS early_leaves,
       CAST(sum(suspensions) AS BIGINT) AS suspensions,
       CAST(sum(employee_absences) AS BIGINT) AS employee_absences,
       CASE WHEN sum(posts) <> 0 THEN sum(employee_absences) / sum(posts) END AS absence_rate
FROM ({ROSTER_UPSERT_LATEST}) c WHERE day IS NOT NULL AND area IS NOT NULL
GROUP BY area, month
"""

WEEKDAY_ABSENCE_PROFILE = f"""
SELECT area, shift, role, CAST(isodow(day) AS INTEGER) AS weekday, count(*) AS days,
       avg(value) AS mean_value
FROM ({KEYED_SERIES}) s
WHERE measure = 'employee_absences' AND day BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
GROUP BY ALL
"""

TOP_ABSENCE_AREAS = f"""
SELECT CAST(row_number() OVER (ORDER BY no_shows DESC, area) AS INTEGER) AS rank, area,
       no_shows, posts
FROM (SELECT area, CAST(coalesce(sum(no_shows), 0) AS BIGINT) AS no_shows,
             CAST(coalesce(sum(posts), 0) AS BIGINT) AS posts
      FROM ({ROSTER_UPSERT_LATEST}) c
      WHERE day BETWEEN DATE '2021-10-03' AND DATE '2021-12-31' AND area IS NOT NULL
      GROUP BY area) t
ORDER BY no_shows DESC, area LIMIT 10
"""

ROSTER_LATE_ARRIVALS = f"""
SELECT batch_id, min(loaded_at) AS first_loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE day IS NULL) AS undated,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - day > 2) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - day) AS INTEGER) AS max_lateness
FROM ({CLEANED_ROSTER}) r GROUP BY batch_id
"""

STANDBY_COVERAGE_HISTORY = f"""
SELECT s.day, s.value AS employee_absences, CAST(coalesce(b.standby, 0) AS BIGINT) AS standby,
       CAST(greatest(0, s.value - coalesce(b.standby, 0)) AS BIGINT) AS shortfall
FROM ({SEGMENT_SERIES}) s
LEFT JOIN ({STANDBY_DAILY}) b ON b.day = s.day
WHERE s.measure = 'employee_absences'
"""

FIT_SUBSET_AR_OLS_ONE_LAG = f"""
WITH w AS (SELECT * FROM ({_WINDOWS}) x WHERE measure IN ('early_leaves', 'suspensions')),
lg AS (SELECT w.*, sp.lags[1] AS l1 FROM w JOIN model_specs sp
         ON sp.measure = w.measure AND sp.selected AND NOT sp.auto),
pairs AS (SELECT a.area, a.shift, a.role, a.measure, a.l1, a.value AS y, b.value AS x
          FROM lg a JOIN lg b ON b.area = a.area AND b.shift = a.shift AND b.role = a.role
                             AND b.measure = a.measure AND b.position = a.position - a.l1),
st AS (SELECT area, shift, role, measure, min(value) = max(value) AS constant,
              min(value) AS v0 FROM w GROUP BY ALL),
fit AS (SELECT area, shift, role, measure, any_value(l1) AS l1, count(*) AS n,
               regr_slope(y, x) AS b, regr_intercept(y, x) AS c,
               count(*) * sum(x * x) - sum(x) * sum(x) AS det
        FROM pairs GROUP BY ALL)
SELECT f.area, f.shift, f.role, f.measure,
       CASE WHEN st.constant THEN 'constant' WHEN f.det = 0 THEN 'singular' ELSE 'ok' END AS status,
       CASE WHEN NOT st.constant AND f.det <> 0 THEN CAST(f.n AS INTEGER) END AS n_used,
       CASE WHEN NOT st.constant AND f.det <> 0 THEN f.l1 END AS lag_1, CAST(NULL AS INTEGER) AS lag_2,
       CASE WHEN NOT st.constant AND f.det <> 0 THEN f.c END AS const,
       CASE WHEN NOT st.constant AND f.det <> 0 THEN f.b END AS coef_1,
       CAST(NULL AS DOUBLE) AS coef_2,
       CASE WHEN st.constant THEN CAST(st.v0 AS DOUBLE)
            WHEN f.det <> 0 AND f.b <> 1 THEN f.c / (1 - f.b) END AS mean
FROM fit f JOIN st USING (area, shift, role, measure)
"""

_SERIES_KEY = ("area", "shift", "role", "measure", "origin")


def _same(left: str, right: str) -> str:
    return " AND ".join(f"{left}.{k} = {right}.{k}" for k in _SERIES_KEY)


def _ols_fits(windows: str) -> str:
    """Least-squares fits of the selected candidates on windows with an origin column."""
    return f"""
WITH w AS (SELECT * FROM ({windows}) x WHERE measure IN ('no_shows', 'early_leaves', 'suspensions')),
lg AS (SELECT w.*, sp.lags[1] AS l1, sp.lags[2] AS l2, len(sp.lags) AS k,
              greatest(sp.lags[1], coalesce(sp.lags[2], 0)) AS p
       FROM w JOIN model_specs sp ON sp.measure = w.measure AND sp.selected AND NOT sp.auto),
obs AS (SELECT a.area, a.shift, a.role, a.measure, a.origin, a.l1, a.l2, a.k,
               CAST(a.value AS HUGEINT) AS y, CAST(b.value AS HUGEINT) AS x1,
               CAST(coalesce(c.value, 0) AS HUGEINT) AS x2
        FROM lg a
        JOIN lg b ON {_same("b", "a")} AND b.position = a.position - a.l1
        LEFT JOIN lg c ON {_same("c", "a")} AND c.position = a.position - a.l2
        WHERE a.position > a.p),
st AS (SELECT area, shift, role, measure, origin, min(value) = max(value) AS constant,
              min(value) AS v0 FROM w GROUP BY ALL),
sums AS (SELECT area, shift, role, measure, origin, any_value(l1) AS l1, any_value(l2) AS l2,
                any_value(k) AS k, CAST(count(*) AS HUGEINT) AS n, sum(y) AS sy,
                sum(x1) AS s1, sum(x2) AS s2, sum(x1 * x1) AS s11, sum(x2 * x2) AS s22,
                sum(x1 * x2) AS s12, sum(x1 * y) AS s1y, sum(x2 * y) AS s2y
         FROM obs GROUP BY ALL),
cen AS (SELECT *, n * s11 - s1 * s1 AS c11, n * s22 - s2 * s2 AS c22, n * s12 - s1 * s2 AS c12,
               n * s1y - s1 * sy AS c1y, n * s2y - s2 * sy AS c2y FROM sums),
sol AS (SELECT *, CASE WHEN l2 IS NOT NULL THEN c11 * c22 - c12 * c12 ELSE c11 END AS det
        FROM cen),
est AS (SELECT s.*, st.constant, st.v0,
               CASE WHEN st.constant THEN 'constant'
                    WHEN s.n <= s.k OR s.det = 0 THEN 'singular' ELSE 'ok' END AS status
        FROM sol s JOIN st USING (area, shift, role, measure, origin)),
coef AS (SELECT *,
                CASE WHEN status = 'ok' THEN
                     CASE WHEN l2 IS NOT NULL THEN CAST(c22 * c1y - c12 * c2y AS DOUBLE) / CAST(det AS DOUBLE)
                          ELSE CAST(c1y AS DOUBLE) / CAST(det AS DOUBLE) END END AS b1,
                CASE WHEN status = 'ok' AND l2 IS NOT NULL
                     THEN CAST(c11 * c2y - c12 * c1y AS DOUBLE) / CAST(det AS DOUBLE) END AS b2
         FROM est),
fin AS (SELECT *, CASE WHEN status = 'ok'
                       THEN (CAST(sy AS DOUBLE) - b1 * CAST(s1 AS DOUBLE)
                             - coalesce(b2, 0.0) * CAST(s2 AS DOUBLE)) / CAST(n AS DOUBLE) END AS c
        FROM coef)
SELECT area, shift, role, measure, origin, status,
       CASE WHEN status = 'ok' THEN CAST(n AS INTEGER) END AS n_used,
       l1 AS lag_1, l2 AS lag_2, c AS const, b1 AS coef_1, b2 AS coef_2,
       CASE WHEN constant THEN CAST(v0 AS DOUBLE)
            WHEN status = 'ok' AND b1 + coalesce(b2, 0.0) <> 1 THEN c / (1 - (b1 + coalesce(b2, 0.0)))
       END AS mean
FROM fin
"""


def _ols_forecasts(windows: str) -> str:
    """Seven-day recursions of the least-squares fits, with headcounts."""
    return f"""
WITH RECURSIVE fits AS ({_ols_fits(windows)}),
hist AS (SELECT area, shift, role, measure, origin, list(CAST(value AS DOUBLE) ORDER BY day) AS h
         FROM ({windows}) w GROUP BY ALL),
base AS (SELECT f.*, hist.h FROM fits f JOIN hist USING (area, shift, role, measure, origin)),
rec AS (SELECT area, shift, role, measure, origin, 0 AS step, h AS y FROM base WHERE status = 'ok'
        UNION ALL
        SELECT r.area, r.shift, r.role, r.measure, r.origin, r.step + 1,
               list_append(r.y, b.const + (b.coef_1 * r.y[len(r.y) + 1 - b.lag_1]
                                           + coalesce(b.coef_2 * r.y[len(r.y) + 1 - b.lag_2], 0.0)))
        FROM rec r JOIN base b ON {_same("b", "r")}
        WHERE r.step < 7),
fc AS (SELECT r.area, r.shift, r.role, r.measure, r.origin, s.step,
              r.y[len(r.y) - 7 + s.step] AS forecast
       FROM rec r, range(1, 8) s(step) WHERE r.step = 7
       UNION ALL
       SELECT b.area, b.shift, b.role, b.measure, b.origin, s.step,
              CASE WHEN b.status = 'constant' THEN b.mean END AS forecast
       FROM base b, range(1, 8) s(step) WHERE b.status <> 'ok')
SELECT fc.area, fc.shift, fc.role, fc.measure, fc.origin, b.status, CAST(fc.step AS INTEGER) AS step,
       fc.origin + CAST(fc.step AS INTEGER) AS day, fc.forecast,
       CASE WHEN isfinite(fc.forecast) THEN CAST(ceil(round(fc.forecast, 9)) AS BIGINT) END AS headcount
FROM fc JOIN base b ON {_same("b", "fc")}
"""


_CUTOFF_WINDOWS = f"SELECT w.*, DATE '2021-12-31' AS origin FROM ({_WINDOWS}) w"

FIT_SUBSET_AR_OLS = f"""
SELECT area, shift, role, measure, status, n_used, CASE WHEN status = 'ok' THEN lag_1 END AS lag_1,
       CASE WHEN status = 'ok' THEN lag_2 END AS lag_2, const, coef_1, coef_2, mean
FROM ({_ols_fits(_CUTOFF_WINDOWS)}) f
"""

OLS_FORECAST = f"""
SELECT area, shift, role, measure, step, day, forecast, headcount
FROM ({_ols_forecasts(_CUTOFF_WINDOWS)}) f
"""

# Windows of the selected candidates ending at each month end from 2021-06-30 to 2022-02-28.
_BACKTEST_WINDOWS = f"""
SELECT s.*, o.origin, sp.window_days,
       CAST(sp.window_days - (o.origin - s.day) AS INTEGER) AS position
FROM ({KEYED_SERIES}) s
JOIN (SELECT measure, window_days FROM model_specs WHERE selected AND NOT auto) sp
  ON sp.measure = s.measure
JOIN (SELECT CAST(last_day(DATE '2021-06-01' + to_months(CAST(i AS INTEGER))) AS DATE) AS origin
      FROM range(0, 9) t(i)) o
  ON s.day <= o.origin AND s.day > o.origin - sp.window_days
"""

OLS_ROLLING_BACKTEST = f"""
WITH f AS ({_ols_forecasts(_BACKTEST_WINDOWS)}),
pairs AS (SELECT f.*, CAST(a.value AS DOUBLE) AS actual, CAST(f.headcount AS DOUBLE) AS hc
          FROM f LEFT JOIN ({KEYED_SERIES}) a
            ON a.area = f.area AND a.shift = f.shift AND a.role = f.role
           AND a.measure = f.measure AND a.day = f.day)
SELECT area, shift, role, measure, origin, any_value(status) AS status,
       avg(abs(actual - hc)) FILTER (WHERE actual IS NOT NULL AND hc IS NOT NULL) AS mae,
       avg(CASE WHEN actual = 0 THEN CASE WHEN hc <> 0 THEN 'inf'::DOUBLE ELSE 'nan'::DOUBLE END
                ELSE abs(actual - hc) / abs(actual) END)
         FILTER (WHERE actual IS NOT NULL AND hc IS NOT NULL) AS mape
FROM pairs GROUP BY area, shift, role, measure, origin
"""

# Reference SQL per job name; jobs without an exact SQL statement are absent.
BY_JOB = {
    "fit_subset_ar_ols": FIT_SUBSET_AR_OLS,
    "ols_forecast": OLS_FORECAST,
    "partial_autocorrelation": PARTIAL_AUTOCORRELATION,
    "ols_rolling_backtest": OLS_ROLLING_BACKTEST,
    "load_roster": CLEANED_ROSTER,
    "load_reserve": CLEANED_RESERVE,
    "load_area_sites": CLEANED_AREAS,
    "standby_daily": STANDBY_DAILY,
    "daily_base": DAILY_BASE,
    "export_daily_base": DAILY_BASE,
    "read_daily_base_export": DAILY_BASE,
    "area_mean_salary": AREA_MEAN_SALARY,
    "table_audit": TABLE_AUDIT,
    "export_holdout": HOLDOUT_ROSTER,
    "roster_stream_load": CLEANED_ROSTER,
    "reserve_stream_standby": STANDBY_DAILY,
    "daily_base_incremental": DAILY_BASE,
    "standby_by_key_daily": STANDBY_BY_KEY_DAILY,
    "daily_base_by_key": DAILY_BASE_BY_KEY,
    "series_coverage": SERIES_COVERAGE,
    "build_series": KEYED_SERIES,
    "segment_series": SEGMENT_SERIES,
    "trailing_window": TRAILING_WINDOW,
    "holdout_steps": HOLDOUT_STEPS,
    "mean_baseline": MEAN_BASELINE,
    "series_summary": SERIES_SUMMARY,
    "autocorrelation": AUTOCORRELATION,
    "roster_exact_dedup": ROSTER_EXACT_DEDUP,
    "roster_upsert_latest": ROSTER_UPSERT_LATEST,
    "roster_stream_upsert": ROSTER_UPSERT_LATEST,
    "reserve_dedup_by_id": RESERVE_DEDUP_BY_ID,
    "area_dictionary_duplicates": AREA_DICTIONARY_DUPLICATES,
    "orphan_areas": ORPHAN_AREAS,
    "absence_rates_by_area_month": ABSENCE_RATES_BY_AREA_MONTH,
    "weekday_absence_profile": WEEKDAY_ABSENCE_PROFILE,
    "top_absence_areas": TOP_ABSENCE_AREAS,
    "roster_late_arrivals": ROSTER_LATE_ARRIVALS,
    "standby_coverage_history": STANDBY_COVERAGE_HISTORY,
}

ROSTER_DAILY_MEASURES = f"""
SELECT area, shift, role, day, count(*) AS rows, {_SUMS}
FROM ({CLEANED_ROSTER}) r
WHERE day IS NOT NULL AND area IS NOT NULL AND shift IS NOT NULL AND role IS NOT NULL
GROUP BY area, shift, role, day
"""


def _fractional(c: str) -> str:
    s = f"trim({c}, {_WS})"
    return (f"coalesce(regexp_full_match({s}, {_DEC}) AND "
            f"abs(TRY_CAST({s} AS DOUBLE)) <> floor(abs(TRY_CAST({s} AS DOUBLE))), false)")


ROSTER_QUARANTINE = f"""
SELECT * FROM (
  SELECT x.*, CASE
    WHEN {_day('x.day')} IS NULL THEN 'bad_day'
    WHEN coalesce(trim(x.area, ' '), '') = '' OR coalesce(trim(x.shift, ' '), '') = ''
      OR coalesce(trim(x.role, ' '), '') = '' OR coalesce(trim(x.contract, ' '), '') = ''
      THEN 'missing_key'
    WHEN {_int_part('x.posts')} IS NULL OR {_fractional('x.posts')}
      OR {_count('x.no_shows')} IS NULL OR {_fractional('x.no_shows')}
      OR {_count('x.vacations')} IS NULL OR {_fractional('x.vacations')}
      OR {_count('x.early_leaves')} IS NULL OR {_fractional('x.early_leaves')}
      OR {_count('x.trainings')} IS NULL OR {_fractional('x.trainings')}
      OR {_count('x.suspensions')} IS NULL OR {_fractional('x.suspensions')}
      THEN 'bad_count' END AS reason
  FROM roster_extract x) t
WHERE reason IS NOT NULL
"""


def _profile_row(c: str) -> str:
    parsed = _day(c) if c == "day" else _int_part(c)
    frac = "0" if c == "day" else f"count(*) FILTER (WHERE {_fractional(c)})"
    return (f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} = 'NULL') AS sentinels, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> 'NULL' AND {parsed} IS NULL) AS unparseable, "
            f"CAST({frac} AS BIGINT) AS fractional FROM roster_extract")


ROSTER_QUALITY_PROFILE = "\nUNION ALL\n".join(_profile_row(c) for c in (
    "day", "posts", "no_shows", "vacations", "early_leaves", "trainings", "suspensions"))

BY_JOB.update({
    "roster_stream_daily_measures": ROSTER_DAILY_MEASURES,
    "roster_quarantine": ROSTER_QUARANTINE,
    "roster_quality_profile": ROSTER_QUALITY_PROFILE,
})


def _latest_versions(loaded: str) -> str:
    """The last version of each contract-day among the extract's rows that ``loaded`` selects."""
    return f"SELECT * FROM ({ROSTER_UPSERT_LATEST.replace('FROM c WHERE', f'FROM c WHERE {loaded} AND')}) v"


ABSENCES_KNOWN_AT_CUTOFF = f"""
WITH final AS ({_latest_versions('true')}),
known AS ({_latest_versions("loaded_at < TIMESTAMP '2022-01-01'")})
SELECT f.area, f.shift, f.role, f.day, {', '.join(
    f"CAST(coalesce(sum(k.{m}), 0) AS BIGINT) AS {m}_known, CAST(coalesce(sum(f.{m}), 0) AS BIGINT) AS {m}_final"
    for m in ("no_shows", "early_leaves", "suspensions"))}
FROM final f LEFT JOIN known k USING (area, shift, role, day, contract)
WHERE f.day BETWEEN DATE '2020-01-01' AND DATE '2021-12-31'
GROUP BY f.area, f.shift, f.role, f.day
"""


def _folded(c: str) -> str:
    return f"trim(regexp_replace(upper(strip_accents({c})), '[ \\t\\r\\n\u00a0\u202f]+', ' ', 'g'), ' ')"


MATCH_ORPHAN_AREAS = f"""
WITH listed AS (SELECT {_folded('area')} AS name, count(DISTINCT area) AS n, min(area) AS area
                FROM ({CLEANED_AREAS}) a WHERE area IS NOT NULL GROUP BY 1)
SELECT o.*, coalesce(l.n, 0) AS candidates,
       CASE WHEN l.n = 1 THEN 'matched' WHEN l.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status,
       CASE WHEN l.n = 1 THEN l.area END AS matched_area
FROM ({ORPHAN_AREAS}) o LEFT JOIN listed l ON l.name = {_folded('o.area')}
"""

BY_JOB.update({"absences_known_at_cutoff": ABSENCES_KNOWN_AT_CUTOFF, "match_orphan_areas": MATCH_ORPHAN_AREAS})
