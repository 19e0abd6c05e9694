"""Reference SQL (DuckDB dialect) for the budget jobs, over views named after the extracts."""

from shiftcast.plans.reference_sql import (AREA_MEAN_SALARY, CLEANED_AREAS, CLEANED_ROSTER, KEYED_SERIES, ROSTER_UPSERT_LATEST,
                                           STANDBY_BY_KEY_DAILY, _DEC, _WS, _day)

SALARY_WEIGHTED_STANDBY_COST = f"""
SELECT s.*, m.mean_salary, s.post_days / day(last_day(s.month)) * m.mean_salary AS cost
FROM (SELECT area, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(standby) AS BIGINT) AS post_days
      FROM ({STANDBY_BY_KEY_DAILY}) d WHERE role = 'GUARD' AND shift = 'DAY' GROUP BY 1, 2) s
LEFT JOIN ({AREA_MEAN_SALARY}) m ON m.area = s.area
"""

ABSENCE_COST_HISTORY = f"""
WITH pay AS (
  SELECT area, shift, role, {_day('opened_on')} AS opened, {_day('closed_on')} AS closed,
         CASE WHEN regexp_full_match(trim(mean_salary, {_WS}), {_DEC}) THEN TRY_CAST(trim(mean_salary, {_WS}) AS DOUBLE) END AS salary
  FROM payroll_extract),
daily AS (SELECT area, shift, role, day, coalesce(sum(employee_absences), 0) AS n FROM ({ROSTER_UPSERT_LATEST}) c GROUP BY ALL),
priced AS (
  SELECT d.*, (SELECT avg(p.salary) FROM pay p WHERE p.area = d.area AND p.shift = d.shift AND p.role = d.role
               AND (p.opened IS NULL OR p.opened <= d.day) AND (p.closed IS NULL OR d.day < p.closed)) AS salary
  FROM daily d)
SELECT area, shift, role, CAST(date_trunc('month', day) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS absences,
       CAST(coalesce(sum(n) FILTER (salary IS NOT NULL), 0) AS BIGINT) AS priced_absences,
       sum(n * salary / day(last_day(day))) AS cost
FROM priced GROUP BY 1, 2, 3, 4
"""

ABSENCE_CHANGE_DRIVERS = f"""
WITH m AS (
  SELECT area, contract, CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(sum(employee_absences), 0) AS a, coalesce(sum(posts), 0) AS p
  FROM ({ROSTER_UPSERT_LATEST}) c WHERE day BETWEEN DATE '2020-01-01' AND DATE '2022-03-31' GROUP BY ALL),
pairs AS (
  SELECT coalesce(n.area, o.area) AS area, coalesce(n.month, o.next) AS month, o.a AS a0, o.p AS p0, n.a AS a1, n.p AS p1
  FROM m n FULL JOIN (SELECT *, CAST(month + INTERVAL 1 MONTH AS DATE) AS next FROM m) o
    ON n.area = o.area AND n.contract = o.contract AND n.month = o.next),
parts AS (
  SELECT *, CASE WHEN a0 IS NULL OR a1 IS NULL OR p0 = 0 THEN 0 ELSE a0 * (p1 - p0) / p0 END AS by_posts FROM pairs)
SELECT area, month, CAST(coalesce(sum(a0), 0) AS BIGINT) AS previous_absences, CAST(coalesce(sum(a1), 0) AS BIGINT) AS absences,
       CAST(coalesce(sum(a1) FILTER (a0 IS NULL), 0) AS BIGINT) AS contracts_gained,
       CAST(-coalesce(sum(a0) FILTER (a1 IS NULL), 0) AS BIGINT) AS contracts_lost,
       CAST(sum(by_posts) AS DOUBLE) AS posts_effect,
       CAST(coalesce(sum(a1 - a0 - by_posts) FILTER (a0 IS NOT NULL AND a1 IS NOT NULL), 0) AS DOUBLE) AS rate_effect
FROM parts WHERE month BETWEEN DATE '2020-02-01' AND DATE '2022-03-01' GROUP BY area, month
"""

IMPLAUSIBLE_SERIES_DAYS = f"""
WITH long AS (
  UNPIVOT (SELECT area, shift, role, day, coalesce(posts, 2147483647) AS most, posts IS NULL AS unknown, no_shows, early_leaves, suspensions
           FROM ({CLEANED_ROSTER}) r
           WHERE day BETWEEN DATE '2020-01-01' AND DATE '2022-03-31' AND area IS NOT NULL AND shift IS NOT NULL AND role IS NOT NULL)
  ON no_shows, early_leaves, suspensions INTO NAME measure VALUE n)
SELECT area, shift, role, measure, day, CAST(sum(n) AS BIGINT) AS value,
       count(*) FILTER (NOT unknown AND (n < 0 OR n > most)) AS suspect_rows,
       CAST(sum(n) FILTER (NOT unknown AND (n < 0 OR n > most)) AS BIGINT) AS suspect_value
FROM long GROUP BY ALL HAVING suspect_rows > 0
"""

SHARED_POOL_SAVINGS = f"""
WITH daily AS (
  SELECT l.state, l.city, s.area, s.day, s.value
  FROM ({KEYED_SERIES}) s JOIN (SELECT DISTINCT * FROM ({CLEANED_AREAS}) a WHERE city IS NOT NULL AND state IS NOT NULL) l ON l.area = s.area
  WHERE s.measure = 'employee_absences' AND s.role = 'GUARD' AND s.shift = 'DAY' AND year(s.day) = 2021),
own AS (SELECT state, city, area, greatest(list_sort(list(value))[347], 0) AS posts FROM daily GROUP BY ALL),
pooled AS (SELECT state, city, greatest(list_sort(list(value))[347], 0) AS posts
           FROM (SELECT state, city, day, sum(value) AS value FROM daily GROUP BY ALL) d GROUP BY ALL)
SELECT o.state, o.city, count(*) AS areas, CAST(sum(o.posts) AS BIGINT) AS separate_posts,
       CAST(any_value(p.posts) AS BIGINT) AS shared_posts, CAST(sum(o.posts) - any_value(p.posts) AS BIGINT) AS saved_posts
FROM own o JOIN pooled p ON p.state = o.state AND p.city = o.city GROUP BY o.state, o.city
"""
