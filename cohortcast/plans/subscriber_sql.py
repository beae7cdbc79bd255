"""Expected-result SQL (DuckDB dialect) for the subscriber jobs.

Each constant states, over views named like the input tables, what the
corresponding job in ``subscriber_jobs`` returns. The test suite runs both and
compares them; the SQL is a specification, not an execution path.
"""

_WALLCLOCK = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"


def _parse(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_WALLCLOCK}) "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def _hours(a: str, b: str) -> str:
    return f"floor(date_diff('second', {a}, {b}) / 60) / 60.0"


PARSED_EVENTS_CTE = f"""
parsed AS (
  SELECT row_seq, id_for_vendor, subscriber, app_session_id, feature_name, usage_duration,
         accepted, device, country,
         {_parse('device_timestamp')} AS ts,
         {_parse('install_date')} AS inst,
         {_parse('subscription_date')} AS sub
  FROM usage_events
),
timed AS (
  SELECT *, {_hours('inst', 'ts')} AS hours_since_install,
            {_hours('inst', 'sub')} AS hours_to_subscribe
  FROM parsed WHERE ts IS NOT NULL AND inst IS NOT NULL
),
cohort AS (
  SELECT row_seq, id_for_vendor, ts AS device_timestamp, inst AS install_date,
         sub AS subscription_date, hours_since_install, hours_to_subscribe, subscriber,
         app_session_id, feature_name, usage_duration, accepted, device, country
  FROM timed
  WHERE hours_since_install BETWEEN 0 AND 24
    AND (hours_to_subscribe IS NULL OR hours_to_subscribe > 24)
)"""

EVENT_LIFECYCLE_HOURS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT row_seq, id_for_vendor, hours_since_install, hours_to_subscribe FROM timed
"""

FIRST_DAY_COHORT_EVENTS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT * FROM cohort
"""

LATE_CONVERTER_EVENTS_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT * FROM cohort WHERE hours_to_subscribe IS NOT NULL
"""

FILTER_LOSS_REPORT_SQL = f"""
WITH {PARSED_EVENTS_CTE},
n AS (
  SELECT (SELECT count(*) FROM usage_events) AS n0,
         (SELECT count(*) FROM timed) AS n1,
         (SELECT count(*) FROM timed WHERE hours_since_install <= 24) AS n2,
         (SELECT count(*) FROM timed WHERE hours_since_install <= 24
            AND (hours_to_subscribe IS NULL OR hours_to_subscribe > 24)) AS n3,
         (SELECT count(*) FROM cohort) AS n4
),
steps AS (
  SELECT 'parse' AS step, 1 AS step_order, n0 AS rows_in, n1 AS rows_out FROM n
  UNION ALL SELECT 'horizon', 2, n1, n2 FROM n
  UNION ALL SELECT 'early_subscription', 3, n2, n3 FROM n
  UNION ALL SELECT 'before_install', 4, n3, n4 FROM n
)
SELECT step, step_order::INTEGER AS step_order, rows_in::BIGINT AS rows_in,
       rows_out::BIGINT AS rows_out,
       CASE WHEN rows_in > 0 THEN 1 - rows_out / rows_in END AS loss
FROM steps
"""

USER_ACTIVITY_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT id_for_vendor,
       coalesce(sum(usage_duration), 0.0) AS total_usage_time,
       count(DISTINCT feature_name) AS num_unique_features,
       count(DISTINCT app_session_id) AS num_of_unique_sessions,
       avg(accepted) AS accepted_mean,
       count(accepted) AS actions_count,
       avg(subscriber) AS subscriber_mean
FROM cohort GROUP BY id_for_vendor
"""

ACTIONS_PER_SESSION_SQL = f"""
WITH {PARSED_EVENTS_CTE},
s AS (SELECT id_for_vendor, app_session_id, count(accepted) AS n FROM cohort GROUP BY 1, 2)
SELECT id_for_vendor, avg(n) AS action_per_session FROM s GROUP BY 1
"""

_GAPS_CTE = """
gaps AS (
  SELECT id_for_vendor,
         date_diff('second', lag(device_timestamp) OVER (
             PARTITION BY id_for_vendor, app_session_id ORDER BY device_timestamp),
           device_timestamp) AS gap
  FROM cohort
),
gap_stats AS (
  SELECT id_for_vendor,
         avg(gap) AS delta_s_between_sessions_mean,
         quantile_cont(gap, 0.5) AS delta_s_between_sessions_median,
         coalesce(stddev_samp(gap), 0.0) AS delta_s_between_sessions_std
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1
)"""

EVENT_GAP_STATS_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_GAPS_CTE}
SELECT * FROM gap_stats
"""

_OPENING_CTE = """
opening AS (
  SELECT id_for_vendor, app_session_id,
         first(usage_duration ORDER BY device_timestamp, row_seq)
           FILTER (WHERE usage_duration IS NOT NULL) AS first_dur
  FROM cohort GROUP BY 1, 2
),
opening_user AS (
  SELECT id_for_vendor, coalesce(sum(first_dur), 0.0) AS time_first_session
  FROM opening GROUP BY 1
)"""

SESSION_OPENING_TIME_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_OPENING_CTE}
SELECT * FROM opening_user
"""

_DEVICE_CTE = """
first_device AS (
  SELECT id_for_vendor,
         lower(first(device ORDER BY row_seq) FILTER (WHERE device IS NOT NULL)) AS d
  FROM cohort GROUP BY 1
),
device_family AS (
  SELECT id_for_vendor,
         CASE WHEN d LIKE '%ipad%' THEN 'ipad' WHEN d LIKE '%iphone%' THEN 'iphone'
              WHEN d LIKE '%ipod%' THEN 'ipod' ELSE d END AS device
  FROM first_device
)"""

DEVICE_ONE_HOT_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_DEVICE_CTE}
SELECT id_for_vendor, device,
       (coalesce(device = 'ipad', false))::INTEGER AS device_ipad,
       (coalesce(device = 'iphone', false))::INTEGER AS device_iphone,
       (coalesce(device = 'ipod', false))::INTEGER AS device_ipod
FROM device_family
"""

_TIERS_CTE = """
yr AS (SELECT entity, gdp_per_capita_ppp AS v FROM country_indicator WHERE year = 2020),
edges AS (
  SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3
  FROM yr
),
base AS (
  SELECT DISTINCT entity AS country,
         ((v > q1)::INTEGER + (v > q2)::INTEGER + (v > q3)::INTEGER) AS gdp_value
  FROM yr, edges
),
fixed(country, gdp_value) AS (VALUES
  ('Yemen', 0), ('Venezuela', 0), ('Eritrea', 0), ('Congo - Brazzaville', 0),
  ('Bosnia & Herzegovina', 2), ('Macedonia', 2), ('Taiwan', 3)),
patched AS (
  SELECT * FROM base WHERE country NOT IN (SELECT country FROM fixed)
  UNION ALL SELECT * FROM fixed
),
alias(country, target) AS (VALUES
  ('Hong Kong (China)', 'Hong Kong'), ('Myanmar (Burma)', 'Myanmar')),
alias_rows AS (
  SELECT a.country, p.gdp_value FROM alias a JOIN patched p ON p.country = a.target
),
tiers AS (
  SELECT * FROM patched WHERE country NOT IN (SELECT country FROM alias_rows)
  UNION ALL SELECT * FROM alias_rows
)"""

COUNTRY_GDP_TIERS_SQL = f"""
WITH {_TIERS_CTE}
SELECT country, gdp_value::INTEGER AS gdp_value FROM tiers
"""

USER_COUNTRY_TIER_SQL = f"""
WITH {PARSED_EVENTS_CTE}, {_TIERS_CTE},
first_country AS (
  SELECT id_for_vendor, first(country ORDER BY row_seq) AS country FROM cohort GROUP BY 1
)
SELECT f.id_for_vendor, f.country, t.gdp_value::INTEGER AS gdp_value
FROM first_country f LEFT JOIN tiers t ON t.country = f.country
"""

_FEATURES_CTE = f"""
{_TIERS_CTE}, {_GAPS_CTE}, {_DEVICE_CTE},
per_user AS (
  SELECT id_for_vendor,
         coalesce(sum(usage_duration), 0.0) / 3600.0 AS total_usage_time,
         count(DISTINCT feature_name) AS num_unique_features,
         count(DISTINCT app_session_id) AS num_of_unique_sessions,
         avg(accepted) AS accepted_mean,
         count(accepted) AS actions_count,
         floor(avg(subscriber))::INTEGER AS subscriber,
         first(country ORDER BY row_seq) AS country
  FROM cohort GROUP BY 1
),
per_session AS (
  SELECT id_for_vendor, app_session_id, count(accepted) AS n FROM cohort GROUP BY 1, 2
),
aps AS (SELECT id_for_vendor, avg(n) AS action_per_session FROM per_session GROUP BY 1),
features AS (
  SELECT u.id_for_vendor, u.total_usage_time, u.num_unique_features,
         u.num_of_unique_sessions, u.accepted_mean, u.actions_count,
         t.gdp_value::INTEGER AS gdp_value,
         coalesce(g.delta_s_between_sessions_mean, 0.0) AS delta_s_between_sessions_mean,
         coalesce(g.delta_s_between_sessions_median, 0.0) AS delta_s_between_sessions_median,
         coalesce(g.delta_s_between_sessions_std, 0.0) AS delta_s_between_sessions_std,
         (coalesce(d.device = 'ipad', false))::INTEGER AS device_ipad,
         (coalesce(d.device = 'iphone', false))::INTEGER AS device_iphone,
         (coalesce(d.device = 'ipod', false))::INTEGER AS device_ipod,
         a.action_per_session,
         u.total_usage_time * u.num_of_unique_sessions * a.action_per_session
           AS normalize_usage_time,
         u.subscriber
  FROM per_user u
  JOIN tiers t ON t.country = u.country
  JOIN aps a ON a.id_for_vendor = u.id_for_vendor
  LEFT JOIN gap_stats g ON g.id_for_vendor = u.id_for_vendor
  LEFT JOIN device_family d ON d.id_for_vendor = u.id_for_vendor
  WHERE u.actions_count > 0
)"""

FEATURES_CTE = f"{PARSED_EVENTS_CTE}, {_FEATURES_CTE}"

SUBSCRIBER_FEATURE_TABLE_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
"""

USER_LABEL_COUNTS_SQL = f"""
WITH {PARSED_EVENTS_CTE},
labels AS (SELECT id_for_vendor, first(subscriber ORDER BY row_seq) AS subscriber
           FROM cohort GROUP BY 1)
SELECT subscriber::INTEGER AS subscriber, count(*) AS users FROM labels GROUP BY 1
"""

LABEL_ATTRITION_SQL = f"""
WITH {FEATURES_CTE},
parsed_labels AS (SELECT id_for_vendor, first(subscriber ORDER BY row_seq) AS subscriber
                  FROM timed GROUP BY 1),
cohort_labels AS (SELECT id_for_vendor, first(subscriber ORDER BY row_seq) AS subscriber
                  FROM cohort GROUP BY 1)
SELECT 'parsed' AS stage, subscriber::INTEGER AS subscriber, count(*) AS users
FROM parsed_labels GROUP BY 2
UNION ALL
SELECT 'cohort', subscriber::INTEGER, count(*) FROM cohort_labels GROUP BY 2
UNION ALL
SELECT 'features', subscriber::INTEGER, count(*) FROM features GROUP BY 2
"""

_FEATURE_NAMES = [
    "total_usage_time", "num_unique_features", "num_of_unique_sessions", "accepted_mean",
    "actions_count", "gdp_value", "delta_s_between_sessions_mean",
    "delta_s_between_sessions_median", "delta_s_between_sessions_std", "device_ipad",
    "device_iphone", "device_ipod", "action_per_session", "normalize_usage_time",
]


def _long(source: str, names: list[str]) -> str:
    casts = ", ".join(f"{c}::DOUBLE AS {c}" for c in names)
    return (f"(UNPIVOT (SELECT id_for_vendor, subscriber, {casts} FROM {source}) "
            f"ON {', '.join(names)} INTO NAME feature VALUE value)")


CLASS_POPULATIONS_SQL = f"""
WITH {FEATURES_CTE}
SELECT id_for_vendor, subscriber,
       CASE WHEN subscriber = 1 THEN 'subscribers' WHEN subscriber = 0 THEN 'non_subscribers' END
         AS population
FROM features
"""

CLASS_RATIO_SQL = f"""
WITH {FEATURES_CTE},
c AS (SELECT count(*) FILTER (WHERE subscriber = 1) AS positives,
             count(*) FILTER (WHERE subscriber = 0) AS negatives FROM features)
SELECT positives, negatives,
       CASE WHEN negatives > 0 THEN positives / negatives END AS ratio,
       CASE WHEN negatives > 0 THEN 100.0 * positives / negatives END AS ratio_pct
FROM c
"""

NO_SKILL_METRICS_SQL = f"""
WITH {FEATURES_CTE},
p AS (SELECT coalesce(avg(subscriber), 0.0) AS precision FROM features)
SELECT precision, 0.5 AS recall,
       CASE WHEN precision + 0.5 > 0 THEN 2 * precision * 0.5 / (precision + 0.5) ELSE 0.0 END AS f1
FROM p
"""

OUTLIER_RULES_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
WHERE total_usage_time < 8 AND actions_count < 100 AND delta_s_between_sessions_mean < 500
  AND delta_s_between_sessions_median < 500 AND delta_s_between_sessions_std < 400
  AND action_per_session < 30 AND normalize_usage_time < 250
"""

ROWS_WITH_NULLS_SQL = """
SELECT * FROM usage_events
WHERE row_seq IS NULL OR id_for_vendor IS NULL OR device_timestamp IS NULL
   OR install_date IS NULL OR subscription_date IS NULL OR subscriber IS NULL
   OR app_session_id IS NULL OR feature_name IS NULL OR usage_duration IS NULL
   OR isnan(usage_duration) OR accepted IS NULL OR device IS NULL OR country IS NULL
"""

USER_EVENTS_LOOKUP_SQL = """
WITH top AS (
  SELECT id_for_vendor FROM usage_events GROUP BY 1 ORDER BY count(*) DESC, id_for_vendor LIMIT 1
)
SELECT * FROM usage_events WHERE id_for_vendor = (SELECT id_for_vendor FROM top)
"""

DESCRIBE_BY_CLASS_SQL = f"""
WITH {FEATURES_CTE}, {_OPENING_CTE},
fo AS (SELECT f.*, coalesce(o.time_first_session, 0.0) AS time_first_session
       FROM features f LEFT JOIN opening_user o USING (id_for_vendor)),
l AS (SELECT * FROM {_long('fo', _FEATURE_NAMES + ['time_first_session'])} WHERE value IS NOT NULL)
SELECT feature, subscriber, count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY feature, subscriber
"""

_CORR_COLUMNS = _FEATURE_NAMES + ["subscriber"]

FEATURE_CORRELATION_SQL = f"""
WITH {FEATURES_CTE},
x AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in _CORR_COLUMNS)} FROM features),
pairs AS (
  {' UNION ALL '.join(
      f"SELECT '{a}' AS a, '{b}' AS b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
      f"covar_samp({a}, {b}) AS c, var_samp({a}) AS va, var_samp({b}) AS vb FROM x"
      for a in _CORR_COLUMNS for b in _CORR_COLUMNS)}
)
SELECT a, b,
       CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN greatest(-1.0, least(1.0, c / sqrt(va * vb))) END AS r
FROM pairs
"""

BOX_STATS_SQL = f"""
WITH {FEATURES_CTE},
l AS (SELECT * FROM {_long('features', _FEATURE_NAMES)} WHERE value IS NOT NULL),
g AS (
  SELECT feature, CASE WHEN subscriber = 1 THEN 'subscribers' ELSE 'non_subscribers' END AS "group",
         value FROM l WHERE subscriber IN (0, 1)
  UNION ALL SELECT feature, 'all', value FROM l
),
q AS (
  SELECT feature, "group", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM g GROUP BY 1, 2
)
SELECT g.feature, g."group", q.q1, q.median, q.q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
         AS n_outliers
FROM g JOIN q USING (feature, "group")
GROUP BY g.feature, g."group", q.q1, q.median, q.q3
"""

FEATURE_HISTOGRAM_SQL = f"""
WITH {FEATURES_CTE}, {_OPENING_CTE},
fo AS (SELECT f.subscriber, coalesce(o.time_first_session, 0.0) AS v
       FROM features f LEFT JOIN opening_user o USING (id_for_vendor)),
inr AS (SELECT subscriber, least(floor(v / 8)::INTEGER, 49) AS bin FROM fo WHERE v BETWEEN 0 AND 400),
classes AS (SELECT DISTINCT subscriber FROM fo),
spine AS (SELECT subscriber, range::INTEGER AS bin FROM classes, range(50)),
cnt AS (SELECT subscriber, bin, count(*) AS n FROM inr GROUP BY 1, 2),
tot AS (SELECT subscriber, count(*) AS t FROM inr GROUP BY 1)
SELECT s.subscriber, s.bin, s.bin * 8.0 AS lower, (s.bin + 1) * 8.0 AS upper,
       coalesce(c.n, 0) AS count, coalesce(c.n, 0) / (t.t * 8.0) AS density
FROM spine s LEFT JOIN cnt c USING (subscriber, bin) LEFT JOIN tot t USING (subscriber)
"""

CONVERSION_LAG_SUMMARY_SQL = f"""
WITH {PARSED_EVENTS_CTE},
d AS (SELECT id_for_vendor, first(hours_to_subscribe ORDER BY row_seq) / 24.0 AS days
      FROM cohort WHERE hours_to_subscribe IS NOT NULL GROUP BY 1)
SELECT count(days) AS count, avg(days) AS mean,
       CASE WHEN count(days) >= 2 THEN stddev_samp(days) END AS std, min(days) AS min,
       quantile_cont(days, 0.25) AS q25, quantile_cont(days, 0.5) AS q50,
       quantile_cont(days, 0.75) AS q75, max(days) AS max
FROM d
"""

EVENT_INGEST_SQL = f"""
WITH {PARSED_EVENTS_CTE}
SELECT p.row_seq, p.id_for_vendor, p.ts AS device_timestamp, p.inst AS install_date,
       p.sub AS subscription_date, p.subscriber, p.app_session_id, p.feature_name,
       p.usage_duration, p.accepted, p.device, p.country
FROM parsed p JOIN usage_events u USING (row_seq)
WHERE p.ts IS NOT NULL AND p.inst IS NOT NULL AND (u.subscription_date IS NULL OR p.sub IS NOT NULL)
"""

_INSTALLS_CTE = f"""
seen AS (SELECT max({_parse('device_timestamp')}) AS last_seen FROM usage_events),
installs AS (
  SELECT *, date_trunc('month', install)::DATE AS install_month
  FROM (SELECT id_for_vendor, min({_parse('install_date')}) AS install, min({_parse('subscription_date')}) AS subscription
        FROM usage_events GROUP BY 1)
  WHERE install IS NOT NULL
)"""

INSTALL_COHORT_CONVERSION_SQL = f"""
WITH {_INSTALLS_CTE}
SELECT install_month, days, count(*) AS users,
       count(*) FILTER (date_diff('second', install, subscription) <= days * 86400) AS subscribers,
       count(*) FILTER (date_diff('second', install, subscription) <= days * 86400) / count(*) AS share,
       max(install) + days * INTERVAL 24 HOUR <= (SELECT last_seen FROM seen) AS complete
FROM installs, (SELECT unnest([1, 7, 14, 30, 60, 90])::INTEGER AS days) GROUP BY 1, 2
"""

INSTALL_COHORT_RETENTION_SQL = f"""
WITH {_INSTALLS_CTE},
active AS (
  SELECT DISTINCT id_for_vendor, floor(date_diff('second', install, {_parse('device_timestamp')}) / 604800)::INTEGER AS week
  FROM usage_events JOIN installs USING (id_for_vendor)
)
SELECT install_month, w.week, count(*) AS users, count(a.week) AS active, count(a.week) / count(*) AS share,
       max(install) + (w.week + 1) * INTERVAL 168 HOUR <= (SELECT last_seen FROM seen) AS complete
FROM installs i CROSS JOIN (SELECT unnest(range(13))::INTEGER AS week) w
LEFT JOIN active a ON a.id_for_vendor = i.id_for_vendor AND a.week = w.week GROUP BY 1, 2
"""

FIRST_DAY_ACTION_LIFT_SQL = f"""
WITH {PARSED_EVENTS_CTE},
labels AS (SELECT id_for_vendor, arg_min(subscriber, row_seq) AS label FROM cohort GROUP BY 1),
taken AS (
  SELECT DISTINCT id_for_vendor, trim(lower(feature_name), E' \\t\\r\\n') AS action FROM cohort
  WHERE trim(lower(feature_name), E' \\t\\r\\n') <> ''
)
SELECT action, count(*) AS users, count(*) FILTER (label = 1) AS subscribers,
       count(*) FILTER (label = 1) / count(*) AS subscription_rate,
       count(*) FILTER (label = 1) / count(*) / nullif((SELECT count(*) FILTER (label = 1) / count(*) FROM labels), 0) AS lift
FROM taken JOIN labels USING (id_for_vendor) GROUP BY 1
"""

SUBSCRIBER_FEATURE_DRIFT_SQL = f"""
WITH {FEATURES_CTE},
months AS (SELECT id_for_vendor, date_trunc('month', arg_min(install_date, row_seq))::DATE AS install_month FROM cohort GROUP BY 1),
long AS (
  {" UNION ALL ".join(f"SELECT id_for_vendor, '{c}' AS feature, {c}::DOUBLE AS value FROM features" for c in _FEATURE_NAMES)}
)
SELECT feature, install_month, count(*) AS users, avg(value) AS mean, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM long JOIN months USING (id_for_vendor) GROUP BY 1, 2
"""

SESSION_ACTION_TRANSITIONS_SQL = f"""
WITH {PARSED_EVENTS_CTE},
steps AS (
  SELECT id_for_vendor, action,
         coalesce(lead(action) OVER (PARTITION BY id_for_vendor, app_session_id ORDER BY device_timestamp, row_seq), '') AS next_action
  FROM (SELECT *, trim(lower(feature_name), E' \\t\\r\\n') AS action FROM cohort) WHERE action <> ''
)
SELECT action, next_action, count(*) AS transitions, count(DISTINCT id_for_vendor) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY action) AS share
FROM steps GROUP BY 1, 2
"""
