"""Expected-result SQL (DuckDB dialect) for the sales jobs, as executable specifications."""

_CAL = """
month(d) AS month, day(d) AS day_of_month, dayofyear(d) AS day_of_year,
((day(d) - 1) // 7 + 1) AS week_of_month, weekofyear(d) AS week_of_year,
isodow(d) AS day_of_week, (isodow(d) >= 5)::INTEGER AS is_wknd, quarter(d) AS quarter,
((month(d) % 12) // 3) AS season"""


def _cal(col: str) -> str:
    return _CAL.replace("(d)", f"({col})")


BASE_CTE = f"""
pair_totals AS (
  SELECT store_id, sku_category, coalesce(sum(sales::DECIMAL(38,10)), 0) AS t
  FROM store_sales GROUP BY 1, 2
),
zero_pairs AS (SELECT store_id, sku_category, t::DOUBLE AS total_sales FROM pair_totals WHERE t = 0),
kept AS (
  SELECT s.* FROM store_sales s
  WHERE NOT EXISTS (SELECT 1 FROM zero_pairs z WHERE z.store_id = s.store_id AND z.sku_category = s.sku_category)
),
kept_future AS (
  SELECT f.* FROM store_sales_future f
  WHERE NOT EXISTS (SELECT 1 FROM zero_pairs z WHERE z.store_id = f.store_id AND z.sku_category = f.sku_category)
),
panel AS (
  SELECT sku_category, date, avg(sales) AS sales, avg(onpromotion) AS onpromotion, count(*) AS n_rows
  FROM kept GROUP BY 1, 2
),
cat_totals AS (SELECT sku_category, coalesce(sum(sales), 0.0) AS total_sales FROM kept GROUP BY 1),
cat_edges AS (
  SELECT quantile_cont(total_sales, 0.25) AS q1, quantile_cont(total_sales, 0.5) AS q2,
         quantile_cont(total_sales, 0.75) AS q3 FROM cat_totals
),
tiers AS (
  SELECT sku_category, total_sales,
         ((total_sales > q1)::INTEGER + (total_sales > q2)::INTEGER + (total_sales > q3)::INTEGER) AS sale_amount
  FROM cat_totals, cat_edges
),
spine AS (SELECT date, row_number() OVER (ORDER BY date)::INTEGER AS trend FROM (SELECT DISTINCT date FROM panel)),
design AS (
  SELECT p.sku_category, p.date, p.sales, s.trend, p.onpromotion, {_cal('p.date')},
         t.sale_amount::INTEGER AS sale_amount
  FROM panel p JOIN spine s USING (date) LEFT JOIN tiers t USING (sku_category)
),
n_train AS (SELECT count(DISTINCT date) AS n FROM design),
fut_rows AS (SELECT sku_category, date, avg(onpromotion) AS onpromotion FROM kept_future GROUP BY 1, 2),
fut_spine AS (
  SELECT date, (row_number() OVER (ORDER BY date) + (SELECT n FROM n_train))::INTEGER AS trend
  FROM (SELECT DISTINCT date FROM kept_future)
),
future_design AS (
  SELECT r.sku_category, r.date, s.trend, r.onpromotion, {_cal('r.date')},
         t.sale_amount::INTEGER AS sale_amount
  FROM fut_rows r JOIN fut_spine s USING (date) LEFT JOIN tiers t USING (sku_category)
),
coefs AS (
  SELECT sku_category,
         CASE WHEN var_pop(trend) > 0 THEN regr_intercept(sales, trend) ELSE avg(sales) END AS intercept,
         CASE WHEN var_pop(trend) > 0 THEN regr_slope(sales, trend) ELSE 0.0 END AS slope
  FROM design WHERE date <= DATE '2017-05-31' AND sales IS NOT NULL GROUP BY 1
),
fit AS (
  SELECT d.sku_category, d.date, d.trend, d.sales, c.intercept, c.slope,
         c.intercept + c.slope * d.trend AS fitted, d.sales - (c.intercept + c.slope * d.trend) AS residual
  FROM design d JOIN coefs c USING (sku_category)
)"""

ZERO_SELLING_PAIRS_SQL = f"WITH {BASE_CTE} SELECT * FROM zero_pairs"
DROP_ZERO_SELLING_SQL = f"WITH {BASE_CTE} SELECT * FROM kept"
DROP_ZERO_SELLING_FUTURE_SQL = f"WITH {BASE_CTE} SELECT * FROM kept_future"
CATEGORY_DAILY_PANEL_SQL = f"WITH {BASE_CTE} SELECT * FROM panel"
CATEGORY_SALES_TIERS_SQL = f"WITH {BASE_CTE} SELECT sku_category, total_sales, sale_amount::INTEGER AS sale_amount FROM tiers"
FORECAST_TRAINING_DESIGN_SQL = f"WITH {BASE_CTE} SELECT * FROM design"
FORECAST_FUTURE_DESIGN_SQL = f"WITH {BASE_CTE} SELECT * FROM future_design"
TREND_FIT_SQL = f"WITH {BASE_CTE} SELECT * FROM fit"

CATEGORY_SALES_WIDE_SQL = f"""
WITH {BASE_CTE}
SELECT date, {', '.join(f'max(sales) FILTER (WHERE sku_category = {c}) AS sales_{c}' for c in range(1, 17))}
FROM panel GROUP BY date
"""

CALENDAR_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM (SELECT date FROM store_sales UNION ALL SELECT date FROM store_sales_future)
           WHERE date IS NOT NULL)
SELECT date, {_cal('date')} FROM d
"""

STORE_FEATURE_PANEL_SQL = """
WITH present AS (SELECT * FROM stores WHERE store_id IN (SELECT store_id FROM store_sales)),
geo AS (SELECT geo, (row_number() OVER (ORDER BY min(store_id)) - 1)::INTEGER AS geo_code FROM present GROUP BY geo),
prov AS (SELECT province, (row_number() OVER (ORDER BY min(store_id)) - 1)::INTEGER AS province_code
         FROM present GROUP BY province),
typ AS (SELECT type, (row_number() OVER (ORDER BY min(store_id)) - 1)::INTEGER AS type_code FROM present GROUP BY type),
dim AS (SELECT p.store_id, g.geo_code, r.province_code, t.type_code, p."group"::INTEGER AS "group"
        FROM present p JOIN geo g USING (geo) JOIN prov r USING (province) JOIN typ t USING (type))
SELECT s.row_id, s.date, s.store_id, s.sku_category, s.sales, s.onpromotion,
       d.geo_code, d.province_code, d.type_code, d."group"
FROM store_sales s JOIN dim d USING (store_id)
"""

SALES_TEMPORAL_SPLIT_SQL = f"""
WITH {BASE_CTE}
SELECT sku_category, date, 'train' AS split, sales, trend FROM design WHERE date <= DATE '2017-05-31'
UNION ALL
SELECT sku_category, date, 'val', sales, trend FROM design WHERE date >= DATE '2017-06-01'
"""

_RES_CTE = """
store_res AS (
  SELECT k.row_id, k.store_id, k.sku_category, k.date, k.sales, f.fitted AS category_fit,
         f.fitted - k.sales AS residual
  FROM kept k JOIN fit f USING (sku_category, date) WHERE k.date <= DATE '2017-05-31'
),
dow_means AS (
  SELECT sku_category, isodow(date) AS dow, avg(residual) AS r FROM fit
  WHERE date <= DATE '2017-05-31' AND residual IS NOT NULL GROUP BY 1, 2
),
gm_rows AS (
  SELECT sku_category, date, CASE WHEN date <= DATE '2017-05-31' THEN 'train' ELSE 'val' END AS split,
         fitted AS trend_part FROM fit
  UNION ALL
  SELECT f.sku_category, f.date, 'future', c.intercept + c.slope * f.trend
  FROM future_design f JOIN coefs c USING (sku_category)
),
gm AS (
  SELECT g.sku_category, g.date, g.split, g.trend_part, coalesce(m.r, 0.0) AS residual_part,
         g.trend_part + coalesce(m.r, 0.0) AS forecast
  FROM gm_rows g LEFT JOIN dow_means m ON m.sku_category = g.sku_category AND m.dow = isodow(g.date)
)"""

STORE_RESIDUALS_SQL = f"WITH {BASE_CTE}, {_RES_CTE} SELECT * FROM store_res"
GROUP_MEAN_HYBRID_FORECAST_SQL = f"WITH {BASE_CTE}, {_RES_CTE} SELECT * FROM gm"

GROUP_MEAN_HIERARCHY_FORECAST_SQL = f"""
WITH {BASE_CTE}, {_RES_CTE},
sr AS (SELECT store_id, sku_category, avg(residual) AS r FROM store_res WHERE residual IS NOT NULL GROUP BY 1, 2),
keys AS (
  SELECT DISTINCT store_id, sku_category, date, 'val' AS split FROM kept WHERE date > DATE '2017-05-31'
  UNION ALL
  SELECT DISTINCT store_id, sku_category, date, 'future' FROM kept_future
)
SELECT k.store_id, k.sku_category, k.date, k.split, coalesce(sr.r, 0.0) AS store_residual,
       g.forecast - coalesce(sr.r, 0.0) AS forecast
FROM keys k LEFT JOIN sr USING (store_id, sku_category) LEFT JOIN gm g USING (sku_category, date)
"""


def _metrics(pairs: str) -> str:
    return f"""
m_pairs AS ({pairs}),
m_e AS (
  SELECT sku_category, actual, predicted, actual - predicted AS e,
         CASE WHEN actual = 0 AND actual - predicted = 0 THEN NULL
              WHEN actual = 0 THEN 'infinity'::DOUBLE
              ELSE abs(100 * (actual - predicted) / actual) END AS ape
  FROM m_pairs WHERE actual IS NOT NULL AND predicted IS NOT NULL
)
SELECT sku_category, count(*) AS n_pairs, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       quantile_cont(abs(e), 0.5) AS median_absolute_error, avg(e) AS bias,
       quantile_cont(actual, 0.5) AS median_sales_true, quantile_cont(predicted, 0.5) AS median_sales_pred,
       quantile_cont(ape, 0.5) AS median_relative_error,
       CASE WHEN count(*) FILTER (WHERE ape = 'infinity'::DOUBLE) = 0 AND count(ape) >= 2
            THEN stddev_samp(ape) END AS std_relative_error,
       sum(actual) AS sum_of_sales
FROM m_e GROUP BY sku_category"""


TREND_FORECAST_BACKTEST_SQL = f"""
WITH {BASE_CTE}, {_metrics("SELECT sku_category, date, sales AS actual, fitted AS predicted FROM fit "
                           "WHERE date BETWEEN DATE '2017-06-01' AND DATE '2017-08-15' AND sales IS NOT NULL")}
"""

FORECAST_METRICS_SQL = f"""
WITH {BASE_CTE}, {_metrics("SELECT c.sku_category, c.date, c.sales AS actual, p.sales AS predicted "
                           "FROM panel c JOIN panel p ON p.sku_category = c.sku_category "
                           "AND p.date = c.date - INTERVAL 7 DAY "
                           "WHERE c.date BETWEEN DATE '2017-06-01' AND DATE '2017-08-15'")}
"""

FORECAST_OVERLAY_SQL = f"""
WITH {BASE_CTE},
firsts AS (SELECT DISTINCT sku_category FROM fit ORDER BY sku_category LIMIT 10)
SELECT sku_category, date, sales AS actual,
       CASE WHEN date <= DATE '2017-05-31' THEN fitted END AS fitted,
       CASE WHEN date > DATE '2017-05-31' THEN fitted END AS forecast
FROM fit WHERE sku_category IN (SELECT sku_category FROM firsts)
"""

CATEGORY_SALES_TOTALS_SQL = """
SELECT sku_category, coalesce(sum(sales), 0.0) AS total_sales FROM store_sales
WHERE date >= DATE '2017-01-01' GROUP BY 1
"""

DAILY_CALENDAR_PROFILE_SQL = f"""
WITH {BASE_CTE}
SELECT sku_category, date, sales, (isodow(date) - 1) AS weekday, weekofyear(date) AS week,
       dayofyear(date) AS day_of_year, year(date) AS year
FROM panel WHERE date >= DATE '2016-01-01'
"""

SEASONAL_PROFILE_SQL = f"""
WITH {BASE_CTE}
SELECT 'day_of_year' AS profile, sku_category, year(date) AS period, dayofyear(date) AS freq,
       avg(sales) AS mean_sales, count(*) AS n_days FROM panel WHERE sales IS NOT NULL GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'week_of_year', sku_category, year(date), weekofyear(date), avg(sales), count(*)
FROM panel WHERE sales IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CATEGORY_MOVING_AVERAGE_SQL = f"""
WITH {BASE_CTE},
w AS (
  SELECT sku_category, date, sales,
         count(*) OVER win AS n, count(sales) OVER win AS nn, avg(sales) OVER win AS a
  FROM panel WINDOW win AS (PARTITION BY sku_category ORDER BY date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
)
SELECT sku_category, date, sales, CASE WHEN n = 120 AND nn = 120 THEN a END AS moving_avg FROM w
"""

STORE_CORRELATION_SQL = """
WITH v AS (SELECT store_id, sku_category, date, sum(sales) AS v FROM store_sales GROUP BY 1, 2, 3),
p AS (
  SELECT a.store_id AS store_a, b.store_id AS store_b, a.v AS x, b.v AS y
  FROM v a JOIN v b ON a.sku_category = b.sku_category AND a.date = b.date AND a.store_id < b.store_id
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL
)
SELECT store_a, store_b, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS r
FROM p GROUP BY 1, 2
"""

STORE_ATTRIBUTE_COUNTS_SQL = """
WITH l AS (
  SELECT 'geo' AS attribute, geo AS value FROM stores
  UNION ALL SELECT 'province', province FROM stores
  UNION ALL SELECT 'type', type FROM stores
  UNION ALL SELECT 'group', "group"::VARCHAR FROM stores
)
SELECT attribute, value, count(*) AS stores FROM l WHERE value IS NOT NULL GROUP BY 1, 2
"""

SALES_INGEST_SQL = """
SELECT * FROM store_sales
WHERE date IS NOT NULL AND store_id IS NOT NULL AND sku_category IS NOT NULL
  AND store_id IN (SELECT store_id FROM stores)
"""

SALES_PANEL_UPSERT_SQL = """
SELECT store_id, sku_category, date, arg_max(sales, row_id) AS sales,
       arg_max(onpromotion, row_id) AS onpromotion, max(row_id) AS row_id
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, sku_category, date ORDER BY row_id DESC) AS rn
      FROM store_sales) WHERE rn = 1
GROUP BY store_id, sku_category, date
"""

STREAMING_CATEGORY_DAILY_SALES_SQL = """
SELECT sku_category, date, avg(sales) AS sales, avg(onpromotion) AS onpromotion, count(*) AS n_rows
FROM store_sales GROUP BY 1, 2
"""

STORE_SERIES_AUDIT_SQL = """
WITH series AS (
  SELECT store_id, sku_category, min(date) AS first_day, max(date) AS last_day, count(*) - count(DISTINCT date) AS repeated_rows,
         count(DISTINCT date) AS days, count(*) FILTER (sales IS NULL) AS null_rows, count(*) FILTER (sales < 0) AS negative_rows,
         count(DISTINCT date) FILTER (sales > 0) AS selling_days
  FROM store_sales GROUP BY 1, 2
),
calendar AS (
  SELECT store_id, sku_category, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date FROM series
),
idle AS (
  SELECT store_id, sku_category, date, date - (row_number() OVER (PARTITION BY store_id, sku_category ORDER BY date))::INTEGER AS run
  FROM calendar ANTI JOIN (SELECT * FROM store_sales WHERE sales > 0) USING (store_id, sku_category, date)
),
runs AS (SELECT store_id, sku_category, count(*) AS n, min(date) AS start FROM idle GROUP BY store_id, sku_category, run),
longest AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY store_id, sku_category ORDER BY n DESC, start) = 1
)
SELECT store_id, sku_category, first_day, last_day, last_day - first_day + 1 - days AS missing_days, repeated_rows, null_rows,
       negative_rows, selling_days, coalesce(n, 0) AS longest_idle, start AS idle_from
FROM series LEFT JOIN longest USING (store_id, sku_category)
"""
