-- check_expected_platforms: missing platforms fail, extra ones (NULL included) warn.
WITH present AS (SELECT DISTINCT platform AS v FROM ad_spend_daily),
wanted AS (SELECT unnest(['bing', 'facebook', 'google_ads', 'pinterest']) AS v),
missing AS (SELECT v FROM wanted WHERE v NOT IN (SELECT v FROM present WHERE v IS NOT NULL)),
extra AS (SELECT v FROM present WHERE v IS NULL OR v NOT IN (SELECT v FROM wanted))
SELECT 'platforms' AS check_id, 'ad_spend_daily' AS table_name, v AS subject, 'missing' AS observed,
       'present' AS expected, 'FAIL' AS status FROM missing
UNION ALL SELECT 'platforms', 'ad_spend_daily', v, 'extra', 'absent', 'WARN' FROM extra
UNION ALL SELECT 'platforms', 'ad_spend_daily', '*', CAST(count(*) AS VARCHAR), '0',
       CASE WHEN count(*) = 0 THEN 'PASS' ELSE 'FAIL' END FROM missing
