-- Daily health score, stated directly in SQL over the raw tables.
-- Placeholders in braces name the domain's tables and columns.
WITH used AS (
    SELECT {entity} AS e, {date} AS d, {value} AS v, {tiebreak} AS tb
    FROM {detail}
    WHERE {entity} IS NOT NULL AND {date} IS NOT NULL AND {value} > 0 AND NOT isnan({value})
),
per_row AS (
    SELECT d, v,
           CASE WHEN count(v) OVER prev = {baseline} THEN sum(v::DECIMAL(38,10)) OVER prev END AS psum,
           v - lag(v) OVER ord AS ch
    FROM used
    WINDOW ord AS (PARTITION BY e ORDER BY d, tb, v),
           prev AS (PARTITION BY e ORDER BY d, tb, v ROWS BETWEEN {baseline} PRECEDING AND 1 PRECEDING)
),
daily AS (
    SELECT d, count(*) AS row_count,
           sum(CASE WHEN psum IS NULL THEN NULL WHEN v::DECIMAL(38,10) * {baseline} > psum THEN 1 ELSE 0 END) AS uptrend,
           count(ch) AS changes,
           count(*) FILTER (WHERE ch > 0) - count(*) FILTER (WHERE ch < 0) AS net
    FROM per_row GROUP BY d
),
activity AS (
    SELECT d, uptrend / row_count AS ratio_uptrend,
           CASE WHEN count(*) OVER w = {activity} THEN avg(row_count) OVER w END AS activity_index
    FROM daily
    WINDOW w AS (ORDER BY d ROWS BETWEEN {activity_m1} PRECEDING AND CURRENT ROW)
),
breadth AS (
    SELECT d, CASE WHEN count(*) OVER w = {breadth} THEN avg(net) OVER w END AS breadth_index
    FROM daily WHERE changes > 0
    WINDOW w AS (ORDER BY d ROWS BETWEEN {breadth_m1} PRECEDING AND CURRENT ROW)
),
latest AS (
    SELECT {summary_date} AS d, {total} AS x
    FROM {summary}
    QUALIFY row_number() OVER (PARTITION BY {summary_date} ORDER BY {loaded_at} DESC) = 1
),
series AS (
    SELECT d, x, row_number() OVER (ORDER BY d) AS t FROM latest WHERE d >= DATE '{since}'
),
s1 AS (
    SELECT *,
           CASE WHEN count(x) OVER w125 = 125 THEN x / nullif(avg(x) OVER w125, 0) - 1 END AS momentum,
           last_value(x IGNORE NULLS) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS carried,
           x - lag(x) OVER (ORDER BY t) AS change
    FROM series
    WINDOW w125 AS (ORDER BY t ROWS BETWEEN 124 PRECEDING AND CURRENT ROW)
),
s2 AS (
    SELECT *, carried / nullif(lag(carried) OVER (ORDER BY t), 0) - 1 AS ret,
           CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
           CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
    FROM s1
),
s3 AS (
    SELECT *, CASE WHEN count(ret) OVER w50 = 50 THEN stddev_samp(ret) OVER w50 END AS std50
    FROM s2 WINDOW w50 AS (ORDER BY t ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
s4 AS (
    SELECT *, CASE WHEN count(std50) OVER w125 = 125
                   THEN std50 / nullif(avg(std50) OVER w125, 0) - 1 END AS volatility
    FROM s3 WINDOW w125 AS (ORDER BY t ROWS BETWEEN 124 PRECEDING AND CURRENT ROW)
),
ewm AS (
    SELECT a.t,
           sum(b.gain * pow({ratio}, a.t - b.t)) / sum(pow({ratio}, a.t - b.t)) AS g,
           sum(b.loss * pow({ratio}, a.t - b.t)) / sum(pow({ratio}, a.t - b.t)) AS l
    FROM s4 a JOIN s4 b ON b.t <= a.t
    GROUP BY a.t
),
comp AS (
    SELECT s4.d, s4.t, s4.x, s4.momentum, s4.volatility,
           activity.ratio_uptrend, breadth.breadth_index, activity.activity_index,
           CASE WHEN s4.t < 14 THEN NULL
                WHEN ewm.l = 0 THEN CASE WHEN ewm.g > 0 THEN 100.0 END
                ELSE 100 - 100 / (1 + ewm.g / ewm.l) END AS rsi
    FROM s4 JOIN ewm ON s4.t = ewm.t
    LEFT JOIN activity ON activity.d = s4.d
    LEFT JOIN breadth ON breadth.d = s4.d
),
ranks AS (
    SELECT a.t,
           CASE WHEN count(b.momentum) = {rank} THEN round_even((count(*) FILTER (WHERE b.momentum < a.momentum) + (count(*) FILTER (WHERE b.momentum = a.momentum) + 1) / 2.0) / {rank} * 100.0, 0) END AS r1,
           CASE WHEN count(b.volatility) = {rank} THEN round_even((count(*) FILTER (WHERE b.volatility < a.volatility) + (count(*) FILTER (WHERE b.volatility = a.volatility) + 1) / 2.0) / {rank} * 100.0, 0) END AS r2,
           CASE WHEN count(b.ratio_uptrend) = {rank} THEN round_even((count(*) FILTER (WHERE b.ratio_uptrend < a.ratio_uptrend) + (count(*) FILTER (WHERE b.ratio_uptrend = a.ratio_uptrend) + 1) / 2.0) / {rank} * 100.0, 0) END AS r3,
           CASE WHEN count(b.breadth_index) = {rank} THEN round_even((count(*) FILTER (WHERE b.breadth_index < a.breadth_index) + (count(*) FILTER (WHERE b.breadth_index = a.breadth_index) + 1) / 2.0) / {rank} * 100.0, 0) END AS r4,
           CASE WHEN count(b.activity_index) = {rank} THEN round_even((count(*) FILTER (WHERE b.activity_index < a.activity_index) + (count(*) FILTER (WHERE b.activity_index = a.activity_index) + 1) / 2.0) / {rank} * 100.0, 0) END AS r5
    FROM comp a JOIN comp b ON b.t BETWEEN a.t - {rank_m1} AND a.t
    GROUP BY a.t
)
SELECT comp.d AS {summary_date},
       round_even((coalesce(r1, 0) + coalesce(r2, 0) + coalesce(r3, 0) + coalesce(r4, 0) + coalesce(r5, 0))
                  / nullif((r1 IS NOT NULL)::INT + (r2 IS NOT NULL)::INT + (r3 IS NOT NULL)::INT
                           + (r4 IS NOT NULL)::INT + (r5 IS NOT NULL)::INT, 0), 0) AS {score},
       comp.x AS {total},
       comp.rsi AS rsi
FROM comp JOIN ranks ON comp.t = ranks.t
ORDER BY comp.d
