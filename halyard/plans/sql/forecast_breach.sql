WITH st AS {{stored_samples}},
     nw AS (SELECT server_key, max(observed_at) AS generated_at FROM st GROUP BY server_key),
     x AS (SELECT st.server_key, nw.generated_at,
                  (epoch_us(st.observed_at) - epoch_us(nw.generated_at)) / 3.6e9 AS x,
                  st.memory_utilization_percent AS y
           FROM st JOIN nw ON nw.server_key = st.server_key),
     f AS (SELECT server_key, generated_at, count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
                  avg(x) AS mx, avg(y) AS my
           FROM x WHERE x >= -24 GROUP BY ALL),
     g AS (SELECT *, cxy / vx AS b, my - cxy / vx * mx AS a FROM f WHERE n >= 3 AND vx > 0)
SELECT server_key, generated_at, 'memory_utilization_percent' AS metric_name, b AS slope_per_hour,
       a + b * 24 AS predicted_value, 85.0::DOUBLE AS threshold_value,
       CASE WHEN b > 0 AND (85 - a) / b > 0
            THEN make_timestamp(CAST(floor(epoch_us(generated_at) + (85 - a) / b * 3.6e9) AS BIGINT)) END
         AS predicted_breach_at,
       CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS confidence
FROM g
