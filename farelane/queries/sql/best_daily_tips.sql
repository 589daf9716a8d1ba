WITH winners AS (
    SELECT * FROM $daily_tips
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY tips DESC, medallion) = 1
)
SELECT today.*,
    past.window_start AS record_start, past.medallion AS record_medallion, past.tips AS record_tips
FROM winners today JOIN winners past ON past.window_start <= today.window_start
QUALIFY row_number() OVER (
    PARTITION BY today.window_start ORDER BY past.tips DESC, past.medallion, past.window_start
) = 1
