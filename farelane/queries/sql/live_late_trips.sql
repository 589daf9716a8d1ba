SELECT seq, dropoff_datetime,
    max(dropoff_datetime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS watermark,
    epoch_ms(watermark) - epoch_ms(dropoff_datetime) AS late_by_ms
FROM trips
QUALIFY dropoff_datetime < watermark
