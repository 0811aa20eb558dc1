SELECT league_id, time_bucket(INTERVAL 1 DAY, make_timestamp(epoch_us(fetched_at))) AS window_start,
       count(DISTINCT game_id) AS games
FROM game_feed
WHERE event_type.event_type_id IS DISTINCT FROM 0 AND event_status.name = 'Final'
GROUP BY ALL
