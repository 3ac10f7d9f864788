SELECT (row_number() OVER (ORDER BY e.logged_at DESC, app_name NULLS LAST, log_level NULLS LAST, message))::INTEGER
           AS place,
       make_timestamp(epoch_us(logged_at)) AS logged_at, app_name, log_level, message
FROM app_logs e
QUALIFY place <= 100
