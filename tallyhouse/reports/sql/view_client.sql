-- uses: labelled, dim_user
SELECT transaction_id, tx_date, sender, receiver, currency_code, currency_name, transaction_status, amount,
       s.age_bucket_decade AS sender_age_bucket_decade,
       s.age_bucket_life_stage AS sender_age_bucket_life_stage,
       s.age_bucket_life_stage_name AS sender_age_bucket_life_stage_name,
       s.age_bucket_life_stage_name || ' (' || s.age_bucket_life_stage || ')' AS sender_age_bucket_stage,
       r.age_bucket_decade AS receiver_age_bucket_decade,
       r.age_bucket_life_stage AS receiver_age_bucket_life_stage,
       r.age_bucket_life_stage_name AS receiver_age_bucket_life_stage_name,
       sender_age_bucket_stage AS receiver_age_bucket_stage
FROM labelled LEFT JOIN dim_user s ON s.user_key = sender_id LEFT JOIN dim_user r ON r.user_key = receiver_id
