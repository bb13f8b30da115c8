-- uses: sends_in_order
SELECT user_id, count(*) AS sends, count(DISTINCT sent_date) AS active_days, max(in_week) AS peak_sends,
       first(sent_date ORDER BY in_week DESC, sent_date) AS peak_end
FROM (SELECT user_id, sent_timestamp::DATE AS sent_date,
             count(*) OVER (PARTITION BY user_id ORDER BY sent_timestamp::DATE RANGE INTERVAL 6 DAYS PRECEDING)
                 AS in_week
      FROM sends_in_order)
GROUP BY user_id
