-- Per-user activity rollup joined to user attributes, at most 5000 rows in no stated order.
-- Expects the tables `sessions` (typed, kept lines) and `users` (typed, accepted lines).
-- The booking count in the rollup is kept as the original query writes it: its inner
-- condition compares user_id with itself, so it is one table-wide count, and it is not
-- selected. The mean is rounded half away from zero exactly, with integral division.
WITH session_features_by_user AS (
  SELECT
    user_id,
    count(*) AS number_of_actions_taken,
    count(DISTINCT action_type) AS number_of_unique_actions,
    CASE WHEN count(secs_elapsed) > 0 THEN
      sign(sum(secs_elapsed)) * ((2 * abs(sum(secs_elapsed)) + count(secs_elapsed)) div (2 * count(secs_elapsed)))
    END AS avg_session_time_seconds,
    CAST(round(max(secs_elapsed)) AS BIGINT) AS max_session_time_seconds,
    CAST(round(min(secs_elapsed)) AS BIGINT) AS min_session_time_seconds,
    (SELECT count(*) FROM sessions s
     WHERE s.user_id = user_id AND s.action_type = 'booking_request') AS total_bookings
  FROM sessions
  GROUP BY user_id
)
SELECT
  u.id AS user_id,
  u.gender,
  u.age,
  u.language,
  u.signup_method,
  u.date_account_created,
  s.number_of_actions_taken,
  s.number_of_unique_actions,
  CAST(s.avg_session_time_seconds AS BIGINT) AS avg_session_time_seconds,
  s.min_session_time_seconds,
  s.max_session_time_seconds
FROM session_features_by_user s
LEFT JOIN users u ON u.id = s.user_id
LIMIT 5000
