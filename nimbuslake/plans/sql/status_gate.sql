SELECT response_id, poll_id, bool_and(coalesce(status_code = 200, false)) OVER (PARTITION BY poll_id) AS accepted, status_code
FROM poll_responses
