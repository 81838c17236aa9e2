SELECT
    sent AS kafka_timestamp, source_ip, username, status,
    substr(message, length('SSH login ' || message_status || ' for user ') + 1) AS message_user, message_status
FROM auth
JOIN (VALUES ('failed'), ('success')) AS claims(message_status)
    ON starts_with(message, 'SSH login ' || message_status || ' for user ')
WHERE message_status IS DISTINCT FROM status OR message_user IS DISTINCT FROM username
