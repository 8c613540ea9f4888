-- RECEIVED edges from each device to the messages sent to it.
SELECT DISTINCT client_id AS src, message_id AS dst FROM messages
WHERE client_id IS NOT NULL AND message_id IS NOT NULL
