-- SENT_MESSAGE from each campaign key to its messages.
WITH camps AS (
    SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id, id AS campaign_id,
        campaign_type, channel, topic, position
    FROM campaigns
)
SELECT DISTINCT message_type || '_' || CAST(campaign_id AS VARCHAR) AS src, message_id AS dst
FROM messages
WHERE message_id IS NOT NULL
  AND message_type || '_' || CAST(campaign_id AS VARCHAR) IN (SELECT campaign_type_id FROM camps)
