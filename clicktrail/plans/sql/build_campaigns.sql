-- Distinct campaigns over six columns with the composite key.
WITH camps AS (
    SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id, id AS campaign_id,
        campaign_type, channel, topic, position
    FROM campaigns
)
SELECT * FROM camps
