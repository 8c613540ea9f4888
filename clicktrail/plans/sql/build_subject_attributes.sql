-- Distinct subject length and six parsed subject flags, for every campaign type.
SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id,
    subject_length,
    CASE lower(trim(subject_with_personalization)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_personalization, CASE lower(trim(subject_with_deadline)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_deadline, CASE lower(trim(subject_with_emoji)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_emoji, CASE lower(trim(subject_with_bonuses)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_bonuses, CASE lower(trim(subject_with_discount)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_discount, CASE lower(trim(subject_with_saleout)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS subject_with_saleout
FROM campaigns
