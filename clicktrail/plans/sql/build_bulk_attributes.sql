-- Distinct parsed schedule, volume and test settings of bulk campaigns.
SELECT DISTINCT campaign_type || '_' || CAST(id AS VARCHAR) AS campaign_type_id,
    CASE
            WHEN NOT regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(started_at) = 10 THEN try_strptime(started_at, '%Y-%m-%d')
            ELSE try_strptime(substr(started_at, 1, 10) || ' ' || substr(started_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(started_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(started_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(started_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(started_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(started_at, -5, 2) AS INT) * 60 + CAST(substr(started_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS started_at,
    CASE
            WHEN NOT regexp_full_match(finished_at, '\d{4}-\d{2}-\d{2}( \d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC)?|T\d{2}:[0-5]\d:[0-5]\d(\.\d{1,9})?[+-]\d{2}:\d{2})?') THEN NULL
            WHEN length(finished_at) = 10 THEN try_strptime(finished_at, '%Y-%m-%d')
            ELSE try_strptime(substr(finished_at, 1, 10) || ' ' || substr(finished_at, 12, 8), '%Y-%m-%d %H:%M:%S')
                + to_microseconds(CASE WHEN substr(finished_at, 20, 1) = '.'
                    THEN CAST(rpad(substr(regexp_extract(finished_at, '^.{19}\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT) ELSE 0 END)
                - CASE WHEN substr(finished_at, 11, 1) = 'T'
                    THEN to_minutes((CASE WHEN substr(finished_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(finished_at, -5, 2) AS INT) * 60 + CAST(substr(finished_at, -2, 2) AS INT)))
                    ELSE INTERVAL 0 MINUTE END
        END AS finished_at,
    total_count,
    CASE lower(trim(ab_test)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS ab_test,
    CASE lower(trim(warmup_mode)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS warmup_mode,
    hour_limit,
    CASE lower(trim(is_test)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS is_test
FROM campaigns
WHERE campaign_type = 'bulk'
