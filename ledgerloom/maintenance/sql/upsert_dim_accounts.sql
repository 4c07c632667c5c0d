SELECT * EXCLUDE (changed_at),
    CASE
        WHEN changed_at IS NULL THEN 'KEPT'
        WHEN account_id IN (SELECT account_id FROM dim_accounts) THEN 'UPDATED'
        ELSE 'INSERTED'
    END AS merge_action
FROM stream_account_upserts
