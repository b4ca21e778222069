-- uses: parsed_requests
WITH winners AS (
    SELECT organization_id, TRY_CAST(regexp_extract(doc ->> 'slotsAllowed', '^-?[0-9]+$') AS INTEGER) AS slots
    FROM parsed_requests
    WHERE operation = 'setQuota' AND organization_id IS NOT NULL AND slots IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY organization_id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT organization_id, coalesce(w.slots, q.slots_allowed) AS slots_allowed, q.submitted_at,
    CASE WHEN q.slots_allowed IS NULL THEN 'inserted'
        WHEN w.slots <> q.slots_allowed THEN 'updated' ELSE 'unchanged' END
        AS change_kind
FROM organization_quota q
FULL JOIN winners w USING (organization_id)
