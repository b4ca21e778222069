-- One pick per step of the recursion, which carries the list of the picks so far.
-- uses: eligible_jobs, parsed_payloads
WITH RECURSIVE clusters AS (
    SELECT greatest(70 - count(DISTINCT task_arn) FILTER (desired_status = 'RUNNING'), 0) AS spare
    FROM tasks
    WHERE cluster_arn IS NOT NULL
    GROUP BY cluster_arn
), logged AS (
    SELECT j.organization_id, j.user_id, max(s.sent_at) AS logged_at
    FROM jobs j
    JOIN job_state s ON s.job_id = j.id AND s.state = 'SUBMITTED'
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT * FROM eligible_jobs LEFT JOIN logged USING (organization_id, user_id)
), picks AS (
    SELECT 0::BIGINT AS pick_number, (SELECT sum(spare) FROM clusters) AS capacity, NULL::VARCHAR AS job_id,
        []::STRUCT(number BIGINT, organization_id BIGINT, user_id BIGINT, package_id BIGINT)[] AS taken
    UNION ALL
    SELECT pick_number + 1, capacity, job_id,
        list_append(
            taken, {number: pick_number + 1, organization_id: organization_id, user_id: user_id, package_id: package_id}
        )
    FROM (
        SELECT p.pick_number, p.capacity, p.taken, c.*,
            [t FOR t IN p.taken IF t.organization_id = c.organization_id] AS own,
            c.organization_load + len(own) AS load,
            list_max([t.number FOR t IN own IF t.user_id = c.user_id]) AS last_pick,
            len([t FOR t IN own IF t.package_id IS NOT DISTINCT FROM c.package_id]) > 0 AS locked
        FROM picks p
        JOIN candidates c ON p.pick_number < p.capacity
    )
    WHERE load < slots_allowed AND NOT locked
    QUALIFY row_number() OVER (
        ORDER BY last_pick NULLS FIRST, logged_at NULLS FIRST, load / slots_allowed, state_sent_at, job_id
    ) = 1
)
SELECT job_id, pick_number, c.organization_id, c.user_id,
    CASE WHEN p.valid AND p.payload_type <> 'Upload' THEN p.payload_type END AS manifest_type,
    if(manifest_type IS NULL, 'FAILED', 'SUBMITTED') AS new_state
FROM picks
JOIN candidates c USING (job_id)
JOIN parsed_payloads p USING (payload_id)
