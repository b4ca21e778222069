-- One pick per step of the recursion, which carries the list of the picks so far.
-- uses: eligible_jobs
WITH RECURSIVE picks AS (
    SELECT 0::BIGINT AS pick_number, NULL::VARCHAR AS job_id, NULL::DOUBLE AS used_share,
        []::STRUCT(organization_id BIGINT, package_id BIGINT)[] AS taken
    UNION ALL
    SELECT pick_number + 1, job_id, load / slots_allowed, list_append(taken, claim)
    FROM (
        SELECT p.pick_number, p.taken, e.*, {organization_id: e.organization_id, package_id: e.package_id} AS claim,
            e.organization_load + len([t FOR t IN p.taken IF t.organization_id = e.organization_id]) AS load
        FROM picks p
        JOIN eligible_jobs e
            ON NOT list_contains(p.taken, {organization_id: e.organization_id, package_id: e.package_id})
    )
    WHERE load < slots_allowed
    QUALIFY row_number() OVER (ORDER BY last_submitted, load / slots_allowed, state_sent_at, job_id) = 1
)
SELECT job_id, p.pick_number, e.organization_id, e.user_id, e.package_id, p.used_share
FROM picks p
JOIN eligible_jobs e USING (job_id)
