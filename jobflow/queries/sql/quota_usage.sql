-- uses: counted_jobs
SELECT q.organization_id, q.slots_allowed,
    count(*) FILTER (c.in_motion) AS in_motion_jobs,
    count(*) FILTER (c.state = 'AVAILABLE') AS waiting_jobs,
    greatest(q.slots_allowed - in_motion_jobs, 0) AS free_slots,
    CASE WHEN q.slots_allowed > 0 THEN in_motion_jobs / q.slots_allowed END AS used_share,
    count(j.id) - count(c.job_id) AS unseen_jobs
FROM organization_quota q
LEFT JOIN jobs j ON j.organization_id = q.organization_id AND NOT j.completed
LEFT JOIN counted_jobs c ON c.job_id = j.id
GROUP BY q.organization_id, q.slots_allowed
