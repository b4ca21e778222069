-- No shortest path is longer than the number of the organization's links.
-- uses: export_links
WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY organization_id) AS link_count FROM export_links
), reached AS (
    SELECT l.organization_id, l.package_id, 1 AS hops, l.source_id AS bad_package_id
    FROM links l
    LEFT JOIN packages k ON k.organization_id = l.organization_id AND k.package_id = l.source_id
    WHERE k.package_id IS NULL OR k.state IN ('PROCESSING_FAILED', 'UPLOAD_FAILED')
    UNION
    SELECT l.organization_id, l.package_id, r.hops + 1, r.bad_package_id
    FROM reached r
    JOIN links l ON l.organization_id = r.organization_id AND l.source_id = r.package_id
    WHERE r.hops < l.link_count
)
SELECT * FROM reached
QUALIFY row_number() OVER (PARTITION BY organization_id, package_id ORDER BY hops, bad_package_id) = 1
