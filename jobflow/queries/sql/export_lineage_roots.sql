-- Walks down from the originals, and so never enters a cycle.
-- uses: export_links
WITH RECURSIVE parents AS (
    SELECT organization_id, package_id, arg_min(source_id, payload_id) AS parent_package_id
    FROM export_links
    GROUP BY ALL
), descendants AS (
    SELECT p.organization_id, p.package_id, p.parent_package_id AS root_package_id, 1 AS depth
    FROM parents p
    ANTI JOIN parents above ON above.organization_id = p.organization_id AND above.package_id = p.parent_package_id
    UNION ALL
    SELECT p.organization_id, p.package_id, d.root_package_id, d.depth + 1
    FROM descendants d
    JOIN parents p ON p.organization_id = d.organization_id AND p.parent_package_id = d.package_id
)
SELECT * FROM parents LEFT JOIN descendants USING (organization_id, package_id)
