-- uses: inferred_packages
SELECT organization_id, dataset_id, package_id, job_id, state, package_state FROM inferred_packages
