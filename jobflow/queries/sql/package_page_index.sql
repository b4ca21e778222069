-- uses: package_listings
SELECT package_id, (place + 99) // 100 AS page_number, count(*)::INTEGER AS job_count,
    arg_min(job_id, place) AS first_job_id, arg_max(job_id, place) AS last_job_id,
    lead(arg_min(own_cursor, place)) OVER (PARTITION BY package_id ORDER BY page_number) AS next_cursor
FROM package_listings
GROUP BY package_id, page_number
