-- uses: stuck_jobs
SELECT *, tries > 10 AS exhausted FROM stuck_jobs
