-- Log lines; doc is null unless the line is a JSON object with a string message.
SELECT ts, line, doc,
    CASE WHEN json_type(doc, '$.throwable_class') = 'VARCHAR' THEN doc ->> 'throwable_class' END AS throwable_class,
    nullif(regexp_extract(lower(doc ->> '$.context.importId'), '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'), '')
        AS job_id
FROM (
    SELECT *,
        CASE WHEN json_type(TRY_CAST(line AS JSON), '$.message') = 'VARCHAR' THEN TRY_CAST(line AS JSON) END AS doc
    FROM log_lines
)
