-- uses: parsed_lines
SELECT ts, doc IS NOT NULL AS parsed,
    CASE WHEN json_type(doc, '$.logLevel') = 'VARCHAR' THEN doc ->> 'logLevel' END AS log_level,
    CASE WHEN json_type(doc, '$.logger') = 'VARCHAR' THEN doc ->> 'logger' END AS logger,
    doc ->> 'message' AS message, throwable_class, job_id,
    TRY_CAST(regexp_extract(doc ->> '$.context.organizationId', '^-?[0-9]+$') AS BIGINT) AS organization_id,
    TRY_CAST(regexp_extract(doc ->> '$.context.userId', '^-?[0-9]+$') AS BIGINT) AS user_id
FROM parsed_lines
