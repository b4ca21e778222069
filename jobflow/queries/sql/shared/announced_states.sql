-- What the package register is told for each job state.
SELECT * FROM (VALUES
    ('UPLOADING', 'UNAVAILABLE'), ('AVAILABLE', 'PROCESSING'), ('SUBMITTED', 'PROCESSING'), ('SENT', 'PROCESSING'),
    ('PENDING', 'PROCESSING'), ('RUNNING', 'PROCESSING'), ('NOT_PROCESSING', 'UPLOADED'), ('SUCCEEDED', 'READY'),
    ('CANCELLED', 'DELETING'), ('FAILED', 'PROCESSING_FAILED'), ('LOST', 'PROCESSING_FAILED')
) announced (state, package_state)
