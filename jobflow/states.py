"""Job states, their categories, and their mappings to package states."""

UPLOADING = "UPLOADING"
AVAILABLE = "AVAILABLE"
SUBMITTED = "SUBMITTED"
SENT = "SENT"
PENDING = "PENDING"
RUNNING = "RUNNING"
NOT_PROCESSING = "NOT_PROCESSING"
SUCCEEDED = "SUCCEEDED"
CANCELLED = "CANCELLED"
FAILED = "FAILED"
LOST = "LOST"

# State categories. A terminal state marks a job as completed; CANCELLED ends a job without completing it.
IN_FLIGHT = [SUBMITTED, SENT, PENDING, RUNNING]
UNFINISHED = [UPLOADING, AVAILABLE, *IN_FLIGHT]
SUCCESSES = [NOT_PROCESSING, SUCCEEDED]
FAILURES = [FAILED, LOST]
TERMINAL = [*SUCCESSES, *FAILURES]
ENDED = [*TERMINAL, CANCELLED]
ALL = [*UNFINISHED, *ENDED]
REQUIRES_TASK = [SENT, PENDING, RUNNING]
NOTIFIED = [*SUCCESSES, FAILED]

# Package state published to the package registry when a job enters each state.
PUBLISHED_PACKAGE_STATE = {
    UPLOADING: "UNAVAILABLE",
    AVAILABLE: "PROCESSING",
    SUBMITTED: "PROCESSING",
    SENT: "PROCESSING",
    PENDING: "PROCESSING",
    RUNNING: "PROCESSING",
    NOT_PROCESSING: "UPLOADED",
    SUCCEEDED: "READY",
    CANCELLED: "DELETING",
    FAILED: "PROCESSING_FAILED",
    LOST: "PROCESSING_FAILED",
}

# Package state returned by lookups, inferred from the package's latest job. Defaults to UNAVAILABLE.
INFERRED_PACKAGE_STATE = {
    NOT_PROCESSING: "UPLOADED",
    SUCCEEDED: "READY",
    FAILED: "PROCESSING_FAILED",
    LOST: "PROCESSING_FAILED",
}
