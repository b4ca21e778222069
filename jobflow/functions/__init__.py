"""Column expressions for identifiers, timestamps, JSON fields, cursors, tasks and outbound documents."""
