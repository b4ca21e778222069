"""Models trained on historical jobs and the service log."""
