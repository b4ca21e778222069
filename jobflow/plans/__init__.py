"""Atomic, idempotent batch jobs that apply operator results to a store."""
