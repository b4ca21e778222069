"""Structured Streaming jobs that incrementally update a store's tables, applying each micro-batch exactly once."""
