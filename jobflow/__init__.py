"""Scheduling, monitoring and analysis of job-lifecycle data on Apache Spark."""

from jobflow.session import build_session, configure
from jobflow.sources.store import Store, open_tables

__all__ = ["Store", "build_session", "configure", "open_tables"]
