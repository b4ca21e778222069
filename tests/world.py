"""Builders for small test input tables. All IDs, ARNs and documents are synthetic."""

import json
import os
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from uuid import NAMESPACE_OID, uuid5

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobflow import Store
from jobflow.sources.schemas import SCHEMAS

NOW = datetime(2025, 3, 1)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def later(**duration: float) -> datetime:
    return NOW + timedelta(**duration)


def uid(name: object) -> str:
    return str(uuid5(NAMESPACE_OID, str(name)))


def payload(
    kind: str = "Workflow",
    package: object = 1,
    dataset: object = 1,
    user: object = 1,
    **extra_fields,
) -> str:
    channels = {"channels": []} if kind == "Append" else {}
    return json.dumps(
        {
            "type": kind,
            "packageId": package,
            "datasetId": dataset,
            "userId": user,
            **channels,
            **extra_fields,
        }
    )


def make_manifest(job: str, org: int = 1, content: str | None = None) -> str:
    parsed_payload = json.loads(content or payload())
    return json.dumps(
        {
            "type": parsed_payload["type"],
            "importId": job,
            "organizationId": org,
            "content": parsed_payload,
        }
    )


def task_id(task: str | None = "task-1", cluster: str | None = "cluster-1") -> dict:
    return {"task_arn": task, "cluster_arn": cluster}


def make_name_value_entries(*pairs: tuple) -> list[dict]:
    return [{"name": name, "value": value} for name, value in pairs]


def status_body(
    job: str, state: str, at: datetime, task: str = "task-1", **detail
) -> str:
    stopped_container = {"lastStatus": "STOPPED", "exitCode": int(state != "SUCCEEDED")}
    environment = make_name_value_entries(
        ("IMPORT_ID", job), ("PARAMS_FILE", f"s3://bucket/{job}")
    )
    defaults = {
        "taskArn": task,
        "clusterArn": "cluster-1",
        "containers": [
            (
                {"lastStatus": state}
                if state in ("PENDING", "RUNNING")
                else stopped_container
            )
        ],
        "overrides": {"containerOverrides": [{"environment": environment}]},
        "updatedAt": f"{at.isoformat()}Z",
    }
    return json.dumps({"detail": defaults | detail})


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS[table].replace("timestamp", "timestamp_ntz"))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class InputTablesBuilder:
    """Accumulates rows for the input tables and writes them to a directory on demand."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark, self.root = spark, root
        self.rows = {table: [] for table in SCHEMAS}
        self._numbers = count(1)

    def add(self, table: str, **row) -> dict:
        self.rows[table].append(row)
        return row

    def job(
        self,
        *history: str | tuple[str, datetime],
        org: int = 1,
        user: int | None = 1,
        package: int | None = 1,
        kind: str = "Workflow",
        text: str | None = None,
        **columns,
    ) -> str:
        """Add a job and its payload. State timestamps default to increasing values a few minutes before NOW."""
        seq_num = next(self._numbers)
        defaults = {
            "id": uid(seq_num),
            "payload_id": seq_num,
            "completed": False,
            "created_at": self._tick(),
        }
        job_id = self.add(
            "jobs", organization_id=org, user_id=user, **(defaults | columns)
        )["id"]
        self.add(
            "payloads",
            id=seq_num,
            payload=payload(kind, package) if text is None else text,
            package_id=package,
        )
        for entry in history:
            self.state(
                job_id, *((entry, self._tick()) if isinstance(entry, str) else entry)
            )
        return job_id

    def state(self, job: str, state: str, sent_at: datetime, **columns) -> None:
        defaults = {"id": uid(next(self._numbers)), "created_at": sent_at}
        self.add(
            "job_state",
            job_id=job,
            state=state,
            sent_at=sent_at,
            **(defaults | columns),
        )

    def quota(self, org: int = 1, slots: int = 10) -> None:
        self.add("organization_quota", organization_id=org, slots_allowed=slots)

    def package(
        self, package: int = 1, org: int = 1, state: str | None = "READY"
    ) -> None:
        self.add(
            "packages",
            package_id=package,
            organization_id=org,
            dataset_id=1,
            state=state,
        )

    def task(self, job: str, status: str | None = "STOPPED", **columns) -> None:
        overrides = {
            "container_overrides": [
                {
                    "environment": make_name_value_entries(
                        ("IMPORT_ID", job), ("PAYLOAD_ID", "7")
                    )
                }
            ]
        }
        defaults = {
            **task_id(),
            "created_at": ago(days=1),
            "started_by": "scheduler",
            "overrides": overrides,
        }
        self.add("tasks", desired_status=status, **(defaults | columns))

    def message(self, body: str | None, **columns) -> str:
        seq_num = next(self._numbers)
        defaults = {
            "receipt": f"r{seq_num:04}",
            "message_id": f"m{seq_num}",
            "received_at": later(seconds=seq_num),
        }
        return self.add("status_messages", body=body, **(defaults | columns))["receipt"]

    def event(self, job: str, kind: str = "Successful", **columns) -> int:
        defaults = {
            "event_id": next(self._numbers),
            "organization_id": 1,
            "manifest_uri": "nowhere",
            "sent_at": NOW,
        }
        return self.add("job_events", job_id=job, kind=kind, **(defaults | columns))[
            "event_id"
        ]

    def request(
        self, operation: str, job: str | None = None, body: str | None = None, **columns
    ) -> int:
        seq_num = next(self._numbers)
        defaults = {
            "request_id": seq_num,
            "received_at": later(seconds=seq_num),
            "organization_id": 1,
        }
        row = self.add(
            "api_requests",
            operation=operation,
            job_id=job,
            body=body,
            **(defaults | columns),
        )
        return row["request_id"]

    def log(
        self, message: str, ts: datetime = NOW, level: str = "ERROR", **extra_fields
    ) -> None:
        self.add(
            "log_lines",
            ts=ts,
            line=json.dumps({"message": message, "logLevel": level, **extra_fields}),
        )

    def folder(self) -> str:
        tables_dir = self.root / f"tables-{next(self._numbers)}"
        for table, rows in self.rows.items():
            write_rows(table, rows, tables_dir / f"{table}.parquet")
        return str(tables_dir)

    def feed(self, table: str, *batches: list[dict]) -> str:
        """Write one Parquet file per batch to the table's feed directory, with increasing modification times."""
        feed_dir = self.root / f"{table}-feed"
        for rows in batches:
            seq_num = next(self._numbers)
            staging_path = feed_dir / f"_{seq_num}"
            write_rows(table, rows, staging_path)
            os.utime(staging_path, (seq_num, seq_num))
            staging_path.rename(feed_dir / f"{seq_num}.parquet")
        return str(feed_dir)

    def store(self) -> Store:
        return Store(
            self.spark, str(self.root / f"store-{next(self._numbers)}"), self.folder()
        )

    def ask(self, query: Callable[..., DataFrame], **options) -> DataFrame:
        return query(self.spark, self.folder(), **options)

    def _tick(self) -> datetime:
        return ago(minutes=10) + timedelta(milliseconds=next(self._numbers))
