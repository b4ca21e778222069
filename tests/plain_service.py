"""Sequential, in-memory reference implementation used to verify the batch jobs. Accepts only well-formed JSON."""

import json
from base64 import b64decode, b64encode
from datetime import datetime, timedelta

from jobflow import states
from tests.world import InputTablesBuilder


def encode_cursor(job_id: str, created_at: datetime) -> str:
    return b64encode(f"job:{job_id}:{_to_epoch_millis(created_at)}".encode()).decode()


def _to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _is_valid(payload_json: str) -> bool:
    return "type" in json.loads(payload_json)


class ReferenceService:
    """Serves one request at a time. Handlers return (outcome, state, job count, next cursor) or a prefix of it."""

    def __init__(self, world: InputTablesBuilder):
        self.jobs = {
            row["id"]: {"updated_at": None} | row for row in world.rows["jobs"]
        }
        self.payloads = {row["id"]: dict(row) for row in world.rows["payloads"]}
        self.quotas = {
            row["organization_id"]: row["slots_allowed"]
            for row in world.rows["organization_quota"]
        }
        self.packages = {
            (row["organization_id"], row["package_id"])
            for row in world.rows["packages"]
        }
        self.log = {}
        self.upload_results = {}
        self.written = 0
        for row in world.rows["job_state"]:
            self.log.setdefault(row["job_id"], []).append(
                (row["sent_at"], row["created_at"], 0, row["id"], row["state"])
            )

    def serve(self, request: dict) -> tuple:
        handlers = {
            "create": self.create,
            "completeUpload": self.complete_upload,
            "updatePayload": self.update_payload,
            "setQuota": self.set_quota,
            "getJob": self.get_job,
            "getAllJobs": self.get_all_jobs,
            "getPackageState": self.get_package_state,
            "getPackageJobs": self.get_package_jobs,
        }
        response = handlers.get(request["operation"], lambda **_: ("bad_request",))(
            **request
        )
        return (
            request["request_id"],
            request["operation"],
            *response,
            *[None] * (4 - len(response)),
        )

    def state(self, job_id: str) -> str | None:
        rows = self.log.get(job_id)
        return (
            rows
            and max(rows, key=lambda row: (row[0], row[1] or datetime.min, *row[2:]))[
                -1
            ]
        )

    def enter(self, job_id: str, state: str, now: datetime) -> None:
        self.written += 1
        self.log.setdefault(job_id, []).append((now, now, self.written, "", state))

    def payload_of(self, job_id: str) -> dict:
        return self.payloads.get(self.jobs[job_id]["payload_id"], {})

    def create(self, job_id, organization_id, body, received_at, **_) -> tuple:
        if organization_id is None or not _is_valid(body):
            return ("bad_request",)
        if job_id is None:
            return ("bad_id",)
        if job_id in self.jobs:
            return "accepted", self.state(job_id)
        timestamps = {"created_at": received_at, "updated_at": received_at}
        self.jobs[job_id] = {
            "organization_id": organization_id,
            "payload_id": job_id,
            "completed": False,
            **timestamps,
        }
        self.payloads[job_id] = {
            "payload": body,
            "package_id": json.loads(body)["packageId"],
        }
        self.enter(
            job_id,
            "UPLOADING" if json.loads(body)["type"] == "Upload" else "AVAILABLE",
            received_at,
        )
        return "created", self.state(job_id)

    def complete_upload(self, job_id, organization_id, body, received_at, **_) -> tuple:
        succeeded = json.loads(body).get("isSuccess")
        if organization_id is None or succeeded is None:
            return ("bad_request",)
        if job_id is None:
            return ("bad_id",)
        if job_id not in self.log or not self.payload_of(job_id):
            return ("not_found",)
        state = self.upload_results.get(job_id, self.state(job_id))
        payload = json.loads(self.payload_of(job_id)["payload"])
        if state != "UPLOADING":
            return ("ignored" if state in states.TERMINAL else "bad_state",)
        if payload.get("type") != "Upload":
            return ("bad_payload",)
        package_org_id = (
            self.jobs[job_id]["organization_id"] if succeeded else organization_id
        )
        is_package_missing = (package_org_id, payload["packageId"]) not in self.packages
        for state in [
            "NOT_PROCESSING" if succeeded else "FAILED",
            *["CANCELLED"] * is_package_missing,
        ]:
            self.enter(job_id, state, received_at)
            self.upload_results[job_id] = state
        self.jobs[job_id] |= {"completed": True, "updated_at": received_at}
        return "completed", state

    def update_payload(self, job_id, body, **_) -> tuple:
        if job_id not in self.jobs or not _is_valid(body):
            return ("rejected",)
        self.payload_of(job_id)["payload"] = body
        return ("applied",)

    def set_quota(self, organization_id, body, **_) -> tuple:
        if organization_id is None or "slotsAllowed" not in body:
            return ("rejected",)
        self.quotas[organization_id] = json.loads(body)["slotsAllowed"]
        return ("applied",)

    def get_job(self, job_id, organization_id, **_) -> tuple:
        if job_id is None:
            return ("bad_id",)
        if organization_id not in self.quotas:
            return ("no_organization",)
        return ("ok", self.state(job_id)) if job_id in self.log else ("no_job",)

    def get_all_jobs(self, organization_id, **_) -> tuple:
        if organization_id not in self.quotas:
            return ("no_organization",)
        return (
            "ok",
            None,
            sum(
                self.jobs[job_id]["organization_id"] == organization_id
                for job_id in self.log
            ),
        )

    def get_package_state(self, organization_id, dataset_id, package_id, **_) -> tuple:
        if organization_id not in self.quotas:
            return ("no_organization",)
        log_entries = [
            (created_at or datetime.max, write_seq, row_id, job_id)
            for job_id in self.in_package(package_id)
            if self.jobs[job_id]["organization_id"] == organization_id
            and (payload := json.loads(self.payload_of(job_id)["payload"])).get(
                "datasetId"
            )
            == dataset_id
            and "channels" not in payload
            for _, created_at, write_seq, row_id, _ in self.log[job_id]
        ]
        if not log_entries:
            return ("no_job",)
        return "ok", states.INFERRED_PACKAGE_STATE.get(
            self.state(max(log_entries)[-1]), "UNAVAILABLE"
        )

    def get_package_jobs(self, package_id, page_size, page_cursor, **_) -> tuple:
        limit = 100 if page_size is None else page_size
        if limit < 0:
            return ("bad_request",)
        _, start_job_id, start_millis = (
            b64decode(page_cursor).decode().split(":") if page_cursor else ("", "", 0)
        )
        entries = [
            (_to_epoch_millis(created_at), job_id, created_at)
            for job_id in self.in_package(package_id)
            if (created_at := self.jobs[job_id]["created_at"])
        ]
        remaining = sorted(
            entry for entry in entries if entry[:2] >= (int(start_millis), start_job_id)
        )
        return (
            "ok",
            None,
            len(remaining[:limit]),
            encode_cursor(*remaining[limit][1:]) if remaining[limit:] else None,
        )

    def in_package(self, package_id: int | None) -> list[str]:
        return [
            job_id
            for job_id in self.log
            if package_id is not None
            and self.payload_of(job_id).get("package_id") == package_id
        ]
