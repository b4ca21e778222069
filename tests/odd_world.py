"""Randomized test tables with timestamp ties, nulls, dangling references and hot keys.

All text here, including the deliberately corrupted documents, is synthetic test data.
"""

import base64
import json
import random
from datetime import UTC, datetime, timedelta

from jobflow import states
from jobflow.operators.events import EVENT_KINDS
from jobflow.operators.payloads import ALL_TYPES
from jobflow.operators.service_log import ALARM_RULES
from tests.world import (
    NOW,
    InputTablesBuilder,
    ago,
    make_name_value_entries,
    later,
    payload,
    status_body,
    task_id,
    uid,
)

ORGANIZATIONS = [1, 1, 1, 2, 3, 4, 2**40]
PACKAGES = [1, 1, 1, 1, *range(2, 30), 2**41]
USERS = [1, 1, 2, 3, 4, None]


class OddWorld(InputTablesBuilder):
    """Generates edge-case input tables from a seed. Timestamps use a coarse grid so they tie and hit every cutoff."""

    def fill(self, seed: int) -> "OddWorld":
        self.random = random.Random(seed)
        self.pick = lambda *options: self.random.choice(options)
        for org_id, slots in {1: 40, 2: 6, 3: 0, 2**40: 9, 5: -1}.items():
            self.quota(org_id, slots)
        for org_id in sorted(set(ORGANIZATIONS)):
            for package_id in self.random.sample(sorted(set(PACKAGES)), 22):
                self.package(
                    package_id,
                    org_id,
                    self.pick("READY", "READY", "PROCESSING", "UPLOAD_FAILED", None),
                )
        self.ids = [self._job() for _ in range(300)]
        for _ in range(350):
            self._state(
                self.ids[0],
                self.pick("PENDING", "RUNNING", "RUNNING", "UPLOADING", "FAILED"),
            )
        row_factories = [
            self._task,
            self._message,
            self._event,
            self._manifest,
            self._log_burst,
            *[self._request] * 4,
        ]
        for _ in range(200):
            for factory in row_factories:
                factory()
        for job_id in map(uid, "abc"):
            self._state(job_id, "RUNNING")
        return self

    def _time(self) -> datetime:
        half_hours = self.pick(
            0, 1, 1, 2, 3, 23, 24, 25, 26, 47, 48, 49, 96, 400, 28 * 48, 30 * 48, -1
        )
        return ago(
            minutes=30 * half_hours, microseconds=self.pick(0, 0, 0, 1, -1, 1500)
        )

    def _job_id(self) -> str:
        return self.pick(
            self.ids[0],
            self.pick(*self.ids),
            self.pick(*self.ids),
            uid(self.pick(*"abcdefgh")),
        )

    def _written_id(self) -> str:
        job_id = self._job_id()
        return self.pick(*[job_id] * 8, job_id.upper(), f"{job_id}\n", job_id[1:])

    def _integer(self, value: int) -> object:
        return self.pick(
            *[value] * 40,
            str(value),
            -value,
            float(value),
            f" {value}",
            None,
            True,
            [value],
            2**63,
        )

    def _damaged(self, text: str) -> str:
        corrupted = [
            text[:-1],
            text[:40],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
            "",
            "{}",
        ]
        return self.pick(*[text] * 60, f"\n {text}\r\n", *corrupted)

    def _payload(self, payload_type: str, package_id: int) -> str:
        extra_fields = {
            "files": self.pick(
                ["a", "a", "é"], ["b"], ["b"], [], "c", None, [1, {"d": []}]
            ),
            "size": self._integer(10**10),
            "fileType": self.pick("CSV", "CSV", "PNG", "12", 12, None, {"a": 1}),
            "sourcePackageId": self._integer(self.pick(*PACKAGES)),
            **self.pick(*[{}] * 8, {"channels": None}, {"channels": "none"}),
        }
        payload_type = self.pick(*[payload_type] * 30, payload_type.lower(), 7, None)
        text = payload(
            payload_type,
            self._integer(package_id),
            self._integer(self.pick(1, 2)),
            self._integer(1),
            **extra_fields,
        )
        return self._damaged(
            self.pick(text, text, text.replace('"Export"', '"\\u0045xport"'))
        )

    def _job(self) -> str:
        payload_type = self.pick(*ALL_TYPES)
        package_id = self.pick(*PACKAGES)
        job_id = self.job(
            org=self.pick(*ORGANIZATIONS),
            user=self.pick(*USERS),
            package=self.pick(*[package_id] * 8, None, 2),
            text=self._payload(payload_type, package_id),
            completed=self.pick(False, False, False, True),
            task_id=self.pick(
                None, task_id(), task_id("task-2"), task_id(cluster=None), task_id(None)
            ),
            submitted_at=self.pick(None, self._time(), self._time()),
            created_at=self.pick(None, *[self._time()] * 9),
            **self.pick(*[{}] * 20, {"payload_id": -1}, {"payload_id": 1}),
        )
        upload_states = ["UPLOADING"] * self.pick(1, 2, 13) + self.pick(
            [], [], ["NOT_PROCESSING"], ["FAILED"]
        )
        task_states = [
            "AVAILABLE",
            "SUBMITTED",
            "RUNNING",
            self.pick(*states.ENDED, "SUCCEEDED", "FAILED"),
        ]
        history = (
            upload_states
            if payload_type == "Upload"
            else task_states[: self.pick(1, 1, 1, 2, 3, 4, 4, 4)]
        )
        history += self.pick(*[[]] * 15, ["AVAILABLE"], ["Running"], [""])
        for state, sent_at in zip(history, sorted(self._time() for _ in history)):
            self._state(job_id, state, sent_at)
        return job_id

    def _state(self, job_id: str, state: str, sent_at: datetime | None = None) -> None:
        sent_at = sent_at or self._time()
        for _ in range(self.pick(1, 1, 1, 2)):
            self.state(
                job_id,
                state,
                sent_at,
                created_at=self.pick(
                    sent_at, sent_at + timedelta(minutes=1), self._time(), None
                ),
            )

    def _task(self) -> None:
        job_var = ("IMPORT_ID", self._written_id())
        payload_var = ("PAYLOAD_ID", self.pick("7", "-3", "x", None))
        layouts = [[[job_var, payload_var]]] * 6 + [
            [[payload_var], None, [job_var]],
            [[job_var, job_var]],
            [[job_var, payload_var, payload_var]],
            [[]],
            [],
        ]
        layout = self.pick(*layouts, [[("PAYLOAD_ID", job_var[1])]])
        containers = [
            {"environment": env_vars and make_name_value_entries(*env_vars)}
            for env_vars in layout
        ]
        self.task(
            job_var[1],
            self.pick("STOPPED", "STOPPED", "RUNNING", "RUNNING", None),
            **task_id(
                self.pick(*[f"task-{n}" for n in range(1, 9)], None),
                self.pick(*["cluster-1"] * 9, "c2", None),
            ),
            created_at=self.pick(*[self._time()] * 9, None),
            started_by=self.pick(*["scheduler"] * 8, "Scheduler", None),
            overrides=self.pick(
                *[{"container_overrides": containers}] * 20,
                None,
                {"container_overrides": [None]},
            ),
        )

    def _message(self) -> None:
        job_id = self._written_id()
        params_var = ("PARAMS_FILE", self.pick("a+b%C3%A9%2B", "100%", "%+1", ""))
        environments = [
            make_name_value_entries(
                ("IMPORT_ID", "x"), params_var, ("IMPORT_ID", job_id)
            ),
            make_name_value_entries(("IMPORT_ID", job_id)),
            make_name_value_entries(("IMPORT_ID", job_id), params_var, ("A", None)),
            [*make_name_value_entries(("IMPORT_ID", job_id), params_var), 5],
            "none",
        ]
        timestamps = [
            "2025-02-28T12:00Z",
            "2025-02-28T12:00:00.123456789+05:30",
            "2025-02-30T00:00Z",
            "2025-02-28T12:00:00",
        ]
        detail = self.pick(
            *[{}] * 6,
            *[
                {
                    "overrides": {
                        "containerOverrides": [
                            {"environment": self.pick(*environments)},
                            1,
                        ]
                    }
                }
            ]
            * 2,
            {"updatedAt": self.pick(*timestamps, 5)},
            {"taskArn": self.pick(5, "5", None, ["a"])},
            {
                "containers": self.pick(
                    [], None, [5], [{"exitCode": "0"}], [{"lastStatus": "running"}]
                )
            },
        )
        state = self.pick("PENDING", "RUNNING", "SUCCEEDED", "FAILED")
        task_arn = self.pick("task-1", "task-2")
        body = self._damaged(
            status_body(job_id, state, self._time(), task_arn, **detail)
        )
        for _ in range(self.pick(1, 1, 2)):
            self.message(
                self.pick(*[body] * 30, None),
                message_id=uid(body),
                received_at=self._time(),
            )

    def _event(self) -> None:
        job_id = self._job_id()
        self.event(
            job_id,
            self.pick(*EVENT_KINDS, "Successful", "Successful", "Heartbeat"),
            organization_id=self.pick(*ORGANIZATIONS),
            payload_id=self.pick(
                *[self.pick(*self.rows["payloads"])["id"]] * 4, None, None, -1
            ),
            state=self.pick(*states.ALL, "Running", None),
            task_id=self.pick(
                None, task_id(), task_id("task-3"), task_id(cluster=None)
            ),
            manifest_uri=f"s3://example-etl/jobs/{job_id}/manifest.json",
            cause=self.pick(None, 'two\nlines, "quoted" é'),
            sent_at=self._time(),
        )
        self.rows["job_events"] += self.rows["job_events"][-1:] * self.pick(0, 0, 1)

    def _manifest(self) -> None:
        job, payload_row = self.pick(*zip(self.rows["jobs"], self.rows["payloads"]))
        header = {
            "type": self.pick(*ALL_TYPES * 3, "Other"),
            "importId": self.pick(*[job["id"]] * 5, self._written_id()),
            "organizationId": self._integer(
                self.pick(*[job["organization_id"]] * 5, 2)
            ),
        }
        content = self.pick(
            payload_row["payload"], payload_row["payload"], self._payload("Upload", 1)
        )
        body = self._damaged(f'{json.dumps(header)[:-1]},\n"content": {content}}}')
        canonical_uri = f"s3://example-etl/jobs/{job['id']}/manifest.json"
        uri = self.pick(
            *[canonical_uri] * 12,
            f"{canonical_uri} (1)#%",
            "s3://bucket/",
            "s3:///key",
            "file:/a",
        )
        if all(row["uri"] != uri for row in self.rows["manifests"]):
            self.add("manifests", uri=uri, body=body, modified_at=NOW)
        for _ in range(self.pick(*[0] * 30, 1, 2)):
            self.add(
                "upload_queue",
                message_id=uid(len(self.rows["upload_queue"])),
                sent_at=self._time(),
                body=body,
            )

    def _request(self) -> None:
        payload_json = self._payload(self.pick(*ALL_TYPES), 1)
        bodies = {
            "create": payload_json,
            "updatePayload": payload_json,
            "completeUpload": self._damaged(
                json.dumps({"isSuccess": self.pick(*[True, False] * 4, "true", 1)})
            ),
            "setQuota": self._damaged(
                json.dumps({"slotsAllowed": self._integer(self.pick(0, 6, 2**31))})
            ),
        }
        operation = self.pick(
            *bodies,
            "create",
            "completeUpload",
            "getJob",
            "getPackageState",
            "getPackageJobs",
        )
        job = self.pick(*self.rows["jobs"])
        millis = int((job["created_at"] or NOW).replace(tzinfo=UTC).timestamp() * 1000)
        raw_cursor = f"job:{self.pick(job['id'], job['id'].upper())}:{self.pick(*[millis] * 6, 10, 2**63, -1)}"
        cursor = base64.b64encode(raw_cursor.encode()).decode()
        self.request(
            self.pick(*[operation] * 100, "getAllJobs"),
            self.pick(*[self._written_id()] * 20, None),
            self.pick(*[bodies.get(operation)] * 20, None),
            received_at=later(
                minutes=10 * self.random.randrange(120), microseconds=self.pick(0, 0, 1)
            ),
            organization_id=self.pick(*ORGANIZATIONS * 2, 6, None),
            dataset_id=self.pick(1, 1, 2, None),
            package_id=self.pick(1, self.pick(*PACKAGES), self.pick(*PACKAGES, None)),
            page_size=self.pick(None, -1, 0, 1, 2, 3, 2**31 - 1),
            page_cursor=self.pick(
                None,
                None,
                *[cursor] * 3,
                cursor.rstrip("="),
                f"{cursor}\n",
                f"{cursor}=",
                "",
            ),
        )

    def _log_burst(self) -> None:
        phrase = self.pick(
            *[rule.phrase for rule in ALARM_RULES], *[ALARM_RULES[2].phrase] * 4
        )
        message = self.pick(
            *[phrase] * 6,
            phrase.lower(),
            f"{phrase}, {ALARM_RULES[3].phrase}",
            "[1] é",
            "17",
            17,
        )
        context = {
            "importId": self._written_id(),
            "organizationId": self._integer(1),
            "userId": "2",
        }
        fields = {
            "context": self.pick(*[context] * 5, "none"),
            "throwable_class": self.pick("Oops", None, 3),
        }
        self.log(
            message,
            self._time() + timedelta(minutes=self.pick(0, 0, -5)),
            self.pick("ERROR", "WARN"),
            **fields,
        )
        row = self.rows["log_lines"][-1]
        row["line"] = self.pick(
            *[self._damaged(row["line"])] * 20,
            row["line"].replace("ERR", "\\u0045RR"),
            None,
        )
        self.rows["log_lines"] += [row] * self.pick(0, 0, 8, 9)
