"""Run test files in parallel pytest processes, since sequences of tiny Spark jobs leave most cores idle.

The main process only forwards the workers' reports. TEST_WORKERS sets the worker count; 1 runs all tests in-process.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile
import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from pathlib import Path

import pytest

# Set only in worker processes: the path of the worker's report file, in a directory shared by all workers.
REPORTS_ENV_VAR = "TEST_WORKER_REPORTS"


def run_tests(session: pytest.Session) -> bool | None:
    """Run the collected tests, or return None to fall back to pytest's default test loop."""
    items_by_file = defaultdict(list)
    for item in session.items:
        items_by_file[item.path].append(item)
    if REPORTS_ENV_VAR in os.environ:
        _run_worker(
            session,
            sorted(items_by_file.values(), key=len, reverse=True),
            Path(os.environ[REPORTS_ENV_VAR]),
        )
        return True
    num_workers = min(
        int(os.environ.get("TEST_WORKERS", min(os.cpu_count() // 2, 3))),
        len(items_by_file),
    )
    if (
        num_workers < 2
        or session.testsfailed
        or session.config.option.collectonly
        or session.config.option.usepdb
    ):
        return None
    _supervise_workers(session, num_workers)
    return True


def _supervise_workers(session: pytest.Session, num_workers: int) -> None:
    config = session.config
    pending_tests = {item.nodeid for item in session.items}
    with tempfile.TemporaryDirectory(
        ignore_cleanup_errors=True
    ) as temp_dir, ExitStack() as cleanup:
        line_offsets = {
            Path(temp_dir, f"reports-{worker_id}"): 0
            for worker_id in range(num_workers)
        }
        workers = []
        for report_path in line_offsets:
            report_path.touch()
            command = [
                sys.executable,
                "-m",
                "pytest",
                *config.invocation_params.args,
                f"--basetemp={report_path}-files",
            ]
            worker = subprocess.Popen(
                command,
                env=os.environ | {REPORTS_ENV_VAR: str(report_path)},
                stdout=subprocess.DEVNULL,
            )
            cleanup.callback(worker.kill)
            workers.append(worker)
        running = True
        while running and not session.shouldfail:
            time.sleep(1)
            running = any(worker.poll() is None for worker in workers)
            for report_path, offset in line_offsets.items():
                *lines, _ = report_path.read_text().split("\n")
                line_offsets[report_path] = len(lines)
                for line in lines[offset:]:
                    report = config.hook.pytest_report_from_serializable(
                        config=config, data=json.loads(line)
                    )
                    config.hook.pytest_runtest_logreport(report=report)
                    if report.when == "teardown":
                        pending_tests.discard(report.nodeid)
    if pending_tests:
        session.shouldfail = (
            session.shouldfail
            or f"no worker finished {len(pending_tests)} of the tests"
        )
        raise session.Failed(session.shouldfail)


def _run_worker(
    session: pytest.Session, item_groups: list[list[pytest.Item]], report_path: Path
) -> None:
    config = session.config

    class Reporter:
        def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
            with report_path.open("a") as out:
                print(
                    json.dumps(
                        config.hook.pytest_report_to_serializable(
                            config=config, report=report
                        )
                    ),
                    file=out,
                )

    def claim_items() -> Iterator[pytest.Item]:
        for group_index, items in enumerate(item_groups):
            try:
                report_path.with_name(f"claim-{group_index}").mkdir()
            except FileExistsError:
                continue
            yield from items

    config.pluginmanager.register(Reporter())
    for item, next_item in pairwise(chain(claim_items(), [None])):
        config.hook.pytest_runtest_protocol(item=item, nextitem=next_item)
