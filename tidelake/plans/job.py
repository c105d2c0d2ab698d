"""An ingestion job: independent chains, each a bronze task followed by its silver tasks."""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.streaming import StreamingQuery

from tidelake.errors import DefinitionError
from tidelake.lakehouse import Lakehouse
from tidelake.session import run_in_parallel
from tidelake.sources.definitions import Definitions
from tidelake.streaming.bronze import BronzeTask
from tidelake.streaming.silver import SilverTask

log = logging.getLogger(__name__)

Task = BronzeTask | SilverTask


class Status(StrEnum):
    SUCCEEDED = "succeeded"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class TaskResult:
    task: Task
    status: Status
    error: Exception | None = None


@dataclass(frozen=True)
class TaskChain:
    bronze: BronzeTask
    silver: Sequence[SilverTask] = ()

    @property
    def tasks(self) -> list[Task]:
        return [self.bronze, *self.silver]

    def run(self, lake: Lakehouse) -> list[TaskResult]:
        """Run the bronze task and, only if it succeeds, the silver tasks."""
        bronze_result = _run_task(self.bronze, lake)
        if bronze_result.status != Status.SUCCEEDED:
            return [
                bronze_result,
                *(TaskResult(task, Status.SKIPPED) for task in self.silver),
            ]
        return [bronze_result, *(_run_task(task, lake) for task in self.silver)]


@dataclass(frozen=True)
class Job:
    chains: Sequence[TaskChain]

    @classmethod
    def from_definitions(cls, definitions: Definitions) -> "Job":
        """Build and validate a job from the task parameters in ``job.json``."""
        try:
            chains = [
                TaskChain(
                    BronzeTask(**chain_config["bronze"]),
                    [
                        SilverTask(**task_config)
                        for task_config in chain_config.get("silver", [])
                    ],
                )
                for chain_config in json.loads(definitions.text("job.json"))["chains"]
            ]
        except (KeyError, TypeError, ValueError) as error:
            raise DefinitionError(
                f"job.json is not a job definition: {error!r}"
            ) from error
        task_names = [task.name for chain in chains for task in chain.tasks]
        if len(set(task_names)) < len(task_names):
            raise DefinitionError(
                f"job.json has two tasks for one table: {sorted(task_names)}"
            )
        for chain in chains:
            for task in chain.silver:
                if (
                    definitions.query(task.query_file or task.table).source
                    != chain.bronze.table
                ):
                    raise DefinitionError(
                        f"{task.name} does not read {chain.bronze.table}"
                    )
        return cls(chains)

    @property
    def tasks(self) -> list[Task]:
        return [task for chain in self.chains for task in chain.tasks]

    def task(self, name: str) -> Task:
        tasks_by_name = {task.name: task for task in self.tasks}
        if name not in tasks_by_name:
            raise DefinitionError(
                f"the job has no {name}, only {', '.join(tasks_by_name)}"
            )
        return tasks_by_name[name]

    def chain(self, bronze_table: str) -> TaskChain:
        for chain in self.chains:
            if chain.bronze.table == bronze_table:
                return chain
        raise DefinitionError(f"the job has no task for {bronze_table}")

    def with_bronze_settings(self, **settings) -> "Job":
        """Return a copy of the job with ``settings`` overridden on every bronze task."""
        return Job(
            [
                replace(chain, bronze=replace(chain.bronze, **settings))
                for chain in self.chains
            ]
        )

    def with_silver_settings(self, **settings) -> "Job":
        """Return a copy of the job with ``settings`` overridden on every silver task."""
        return Job(
            [
                replace(
                    chain, silver=[replace(task, **settings) for task in chain.silver]
                )
                for chain in self.chains
            ]
        )

    def run(self, lake: Lakehouse) -> list[TaskResult]:
        """Run chains in parallel and return all task results. A failure affects only its chain."""
        chain_results = run_in_parallel(
            lake.spark, lambda chain: chain.run(lake), self.chains
        )
        return [result for results in chain_results for result in results]

    def run_or_raise(self, lake: Lakehouse) -> None:
        """Like :meth:`run`, but raise task errors as an ``ExceptionGroup`` once all chains finish."""
        if errors := [result.error for result in self.run(lake) if result.error]:
            raise ExceptionGroup("ingestion tasks failed", errors)

    @contextmanager
    def running(self, lake: Lakehouse, every: str) -> Iterator[list[StreamingQuery]]:
        """Start all tasks, yield their streaming queries in task order, and stop them on exit."""
        streams: list[StreamingQuery] = []
        try:
            for task in self.tasks:
                streams.append(task.run(lake, every))
            yield streams
        finally:
            for stream in streams:
                stream.stop()


def _run_task(task: Task, lake: Lakehouse) -> TaskResult:
    try:
        task.run(lake)
    except Exception as error:
        log.error("%s failed: %s", task.name, error)
        return TaskResult(task, Status.FAILED, error)
    return TaskResult(task, Status.SUCCEEDED)
