"""Measure a query's shuffle cost from the event log of a dedicated Spark session."""

import json
import subprocess
import sys
from collections import Counter
from importlib import import_module
from pathlib import Path
from typing import NamedTuple

from samplegate.session import build_session

# Disable automatic broadcast joins to mimic a large collection, where no table is small enough to broadcast.
_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.driver.memory": "2g",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


class Costs(NamedTuple):
    """A query's result ``rows``, and the total bytes and records written by its shuffles."""

    rows: list[list]
    shuffled_bytes: int
    shuffled_records: int


def measure_shuffle(query, folder, scratch_dir: Path) -> Costs:
    (scratch_dir / "events").mkdir()
    command = [
        sys.executable,
        "-m",
        __name__,
        query.__module__,
        query.__name__,
        str(folder),
        str(scratch_dir),
    ]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True)
    totals = Counter()
    (event_log,) = (scratch_dir / "events").glob("local-*")
    with event_log.open() as events:
        for event in events:
            if event.startswith('{"Event":"SparkListenerTaskEnd"'):
                totals.update(
                    json.loads(event)
                    .get("Task Metrics", {})
                    .get("Shuffle Write Metrics", {})
                )
    rows = json.loads((scratch_dir / "rows.json").read_text())
    return Costs(
        rows, totals["Shuffle Bytes Written"], totals["Shuffle Records Written"]
    )


def _run(module_name, query_name, folder, scratch_dir):
    dir_conf = {
        "spark.eventLog.dir": f"{scratch_dir}/events",
        "spark.checkpoint.dir": f"{scratch_dir}/shared",
    }
    with build_session("local[4]", _SPARK_CONF | dir_conf) as spark:
        rows = getattr(import_module(module_name), query_name)(spark, folder).collect()
    Path(scratch_dir, "rows.json").write_text(json.dumps(rows))


if __name__ == "__main__":
    _run(*sys.argv[1:])
