"""A concurrent writer that runs in a separate process: ``python -m tests.rival ROOT WRITER_INDEX``.

It prints "ready", waits for a line on stdin, then withholds dates and records job runs for its own date range.
"""

from __future__ import annotations

import sys

from closebook.plans import builds, staleness
from closebook.plans.context import JobContext
from closebook.session import build_session
from closebook.sources.tables import READINESS
from closebook.sources.warehouse import Warehouse
from tests.builders import day

DATES_PER_WRITER = 3


def main(root: str, writer_index: int) -> None:
    spark_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    context = JobContext(Warehouse(build_session("local[1]", spark_conf), root))
    context.warehouse.read(READINESS).collect()
    print("ready", flush=True)
    input()
    for offset in range(
        writer_index * DATES_PER_WRITER, (writer_index + 1) * DATES_PER_WRITER
    ):
        staleness.withhold(context, [day(offset)])
        builds.build_adjusted(context, [day(offset)], from_events=True)


if __name__ == "__main__":
    main(sys.argv[1], int(sys.argv[2]))
