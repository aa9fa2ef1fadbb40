"""Streaming jobs: restarts and replays give the batch result, with no row lost or repeated."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from croplog.operators import reports as batch_reports
from croplog.plans import changes
from croplog.sources.dataset import read_table
from croplog.sources.schema import COMMAND_TABLES, RECORD_TABLES, TENDED
from croplog.streaming import reports
from croplog.streaming.sources import read_stream
from tests.helpers import rows, same_multiset


def spool(source: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Split a table into `parts` files in arrival order and copy files first..last into `folder`, oldest first."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(first, parts if last is None else last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def first_good(table_rows, key_index, is_good):
    seen, kept = set(), []
    for r in table_rows:
        if is_good(r) and r[key_index] not in seen:
            seen.add(r[key_index])
            kept.append(r)
    return kept


def test_watered_stream_equals_batch_after_restart(spark, sf001, scratch):
    src, sink, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    t = {n: read_table(spark, sf001, n) for n in ("plant", "care_action", "plant_type", "tended")}

    def run():
        reports.keep_watered_events(spark, read_stream(spark, src, TENDED.schema, files_per_batch=1), t["plant"],
                                    t["care_action"], t["plant_type"], sink, ck)

    spool(f"{sf001}/tended.parquet", src, 3, 0, 1)
    run()
    spool(f"{sf001}/tended.parquet", src, 3, 1, 3)
    run()
    want = rows(batch_reports.watered_events(t["plant"], t["tended"], t["care_action"], t["plant_type"]))
    assert same_multiset(rows(reports.watered_events(spark, sink)), want)


@pytest.fixture(scope="module")
def folders(sf001):
    """The data set with a folder of three files for each table."""
    root = tempfile.mkdtemp(prefix="croplog-run-")
    for name in (*RECORD_TABLES, *COMMAND_TABLES):
        spool(f"{sf001}/{name}.parquet", f"{root}/{name}.parquet", 3)
    return root
