"""Reports kept current by streams: against reference SQL, in any order of arrival, with resent rows and a restart."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest
from croplog.sources.dataset import read_table
from croplog.streaming.waterings import keep_watering_alerts, watering_alerts
from tests.helpers import diff, rows


def rounded(found):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in found]


def deal(source, folder, parts, numbers):
    """Deal a table's rows out to `parts` files at random, a tenth of them twice, and copy the given ones to `folder`."""
    table = pq.read_table(source)
    choice = random.Random(3)
    files = [[] for _ in range(parts)]
    for row in range(table.num_rows):
        for part in choice.sample(range(parts), 2 if choice.random() < 0.1 else 1):
            files[part].append(row)
    os.makedirs(folder, exist_ok=True)
    for number in numbers:
        path = os.path.join(folder, f"part-{number}.parquet")
        pq.write_table(table.take(files[number]), path)
        os.utime(path, (1_600_000_000 + number, 1_600_000_000 + number))


def test_an_alert_comes_when_time_passes_and_goes_with_the_next_watering(spark, scratch):
    def at(day, hour=0):
        return dt.datetime(2020, 5, day, hour)

    plant = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "plant_id long, archived int")
    action = spark.createDataFrame([(1, True), (2, None)], "action_id long, watered boolean")
    deliveries = [[(1, 1, at(1)), (2, 1, at(1)), (9, 2, at(1))], [(9, 2, at(15))], [(1, 1, at(16))], [(1, 1, at(15)), (3, 2, at(3))]]
    expected = [[], [(1, at(1), at(15), None)], [(1, at(1), at(15), at(16))], []]
    schema = "plant_id long, action_id long, recorded_date timestamp_ntz"
    for visits, want in zip(deliveries, expected):
        spark.createDataFrame(visits, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        keep_watering_alerts(spark, stream, plant, action, f"{scratch}/out", f"{scratch}/checkpoint")
        assert rows(watering_alerts(spark, f"{scratch}/out")) == want
