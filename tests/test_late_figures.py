"""Completeness of days and changed report figures, on small made-up deliveries."""

import os
from collections import defaultdict
from datetime import datetime

from martlet import jobs
from martlet.schema import EVENT_COLUMNS, LATE_SCHEMA


def deliveries(spark, rows):
    return spark.createDataFrame(
        [(*[r[c] for c in EVENT_COLUMNS], datetime.fromisoformat(at), 1) for at, r in rows], LATE_SCHEMA
    )


def test_completeness_equals_sets_of_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    first = defaultdict(dict)
    log = spark.read.parquet(f"{folder}/app_event_log.parquet").select(*EVENT_COLUMNS).collect()
    late = spark.read.parquet(f"{folder}/app_event_late.parquet").select(*EVENT_COLUMNS, "loaded_at").collect()
    for row in log + late:
        try:
            day = datetime.strptime(row.event_date, "%Y-%m-%d")
        except ValueError:
            continue
        waited = max((row.loaded_at - day).days, 0) if len(row) > len(EVENT_COLUMNS) else 0
        key = tuple(row)[: len(EVENT_COLUMNS)]
        first[row.event_date][key] = min(waited, first[row.event_date].get(key, waited))
    want = {
        (day, d, sum(x <= d for x in events.values()), len(events))
        for day, events in first.items()
        for d in {0, *events.values()}
    }
    assert {tuple(r) for r in jobs.arrival_completeness(spark, folder).collect()} == want
