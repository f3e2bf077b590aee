import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from stayflow.plans import feature_jobs
from stayflow.sources.tables import Tables
from stayflow.streaming import vitals
from tests.compare import rows_multiset


def _split_files(src: str, dst: str, parts: int, seed: int, extra_rows: pa.Table | None = None) -> list[str]:
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    table = table.take(idx)
    os.makedirs(dst, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if extra_rows is not None and i == parts - 1:
            chunk = pa.concat_tables([chunk, extra_rows])
        paths.append(os.path.join(dst, f"part-{i:03d}.parquet"))
        pq.write_table(chunk, paths[-1])
    return paths


def _same(a, b, digits=6):
    assert rows_multiset([tuple(r) for r in a.collect()], digits) == \
        rows_multiset([tuple(r) for r in b.select(*a.columns).collect()], digits)


def test_vitals_stream_equals_batch_across_restart(spark, sf001, tmp_path):
    src = str(tmp_path / "incoming")
    staged = str(tmp_path / "staged")
    files = _split_files(os.path.join(sf001, "chartevents.parquet"), staged, 5, 11)
    os.makedirs(src)
    for f in files[:2]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    adm = Tables(spark, sf001).admissions
    q = vitals.start_vitals_stream(vitals.read_chart_stream(spark, src, 1), adm, sink, ckpt)
    q.awaitTermination()
    for f in files[2:]:
        os.rename(f, os.path.join(src, os.path.basename(f)))
    # Every stay with 50+ events in a batch is salted, exercising the skew path.
    q = vitals.start_vitals_stream(vitals.read_chart_stream(spark, src, 2), adm, sink, ckpt, hot_rows=50)
    q.awaitTermination()
    _same(vitals.read_vitals(spark, sink), feature_jobs.first_day_vital_extremes(spark, sf001))
    # A snapshot of the partials so far gives the same extremes, alone or with later partials.
    snap = str(tmp_path / "snapshot")
    assert vitals.compact_vitals(spark, sink, snap) >= 0
    _same(vitals.read_vitals(spark, sink, snap), feature_jobs.first_day_vital_extremes(spark, sf001))
