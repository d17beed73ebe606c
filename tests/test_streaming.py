"""Streaming jobs: fed in two steps with a restart, they end where the batch jobs are."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from weekdelta.plans import reports
from weekdelta.streaming import jobs as S


def _split(df, order_col, groups, folder, first):
    """Write ``df`` as numbered files in ``order_col`` order; return the file folders of each step."""
    keys = sorted(r[0] for r in df.select(order_col).distinct().collect())
    size = -(-len(keys) // groups)
    parts = [keys[i:i + size] for i in range(0, len(keys), size)]
    for i, part in enumerate(parts):
        df.where(F.col(order_col).isin(part)).coalesce(1).write.parquet(f"{folder}/staging/part{i:03d}")
    return parts[:first], parts[first:]


def _land(spark, folder, step_parts, start):
    import glob
    import shutil
    for i, _ in enumerate(step_parts, start):
        for f in glob.glob(f"{folder}/staging/part{i:03d}/*.parquet"):
            shutil.copy(f, f"{folder}/landing/part{i:03d}.parquet")


@pytest.fixture()
def landing(scratch):
    import os
    os.makedirs(f"{scratch}/landing")
    return scratch


def test_latest_links_upsert_restart(spark, sf001, landing):
    spine = reports.load(spark, sf001)["listings"]
    early, late = _split(spine, "target_date", 4, landing, 2)
    _land(spark, landing, early, 0)
    out = landing + "/links"
    S.latest_links_upsert(spark, sf001, out=out, spine_path=landing + "/landing")
    _land(spark, landing, late, len(early))
    got = S.latest_links_upsert(spark, sf001, out=out, spine_path=landing + "/landing")
    w = Window.partitionBy("code").orderBy(*S.link_order())
    want = (spine.withColumn("rn", F.row_number().over(w)).where("rn = 1")
            .select("code", "target_date", "name", "url_val", "url_quote", "url_fin"))
    assert Counter(got.collect()) == Counter(want.collect())
    assert got.count() == spine.select("code").distinct().count()
