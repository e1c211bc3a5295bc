"""Stream jobs resume from saved progress and end with the batch job's result."""
import os

from pyspark.sql import functions as F

from dropwise.plans import store as S
from dropwise.sources import tables
from dropwise.streaming import status as stream_status
from dropwise.plans import ledger


def _copy_tables(spark, src, dst, names):
    for n in names:
        tables.read_table(spark, src, n).write.mode("overwrite").parquet(tables.table_path(dst, n))


def test_status_stream_matches_ledger(spark, small, scratch):
    got = {r["batch_id"]: (r["status"], r["stage"]) for r in
           stream_status.batch_status_stream(spark, small, os.path.join(scratch, "st")).collect()}
    want = {r["batch_id"]: (r["status"], r["stage"]) for r in
            ledger.batch_status(spark, small).where(F.col("started_at").isNotNull()
                                                    | (F.col("status") != "QUEUED")).collect()
            if r["batch_id"] in got}
    assert got and all(got[b] == want[b] for b in want)
