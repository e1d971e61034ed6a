"""Registry merges: any order, any batching and replayed batches give the same tables."""

from pyspark.sql import functions as F

from wearline.operators.registry import merge_run_history, merge_tool_runs, run_history, tool_runs_current
from wearline.sources.tables import read_table


def _same(a, b):
    def rows(df):
        return sorted((tuple(str(v) for v in r) for r in df.collect()))

    return rows(a) == rows(b.select(*a.columns))


def test_merges_are_batch_and_replay_safe(spark, odd):
    feed = read_table(spark, odd, "tool_runs").withColumn("_b", F.abs(F.xxhash64("unit_id", "updated_at")) % 3)
    batches = [feed.filter(F.col("_b") == i).drop("_b") for i in (2, 0, 1)]
    full = feed.drop("_b")
    current, history = None, None
    for b in batches + [batches[1]]:  # the last batch is a replay
        current = merge_tool_runs(current, b)
        history = merge_run_history(history, b)
    assert _same(current, tool_runs_current(full))
    assert _same(history, run_history(full))
    assert current.filter("is_open").count() == current.filter(F.col("ended_at").isNull()).count()
