"""Source helpers: spreading under-split scans, the shared checkpoint folder, run folders."""

from __future__ import annotations

from marketframe.sources.sinks import checkpoint_root, new_run_folder
from marketframe.sources.tables import spread


def test_spread_only_under_split_input(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(100).repartition(cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(one).collect()) == list(range(100))


def test_run_folders_live_below_the_session_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_history_readers_see_only_committed_versions(spark):
    from marketframe import schemas
    from marketframe.sources.history import HistoryStore

    store = HistoryStore(spark, f"{new_run_folder(spark, 'history')}/h")
    assert store.load() is None
    bars = spark.createDataFrame([], schemas.TRAILING)
    state = spark.createDataFrame([("A", None, "E", 3, 1.0, 2.0, 0.5)], schemas.STATE)
    first = store.save(bars, state)
    # a version whose files exist but whose commit record was never written
    state.write.parquet(f"{store.root}/versions/99999999T000000000000-zzzz/state")
    loaded = store.load()
    assert loaded.version == first and loaded.state.collect()[0].n == 3
