import math

from eventlearn.plans.graph import connected_components, random_walk_rank
from eventlearn.plans.sketches import approx_distinct_devices_per_app
from eventlearn.session import path_exists

EDGE = "app_a long, app_b long, devices long"


def test_paths_without_a_scheme_are_looked_up_in_the_default_file_system(spark, tmp_path):
    (tmp_path / "there").mkdir()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.edge.link./data", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://edge/")
    try:
        assert path_exists(spark, "/data/there") and path_exists(spark, f"file://{tmp_path}/there")
        assert not path_exists(spark, "/data/elsewhere") and not path_exists(spark, "/data/there/x")
    finally:
        conf.set("fs.defaultFS", before)


def test_graph_without_edges_gives_empty_tables(spark):
    none = spark.createDataFrame([], EDGE)
    assert random_walk_rank(none).count() == connected_components(none).count() == 0


def test_small_distinct_counts_are_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    owners = spark.read.parquet(f"{folder}/device_events.parquet").select("event_id", "device_id").distinct()
    true = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/app_events.parquet").join(owners, "event_id")
            .select("app_id", "device_id").distinct().groupBy("app_id").count().collect()}
    got = {r[0]: r[1] for r in approx_distinct_devices_per_app(spark, folder).collect()}
    assert got.keys() == true.keys()
    assert all(got[a] == n if n <= 100 else abs(got[a] - n) <= 0.05 * n for a, n in true.items())
