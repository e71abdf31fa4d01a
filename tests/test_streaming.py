import os

import pytest
from pyspark.sql import functions as F

from ratingflow.operators import catalog as cat
from ratingflow.operators.rollup import AlertPreset, FREQUENT
from ratingflow.plans import streams
from ratingflow.streaming import jobs
from ratingflow.streaming.sinks import KeyedRollupTable
from tests import small_stream as ss
from tests.helpers import catalog_lines


def write_landing(folder, files):
    """One CSV file per entry, header first, modification times in order."""
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(files):
        path = os.path.join(folder, f"ratings-{i:02d}.csv")
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("\n".join([ss.HEADER, *lines]) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def catalog(spark):
    return cat.scan_catalog(catalog_lines(spark, ss.CATALOG))


def as_tuples(rows):
    return {(r.window_start, r.movie_id, r.rating_count, r.rating_sum, r.unique_rating_count)
            for r in rows}


def test_engine_refuses_bad_settings(spark, scratch, catalog):
    with pytest.raises(ValueError):
        jobs.validate("A", FREQUENT)
    with pytest.raises(ValueError):
        AlertPreset("bad", 0, 1, 1.0)


def test_engine_runs_both_queries_on_one_stream(spark, scratch, catalog):
    landing = os.path.join(scratch, "landing")
    write_landing(landing, ss.FILES)
    table = KeyedRollupTable(os.path.join(scratch, "table"))
    alerts = os.path.join(scratch, "alerts")
    messages = (spark.readStream.format("text").option("maxFilesPerTrigger", "1").load(landing)
                .where(~F.col("value").startswith("date,"))
                .select(F.col("value").cast("binary").alias("value"),
                        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset")))
    jobs.run_rating_engine(messages, catalog, table, os.path.join(scratch, "checkpoints"),
                           alert_sink_path=alerts, bounded=True)
    assert as_tuples(table.read(spark).collect()) == ss.BATCH_TABLE
    assert {r.value for r in spark.read.parquet(alerts).collect()} == ss.STREAM_ALERTS
    assert sorted(os.listdir(os.path.join(scratch, "checkpoints"))) == ["alerts-frequent",
                                                                      "rollup-early"]


def test_alert_reader_writes_text_lines(spark, scratch):
    from tests.helpers import messages
    feed_dir = os.path.join(scratch, "feed")
    # Made-up alert texts, one of them missing.
    messages(spark, ["2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0", None,
                     "2024-01-18 00:00:00,2024-01-19 00:00:00,Gamma,2,2.0"]).write.parquet(feed_dir)
    from ratingflow.schemas import TOPIC_MESSAGE
    feed = spark.readStream.schema(TOPIC_MESSAGE).parquet(feed_dir)
    out = os.path.join(scratch, "lines")
    query = jobs.start_alert_reader(feed, os.path.join(scratch, "ck"), out, "text", jobs.BOUNDED)
    jobs.await_queries([query], bounded=True)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["", "2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0",
                     "2024-01-18 00:00:00,2024-01-19 00:00:00,Gamma,2,2.0"]


def test_an_empty_topic_leaves_an_empty_table(spark, scratch, catalog):
    table = KeyedRollupTable(os.path.join(scratch, "never-written"))
    assert table.read(spark).count() == 0
    assert table.log(spark).columns[-1] == "batch_id"


def test_jdbc_merge_replaces_rows_by_window_and_id():
    from ratingflow.streaming.sinks import JdbcRollupTable
    statement = JdbcRollupTable("jdbc:test", "movie_ratings", {}).merge_statement()
    assert statement.startswith("MERGE INTO movie_ratings t USING movie_ratings_staging s ")
    assert "ON t.window_start = s.window_start AND t.movie_id = s.movie_id" in statement
    assert "WHEN MATCHED THEN UPDATE SET title = s.title, rating_count = s.rating_count" in statement
    assert statement.endswith("VALUES (s.window_start, s.movie_id, s.title, s.rating_count, "
                              "s.rating_sum, s.unique_rating_count)")


@pytest.mark.parametrize("job, state", [
    (streams.rollup_file_stream, "file-rollup-early/rollup-early"), (streams.anomaly_file_stream, "file-alerts-*/alerts-*")])
def test_file_streams_keep_state_in_few_partitions(spark, tmp_path, monkeypatch, job, state):
    landing, shared = tmp_path / "landing", tmp_path / "shared"
    landing.mkdir()
    for day in range(1, 4):
        (landing / f"{day}.csv").write_text(f"date\n2020-01-0{day},1,u,4\n2020-01-0{day},1,v,5\n")
    spark.createDataFrame([(1, "1,2000,One")], "line_no long, line string").write.parquet(str(tmp_path / "movie_titles.parquet"))
    for module in (streams, jobs):
        monkeypatch.setattr(module, "new_run_folder", lambda spark, name: str(shared / name))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        assert job(spark, str(landing), str(tmp_path)).count() > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [path.name for path in shared.glob(f"{state}/state/0/*") if path.name.isdigit()]
    assert len(partitions) == streams.FILE_STREAM_PARTITIONS
    assert (shared / "titles").exists()  # the catalog is parsed once, at the start


@pytest.mark.parametrize("mode", jobs.MODES)
def test_file_streams_store_only_the_changes_of_their_state(spark, tmp_path, monkeypatch, mode):
    spark.createDataFrame([(1, "1,2000,One")], "line_no long, line string").write.parquet(str(tmp_path / "movie_titles.parquet"))
    write_landing(str(tmp_path / "landing"), [["2020-01-01,1,u,4"], ["2020-01-02,1,v,5"], ["2020-03-01,1,u,4"]])
    monkeypatch.setattr(streams, "new_run_folder", lambda spark, name: str(tmp_path / "shared" / name))
    table = streams.rollup_file_stream(spark, str(tmp_path / "landing"), str(tmp_path), mode)
    assert table.agg(F.sum("rating_count")).first()[0] == (3 if mode == jobs.EARLY else 2)
    state = tmp_path / "shared" / f"file-rollup-{mode}" / f"rollup-{mode}" / "state" / "0"
    changes = {path.name for path in state.glob("*/*.changelog")}
    assert {"1.changelog", "2.changelog", "3.changelog"} <= changes
