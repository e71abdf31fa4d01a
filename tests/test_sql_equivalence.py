"""Each job against its SQL statement of the same result, run by DuckDB."""

import os

import duckdb
import pytest

from ratingflow.plans import batch, batch_sql, streams, streams_sql
from tests.helpers import normalise

TABLES = ["rating_messages", "rating_files", "movie_titles", "movie_titles_next", "rollup_store", "anomaly_feed"]
BATCH = sorted(n[:-4].lower() for n in dir(batch_sql) if n.endswith("_SQL"))
STREAMS = sorted(n[:-4].lower() for n in dir(streams_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    yield con
    con.close()


def compare(spark_frame, duck, sql):
    expected = duck.execute(sql)
    columns = [c[0] for c in expected.description]
    assert spark_frame.columns == columns
    assert normalise(spark_frame.collect()) == normalise(expected.fetchall())


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, folder, duck, name):
    compare(getattr(batch, name)(spark, folder), duck, getattr(batch_sql, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_job_matches_sql(spark, folder, duck, name):
    compare(getattr(streams, name)(spark, folder), duck, getattr(streams_sql, name.upper() + "_SQL"))
