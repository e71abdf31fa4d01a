"""Recommendations, surges and catalog deliveries worked out by hand on small made-up ratings."""

import os
import re

from ratingflow.operators import catalog as cat, recommend
from ratingflow.operators.ratings import parse_rating_messages
from ratingflow.operators.surges import rating_surges
from ratingflow.sources.topic import message_file_stream
from ratingflow.streaming import jobs
from ratingflow.streaming.retitling import RetitledRollup
from tests.helpers import catalog_lines, messages


def titles(spark, *names):
    return cat.scan_catalog(catalog_lines(spark, [f"{i + 1},2000,{name}" for i, name in enumerate(names)]))


def test_similar_titles_and_recommendations(spark):
    catalog = titles(spark, "One", "Two", "Three", "")
    liked = {"ann": [1, 2], "bob": [1, 2, 3], "cy": [1, 4], "dee": [2, 9]}
    rows = [(user, item, 5) for user, items in liked.items() for item in items] + [("dee", 3, 1)]
    current = spark.createDataFrame(rows, "user_id string, item_id int, rating int")
    similar = recommend.similar_titles(current, catalog)
    found = {(r.item_id, r.position): (r.similar_id, r.similar_title, r.shared_raters, round(r.similarity, 3)) for r in similar.collect()}
    assert found == {
        (1, 1): (2, "Two", 2, 0.5), (1, 2): (3, "Three", 1, 0.333), (1, 3): (4, None, 1, 0.333),
        (2, 1): (1, "One", 2, 0.5), (2, 2): (3, "Three", 1, 0.333),
        (3, 1): (1, "One", 1, 0.333), (3, 2): (2, "Two", 1, 0.333), (4, 1): (1, "One", 1, 0.333)}
    given = {(r.user_id, r.position): (r.item_id, r.score) for r in recommend.title_recommendations(current, similar, catalog).collect()}
    assert given == {("ann", 1): (3, 18), ("ann", 2): (4, 8), ("bob", 1): (4, 8),
                     ("cy", 1): (2, 10), ("cy", 2): (3, 9), ("dee", 1): (1, 10)}
    assert recommend.similar_titles(current.limit(0), catalog).collect() == []


def test_surges_start_above_three_deviations(spark):
    catalog = titles(spark, "One", "Two", "Three")
    # 30 ratings in the 30 days before: one a day for items 1 and 2, so the limit is 1 + 3 ratings.
    usual = [f"2020-01-{day:02d},{item},u,2" for day in range(1, 31) for item in (1, 2)]
    newest = ["2020-01-31,1,u,5"] * 4 + ["2020-01-31,1,u,x"] + ["2020-01-31,2,u,5"] * 4
    young = ["2020-01-02,3,u,1"] + ["2020-01-31,3,u,5"] * 50  # its first rating is only 29 days old
    found = rating_surges(parse_rating_messages(messages(spark, usual + newest + young)), catalog).collect()
    assert [(str(r.day), r.item_id, r.title, r.rating_count, r.usual_count, r.rating_mean, r.usual_mean) for r in found] == [
        ("2020-01-31", 1, "One", 5, 1.0, 5.0, 2.0)]


def test_new_catalog_reaches_stored_rows_and_earlier_ratings(spark, scratch):
    topic, long_title = os.path.join(scratch, "topic"), "x" * 129
    rollup = RetitledRollup(os.path.join(scratch, "rollup"))
    stream = lambda: rollup.start(
        parse_rating_messages(message_file_stream(spark, topic)), os.path.join(scratch, "checkpoint"), jobs.BOUNDED)
    read = lambda: {r.movie_id: (r.title, r.rating_count) for r in rollup.read(spark).collect()}
    messages(spark, [f"2020-01-01,{item},u,3" for item in range(1, 6)]).write.parquet(topic)
    rollup.titles.deliver(titles(spark, "One", "Two", "Three"), 0)
    jobs.await_queries([stream()], bounded=True)
    assert read() == {"1": ("One", 1), "2": ("Two", 1), "3": ("Three", 1)}
    newer = cat.scan_catalog(catalog_lines(spark, ["1,2000,Uno", "2,2000,", f"3,2000,{long_title}", "4,2000,Four", f"5,2000,{long_title}"]))
    for _ in range(2):  # a repeated delivery changes nothing
        rollup.titles.deliver(newer, 1)
    assert read() == {"1": ("Uno", 1), "2": ("Two", 1), "3": ("Three", 1), "4": ("Four", 1)}
    assert [(r.movie_id, r.reason) for r in rollup.rejected(spark).collect()] == [("5", "long_title")]
    messages(spark, ["2020-01-02,4,u,5"], offsets=[9]).write.mode("append").parquet(topic)
    rollup.titles.deliver(titles(spark, "Eins"), 2)
    jobs.await_queries([stream()], bounded=True)
    assert read() == {"1": ("Eins", 1), "2": ("Two", 1), "3": ("Three", 1), "4": ("Four", 2)}


def test_similar_titles_across_blocks_of_ids_without_grouping_by_pair(spark):
    """Made-up likes of ids in several blocks, held against pairs counted one by one."""
    ids = [-5, 1, 2, 511, 512, 513, 1024, 90000, 90001]
    liked = {f"u{n}": sorted({ids[n * k % len(ids)] for k in (1, 2, 4, 5)}) for n in range(40)}
    catalog = spark.createDataFrame([(item, f"t{item}") for item in ids], "item_id int, title string")
    current = spark.createDataFrame([(user, item, 4) for user, items in liked.items() for item in items],
                                    "user_id string, item_id int, rating int")
    raters = {item: {user for user, items in liked.items() if item in items} for item in ids}
    expected = []
    for item in ids:
        scores = [(-len(raters[item] & raters[other]) / len(raters[item] | raters[other]), other) for other in ids if other != item]
        best = sorted(score for score in scores if score[0] < 0)[:3]
        expected += [(item, place, other, len(raters[item] & raters[other]), -score) for place, (score, other) in enumerate(best, 1)]
    found = recommend.similar_titles(current, catalog, limit=3)
    columns = ["item_id", "position", "similar_id", "shared_raters", "similarity"]
    assert sorted(tuple(row) for row in found.select(columns).collect()) == sorted(expected)
    assert not re.search(r"hashpartitioning\(item_id#\d+, similar_id", found._jdf.queryExecution().executedPlan().toString())
