import datetime

from pyspark.sql import functions as F

from ratingflow.functions.parsing import strict_date, strict_int
from ratingflow.operators import catalog as cat
from ratingflow.operators import ratings as rt
from tests.helpers import catalog_lines, file_lines, messages

UTC = datetime.timezone.utc


def day(y, m, d):
    return datetime.datetime(y, m, d)


def test_strict_int_accepts_only_padded_digits(spark):
    cases = ["5", " 5 ", "\t5\r", "+5", "-1", "4.5", "1e3", "", "x", "5\n", "2147483648", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(strict_int(F.col("t"))).collect()]
    assert got == [5, 5, 5, 5, -1, None, None, None, None, None, None, None]


def test_strict_date_needs_an_exact_calendar_date(spark):
    cases = ["2024-01-01", "2020-02-30", "2019/05/04", "2020-6-7", "", " 2024-01-01",
             "2024-01-01\n", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(strict_date(F.col("t"))).collect()]
    assert got[0].replace(tzinfo=None) == day(2024, 1, 1)
    assert got[1:] == [None] * 7


def test_malformed_messages_parse_to_nulls(spark):
    # Made-up rating lines, most of them malformed on purpose.
    values = ["2024-01-01,1,u1,5,extra", "2024-01-01,1,u1", "2024-01-01,1,u1,4.5",
              "2024-01-01,1,u1,9", "2024-01-01,x,u1,5", "2024-02-30,1,u1,5",
              "date,item,user,rating", None, "", "2024-01-01, 7 ,u1,3\r"]
    rows = rt.parse_rating_messages(messages(spark, values)).orderBy("offset").collect()
    got = [(r.rated_at and r.rated_at.replace(tzinfo=None), r.item_id, r.user_id, r.rating)
           for r in rows]
    jan1 = day(2024, 1, 1)
    assert got == [
        (jan1, 1, "u1", 5), (jan1, 1, "u1", None), (jan1, 1, "u1", None), (jan1, 1, "u1", 9),
        (jan1, None, "u1", 5), (None, 1, "u1", 5), (None, None, "user", None),
        (None, None, None, None), (None, None, None, None), (jan1, 7, "u1", 3),
    ]


def test_quarantine_gives_the_first_reason(spark):
    # Made-up rating lines, one per quarantine reason plus a clean one.
    values = [None, "2024-01-01,1,u1,5,extra", "2024-02-30,1,u1,5", "2024-01-01,x,u1,5",
              "2024-01-01,1,u1,4.5", "2024-01-01,1,u1,9", "2024-01-01,1,u1,5",
              "2024-01-01,1,u1"]
    rows = rt.quarantine_rating_messages(messages(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in rows] == [
        (0, "null_value"), (1, "field_count"), (2, "bad_date"), (3, "bad_item"),
        (4, "bad_rating"), (5, "rating_range"), (7, "field_count")]
    assert rows[0].raw_value is None and rows[1].raw_value == "2024-01-01,1,u1,5,extra"


def test_catalog_keeps_commas_and_quotes_and_first_line_wins(spark):
    # Made-up catalog lines with awkward titles, a header and repeated ids.
    lines = ["id,year,title", "1,2003,Alpha", "2,2004,Beta, the Sequel", "3,NULL,Gamma",
             "4,1999,", '5,2001,"Quoted, title"', '6,2002,"Say ""hi"""', "7,2010,  Spaced  ",
             "", "x,2000,Bad", "1,2003,Alpha again", "8,1990", "9,19x9,Odd year"]
    got = {r.item_id: (r.release_year, r.title)
           for r in cat.scan_catalog(catalog_lines(spark, lines)).collect()}
    assert got == {
        1: (2003, "Alpha"), 2: (2004, "Beta, the Sequel"), 3: (None, "Gamma"),
        4: (1999, None), 5: (2001, "Quoted, title"), 6: (2002, 'Say "hi"'),
        7: (2010, "  Spaced  "), 9: (None, "Odd year"),
    }
    rejects = {(r.line_no, r.reason) for r in cat.catalog_rejects(catalog_lines(spark, lines)).collect()}
    assert rejects == {(1, "bad_id"), (9, "bad_id"), (10, "bad_id"), (11, "duplicate_id"),
                       (12, "bad_id")}


def test_file_scan_drops_line_one_and_empty_lines(spark):
    # Made-up landing files: one with a header, one starting with a rating.
    files = {"/in/a.csv": ["date,movie,user,rating", "2024-01-01,1,u1,5", "", "2024-01-01,1,u1,5"],
             "/in/b.csv": ["2024-01-02,2,u2,4", "2024-01-03,2,u3,3"]}
    lines = file_lines(spark, files)
    rows = rt.scan_rating_file_lines(lines).orderBy("file_path", "line_no").collect()
    assert [(r.file_path, r.line_no, r.item_id) for r in rows] == [
        ("/in/a.csv", 2, 1), ("/in/a.csv", 4, 1), ("/in/b.csv", 2, 2)]
    lost = rt.lost_first_lines(lines).collect()
    assert [(r.file_path, r.lost_line, r.line_count) for r in lost] == [
        ("/in/b.csv", "2024-01-02,2,u2,4", 2)]
    published = rt.keyed_rating_messages(lines).orderBy("file_path", "line_no").collect()
    assert [(r.line_no, r.key) for r in published] == [(2, "2024-01-01"), (3, ""),
                                                       (4, "2024-01-01"), (2, "2024-01-03")]


def test_starting_at_the_latest_offsets_skips_what_is_already_there(spark):
    from ratingflow.sources.topic import after_offsets, latest_offsets
    # Made-up messages: two partitions present at start, then new arrivals.
    present = messages(spark, ["2024-01-01,1,u,5", "2024-01-02,1,u,4"], partition=0).unionByName(
        messages(spark, ["2024-01-03,2,u,3"], partition=1))
    later = (present
             .unionByName(messages(spark, ["2024-01-04,1,u,2"], partition=0, offsets=[2]))
             .unionByName(messages(spark, ["2024-01-05,3,u,1"], partition=2)))
    kept = after_offsets(later, latest_offsets(present)).collect()
    assert sorted((r.partition, r.offset) for r in kept) == [(0, 2), (2, 0)]
