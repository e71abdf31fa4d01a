import random

from ratingflow.operators import alerts, topic_audit
from ratingflow.operators import ratings as rt
from tests.helpers import messages, normalise


def _brute_gaps(offsets):
    present = sorted(set(offsets))
    gaps = []
    for a, b in zip(present, present[1:]):
        if b - a > 1:
            gaps.append((0, a + 1, b - 1, b - a - 1))
    return gaps


def test_offset_gaps_across_blocks(spark):
    rng = random.Random(7)
    offsets = sorted(rng.sample(range(0, 400), 250)) + [1000, 1001, 1003]
    values = ["2024-01-01,1,u,5"] * len(offsets)
    df = messages(spark, values, offsets=offsets)
    got = normalise(topic_audit.offset_gaps(df, block_size=16).collect())
    assert got == normalise(_brute_gaps(offsets))
    assert normalise(topic_audit.offset_gaps(df, block_size=1 << 20).collect()) == got


def _brute_lateness(days_by_offset):
    seen, counts = None, {}
    for _, d in sorted(days_by_offset):
        if d is None:
            continue
        lag = 0 if seen is None else max(seen - d, 0)
        counts[lag] = counts.get(lag, 0) + 1
        seen = d if seen is None else max(seen, d)
    return sorted((0, lag, n) for lag, n in counts.items())


def test_lateness_matches_a_running_maximum(spark):
    rng = random.Random(3)
    days, values = [], []
    for offset in range(300):
        if rng.random() < 0.05:
            values.append("bad-date,1,u,5")
            days.append((offset, None))
            continue
        d = 1 + offset // 10 - (rng.choice([0, 0, 0, 3, 20]) if offset > 20 else 0)
        values.append(f"2024-{1 + d // 28:02d}-{1 + d % 28:02d},1,u,5")
        days.append((offset, (1 + d // 28) * 100 + (1 + d % 28)))
    parsed = rt.parse_rating_messages(messages(spark, values))
    # Days as real day numbers for the brute force.
    day_numbers = {r.offset: r.rated_at for r in parsed.collect()}
    epoch = min(v for v in day_numbers.values() if v is not None)
    as_days = [(o, None if v is None else (v - epoch).days) for o, v in day_numbers.items()]
    want = _brute_lateness(as_days)
    for block in (8, 1 << 20):
        got = sorted(tuple(r) for r in topic_audit.lateness_profile(parsed, block_size=block).collect())
        assert got == want


def test_repeated_values_report_the_first_copy(spark):
    # Made-up values, some sent again later.
    df = messages(spark, ["a,1", "b,2", "a,1", "a,1 ", None, "b,2", None])
    got = {(r.value, r.copies, r.first_offset) for r in topic_audit.repeated_values(df).collect()}
    assert got == {("a,1", 2, 0), ("b,2", 2, 1)}


def test_alert_parse_handles_quotes_commas_and_junk(spark):
    # Made-up alert texts in both title styles, plus unreadable ones.
    texts = ["2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0",
             "2024-01-01 00:00:00,2024-01-08 00:00:00,Beta, the Sequel,30,3.5",
             '2024-01-01 00:00:00,2024-01-31 00:00:00,"Say \\"hi\\", twice",70,4.25',
             "2024-01-01 00:00:00,2024-01-02 00:00:00,,2,4.0",
             "2024-01-01,2024-01-02,Alpha,2,4.0", "2024-01-01 00:00:00,x,y", None,
             "2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,two,4.0"]
    rows = alerts.parse_alerts(messages(spark, texts)).orderBy("offset").collect()
    got = [(r.window_days, r.title, r.rating_count, r.rating_mean) for r in rows]
    assert got == [(1, "Alpha", 2, 4.0), (7, "Beta, the Sequel", 30, 3.5),
                   (30, 'Say "hi", twice', 70, 4.25), (1, "", 2, 4.0)] + [(None,) * 4] * 4


def test_audits_keep_partitions_apart(spark):
    # Made-up messages in two topic partitions with interleaved dates.
    first = messages(spark, ["2024-01-05,1,u,5", "2024-01-01,1,u,5", "2024-01-09,1,u,5"],
                     partition=0, offsets=[0, 1, 5])
    second = messages(spark, ["2024-01-02,1,u,5", "2024-01-03,1,u,5"], partition=1,
                      offsets=[10, 11])
    both = first.unionByName(second)
    gaps = normalise(topic_audit.offset_gaps(both, block_size=2).collect())
    assert gaps == normalise([(0, 2, 4, 3)])
    lateness = sorted(tuple(r) for r in topic_audit.lateness_profile(
        rt.parse_rating_messages(both), block_size=2).collect())
    assert lateness == [(0, 0, 2), (0, 4, 1), (1, 0, 2)]
