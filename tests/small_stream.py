"""A small invented rating stream: six landing files and a five-line catalog.

All titles, users and ratings are made up for the tests. The files exercise
both sides of a 30-day window boundary, thresholds met exactly, an item missing
from the catalog, and ratings that arrive late for their daily window, late for
both windows, or in a window that never closes.
"""

CATALOG = [
    "1,2003,Alpha",
    "2,2004,Beta, the Sequel",
    "3,NULL,Gamma",
    "4,1999,",
    '5,2001,"Quoted, title"',
]

HEADER = "date,movie,user,rating"

FILES = [
    ["2024-01-01,1,u1,5", "2024-01-01,1,u2,3", "2024-01-01,2,u1,1", "2024-01-01,2,u2,2",
     "2024-01-02,1,u3,5", "2024-01-02,9,u1,5", "2024-01-02,9,u2,5"],
    ["2024-01-17,1,u1,4", "2024-01-18,3,u1,2", "2024-01-18,3,u2,2"],
    ["2024-01-18,1,u4,2"],
    ["2024-01-10,2,u3,5", "2024-01-10,2,u4,5", "2024-01-20,1,u5,1"],
    ["2024-01-21,3,u3,4"],
    ["2024-01-05,1,u6,1", "2024-01-22,3,u4,5", "2024-01-22,3,u5,5"],
]

# 30-day windows: W1 = [2023-12-19, 2024-01-18), W2 = [2024-01-18, 2024-02-17).
W1 = 1702944000
W2 = 1705536000

# (window_start, item_id, count, sum, distinct) that early mode emits per batch.
EARLY_EMISSIONS = {
    0: {(W1, "1", 3, 13, 2), (W1, "2", 2, 3, 2)},
    1: {(W1, "1", 4, 17, 3), (W2, "3", 2, 4, 1)},
    2: {(W2, "1", 1, 2, 1)},
    3: {(W1, "2", 4, 13, 3), (W2, "1", 2, 3, 2)},
    4: {(W2, "3", 3, 8, 2)},
    5: {(W1, "1", 5, 18, 4), (W2, "3", 5, 18, 3)},
}

FINAL_TABLE = {(W1, "1", 4, 17, 3), (W1, "2", 4, 13, 3)}

BATCH_TABLE = {(W2, "1", 2, 3, 2), (W2, "3", 5, 18, 3), (W1, "1", 5, 18, 4), (W1, "2", 4, 13, 3)}

REPORT = [
    "2024-JANUARY-18 - 2024-FEBRUARY-17 \t Alpha(1) \t 2 \t 3 \t 2",
    "2024-JANUARY-18 - 2024-FEBRUARY-17 \t Gamma(3) \t 5 \t 18 \t 3",
    "2023-DECEMBER-19 - 2024-JANUARY-18 \t Alpha(1) \t 5 \t 18 \t 4",
    "2023-DECEMBER-19 - 2024-JANUARY-18 \t Beta, the Sequel(2) \t 4 \t 13 \t 3",
]

BATCH_ALERTS = {
    "2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0",
    "2024-01-10 00:00:00,2024-01-11 00:00:00,Beta, the Sequel,2,5.0",
    "2024-01-18 00:00:00,2024-01-19 00:00:00,Gamma,2,2.0",
    "2024-01-22 00:00:00,2024-01-23 00:00:00,Gamma,2,5.0",
}

# Streaming: the Beta alert's rows are late, and the last Gamma window never closes.
STREAM_ALERTS = {
    "2024-01-01 00:00:00,2024-01-02 00:00:00,Alpha,2,4.0",
    "2024-01-18 00:00:00,2024-01-19 00:00:00,Gamma,2,2.0",
}


def all_lines():
    return [line for lines in FILES for line in lines]
