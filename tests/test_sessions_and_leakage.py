"""Sessions and label leakage against plain Python over the same made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from eventml.operators.leakage import label_leakage
from eventml.operators.sequence import gap_sessions
from eventml.sources.tables import read_table


def plain_sessions(events, gap):
    out, last = [], {}
    for key, ts in sorted(events):
        if key not in last or ts - last[key][1] > gap:
            last[key] = [ts, ts, 0]
            out.append((key, last[key]))
        last[key][1] = ts
        last[key][2] += 1
    return sorted((k, *v) for k, v in out)


def test_sessions_of_a_busy_key(spark):
    rng, start = random.Random(2), dt.datetime(2026, 1, 1)
    # a third of all events belong to one key; some pauses are exactly the gap, some one microsecond more
    times = [start + dt.timedelta(seconds=rng.randrange(0, 200_000)) for _ in range(3000)]
    events = [("busy" if i % 3 == 0 else f"u{rng.randrange(40)}", t) for i, t in enumerate(times)]
    for k in range(50):
        events += [("edge", start + dt.timedelta(minutes=30 * k, microseconds=k // 10))]
    for minutes in (30, 1, 0):
        df = spark.createDataFrame(events, "key string, ts timestamp").repartition(7)
        got = gap_sessions(df, minutes * 60, {"n": (F.sum, F.lit(1))}).select("key", "session_start", "session_end", "n")
        assert sorted(tuple(r) for r in got.collect()) == plain_sessions(events, dt.timedelta(minutes=minutes))


def plain_leakage(rows, fields, label):
    rows = [r for r in rows if r[label] is not None]
    out = {}
    for f in fields:
        by_value = defaultdict(Counter)
        for r in rows:
            by_value[repr(r[f])][r[label]] += 1
        guessed = correct = 0
        for r in rows:
            others = by_value[repr(r[f])] - Counter([r[label]])
            best = others.most_common(2)
            if best and (len(best) == 1 or best[0][1] > best[1][1]):
                guessed += 1
                correct += best[0][0] == r[label]
        out[f] = (len(rows), guessed, correct)
    return out


def test_leakage_equals_leaving_each_document_out(spark):
    rng = random.Random(4)
    rows = [{"row_id": i, "a": rng.choice([None, "x", "y", "null"]), "b": rng.choice([None, 1.5, float("nan"), 2.0]),
             "c": rng.choice([None, [], ["u", None], ["u"], ["v", "u"]]), "d": rng.randrange(150), "e": None,
             "label": rng.choice([None, "p", "q", "r"])} for i in range(300)]
    schema = "row_id long, a string, b double, c array<string>, d int, e string, label string"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    for part in (df, df.union(df), df.limit(0)):  # repeated documents count once
        got = {r.field: (r.docs, r.guessed, r.correct) for r in label_leakage(part, "label").collect()}
        assert got == (plain_leakage(rows, "abcde", "label") if part.count() else {})
