import random

from tapekit.functions.sequences import with_neighbours, with_prior_max


def _rows():
    rnd = random.Random(11)
    rows = [("hot", i, rnd.choice([None, 1, 2, 3])) for i in range(400)]  # one key holds most rows
    rows += [(f"k{j}", i, rnd.choice([None, 5, 6])) for j in range(20) for i in range(rnd.randint(1, 4))]
    rnd.shuffle(rows)
    return rows


def _brute(rows):
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        best = None
        for i, (o, v) in enumerate(items):
            prev = items[i - 1] if i else None
            nxt = items[i + 1] if i + 1 < len(items) else None
            out[(k, o)] = (prev is not None, prev[1] if prev else None, nxt is not None,
                           nxt[1] if nxt else None, best)
            best = v if best is None else (best if v is None else max(best, v))
    return out


def test_neighbours_and_prior_max_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o int, v int")
    want = _brute(rows)
    for hot_rows in (1_000_000, 50):
        got = with_neighbours(df, ["k"], ["o"], prev_cols=["v"], next_cols=["v"], hot_rows=hot_rows)
        got = with_prior_max(got, ["k"], ["o"], "v", hot_rows=hot_rows).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.has_prev, r.prev_v, r.has_next, r.next_v, r.prior_max_v) == want[(r.k, r.o)], (hot_rows, r)


def test_a_sampled_hot_key_equals_the_plain_window(spark):
    """A key with enough rows that its range bounds are sampled, and a column only the rows need."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = spark.range(150_000).select(F.lit("hot").alias("k"), F.xxhash64("id").alias("o"), (F.col("id") % 7).alias("v"),
                                       F.repeat(F.lit("x"), 20).alias("note"))
    w = Window.partitionBy("k").orderBy("o")
    want = rows.select("o", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
    got = with_neighbours(rows, ["k"], ["o"], prev_cols=["v"], next_cols=["v"], hot_rows=20_000)
    assert got.select("o", F.col("prev_v").alias("p"), F.col("next_v").alias("n")).exceptAll(want).count() == 0
