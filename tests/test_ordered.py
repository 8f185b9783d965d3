"""Order-dependent lookups over blocks of two rows, some without any value."""

from docfold.operators.ordered import last_known_before, previous_in_order, running_max_before

VALUES = ["a", None, None, None, None, "b", None, None, None, None, None, "c", None]


def test_lookups_cross_blocks_without_values(spark):
    rows = [(g, i, v) for g in (1, 2) for i, v in enumerate(VALUES[g - 1:])]
    df = spark.createDataFrame(rows, "g int, o long, v string")
    known = {(r.g, r.o): r.x for r in last_known_before(df, ["g"], "o", "v", "x", block_size=2).collect()}
    most = {(r.g, r.o): r.x for r in running_max_before(df, ["g"], "o", "v", "x", block_size=2).collect()}
    previous = {(r.g, r.o): (r.prev_o, r.prev_v) for r in previous_in_order(df, ["g"], "o", ["v"], block_size=2).collect()}
    for g, o, _ in rows:
        before = [v for h, i, v in rows if h == g and i < o]
        values = [v for v in before if v is not None]
        assert known[g, o] == (values[-1] if values else None)
        assert most[g, o] == max(values, default=None)
        assert previous[g, o] == ((o - 1, before[-1]) if before else (None, None))
