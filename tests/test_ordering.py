import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators.ordering import position_within, prefix_sums
from quire.operators import records as rec
from quire.sources import catalogue as cat
from quire.sources import tables


def test_positions_across_many_buckets_equal_row_number(spark):
    rng = random.Random(7)
    # Made-up ordered rows: one hot group and several small ones, with gaps in the order column.
    rows = [("hot", n * rng.randint(1, 5)) for n in range(3000)] + [
        (f"g{g}", rng.randint(0, 10_000)) for g in range(40) for _ in range(25)
    ]
    df = spark.createDataFrame(rows, "grp string, k long").dropDuplicates(["grp", "k"])
    got = position_within(df, ["grp"], ["k"], "pos", bucket_bits=3)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy("k")) - 1)
    assert sorted(map(tuple, got.select("grp", "k", "pos").collect())) == sorted(
        map(tuple, want.select("grp", "k", F.col("pos").cast("long")).collect())
    )


def test_prefix_sums_across_buckets(spark):
    rows = [("d", i, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "grp string, k long, v long")
    got = prefix_sums(df, ["grp"], ["k"], {"incl": F.col("v")}, bucket_bits=4)
    got = prefix_sums(got, ["grp"], ["k"], {"excl": F.col("v")}, inclusive=False, bucket_bits=2)
    running = 0
    expected = []
    for _, k, v in rows:
        expected.append((k, running + v, running))
        running += v
    assert sorted((r.k, r.incl, r.excl) for r in got.collect()) == expected


def test_catalogue_ids_with_small_buckets_match_default(spark, small, monkeypatch):
    lines = tables.catalogue_lines(spark, small)
    base = {(r.file_name, r.line_no, r.id) for r in rec.catalogue_row_ids(cat.read_catalogue(lines)).collect()}
    from quire.operators import ordering

    monkeypatch.setattr(ordering, "DEFAULT_BUCKET_BITS", 2)
    original = ordering.position_within

    def tiny(df, group_cols, order_cols, out_col, *, bucket_bits=2):
        return original(df, group_cols, order_cols, out_col, bucket_bits=2)

    monkeypatch.setattr(rec, "position_within", tiny)
    small_buckets = {
        (r.file_name, r.line_no, r.id) for r in rec.catalogue_row_ids(cat.read_catalogue(lines)).collect()
    }
    assert small_buckets == base


def test_register_records_with_small_buckets_match_default(spark, odd, monkeypatch):
    from quire.plans import register as plan
    from quire.sources import register as src

    lines = tables.register_lines(spark, odd)
    base = sorted(map(tuple, plan.current_register(lines).collect()), key=str)
    monkeypatch.setattr(src, "LINE_BUCKET_BITS", 2)
    tiny = sorted(map(tuple, plan.current_register(lines).collect()), key=str)
    assert tiny == base
