import random

from cardlens.functions.selection import rows_at_ranks


def test_equals_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice((-5, 0, 0, 7, rng.randrange(-10 ** 13, 10 ** 13))), i * 37) for i in range(3000)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "a long, b long")
    ranks = [1, 2, 700, 1500, 1501, 2999, 3000]
    assert rows_at_ranks(table, ["a", "b"], ranks) == [sorted(rows)[r - 1] for r in ranks]
    assert rows_at_ranks(table.limit(0), ["a", "b"], []) == []
