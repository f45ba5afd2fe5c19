import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from orrery.operators import companions


def test_offers_of_long_lists_stay_few(spark, monkeypatch):
    # Made-up lists over three blocks of products, two of them long, dealt into several groups.
    monkeypatch.setattr(companions, "BLOCK", 128)
    monkeypatch.setattr(companions, "GROUP_ENTRIES", 200)
    rng = random.Random(3)
    sizes = [180, 130] + [rng.randrange(1, 12) for _ in range(60)]
    lists = {i: sorted(rng.sample(range(300), n)) for i, n in enumerate(sizes)}
    table = spark.createDataFrame(list(lists.items()), "owner long, products array<int>")

    times = Counter(pair for products in lists.values() for pair in combinations(products, 2))
    counted = companions.times_together(table, "owner").toPandas()
    assert dict(zip(zip(counted["a"].tolist(), counted["b"].tolist()), counted["times"].tolist())) == times

    near = {}
    for (a, b), n in times.items():
        if n > 1:
            near.setdefault(a, []).append((-float(n), b))
            near.setdefault(b, []).append((-float(n), a))
    like = spark.createDataFrame(
        [(p, [b for _, b in sorted(o)], [m for m, _ in sorted(o)]) for p, o in near.items()],
        "product int, others array<int>, minus array<double>",
    )
    offers = companions.best_offers(table, "owner", like, 4)
    assert offers.groupBy("owner").count().agg(F.max("count")).collect()[0][0] <= 3 * 4
    found = {}
    for row in offers.collect():
        own = found.setdefault(row["owner"], {})
        own[row["product"]] = min(own.get(row["product"], (0.0, 0)), (row["minus"], row["why"]))
    for owner, products in lists.items():
        want, held = {}, set(products)
        for p in products:
            for minus, other in near.get(p, ()):
                if other not in held:
                    want[other] = min(want.get(other, (0.0, 0)), (minus, p))

        def best(offers):
            return sorted((minus, product, why) for product, (minus, why) in offers.items())[:4]

        assert best(found.get(owner, {})) == best(want)
