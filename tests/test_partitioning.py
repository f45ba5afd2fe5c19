from pyspark.sql import functions as F

from orrery.operators import retail
from orrery.plans import kcenter_jobs
from orrery.sources.tables import read_invoice_lines


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_popularity_ignores_partitioning(spark, sf001):
    lines = read_invoice_lines(spark, sf001)
    shuffled = lines.repartition(7, F.rand(seed=3))
    assert _rows(retail.product_popularity(lines)) == _rows(retail.product_popularity(shuffled))
    assert _rows(retail.popularity_listing(lines)) == _rows(retail.popularity_listing(shuffled))


def test_coresets_and_centers_ignore_partitioning(spark, sf001):
    pts = kcenter_jobs.valid_pickups(spark, sf001)
    shuffled = pts.repartition(5, F.rand(seed=11))
    a = kcenter_jobs.coresets(pts, 3, 4, 4)
    b = kcenter_jobs.coresets(shuffled, 3, 4, 4)
    assert _rows(a) == _rows(b)
    sa = kcenter_jobs.coreset_kcenter(pts, 3, 4, 4)
    sb = kcenter_jobs.coreset_kcenter(shuffled, 3, 4, 4)
    assert sa.centers == sb.centers and sa.guesses == sb.guesses
