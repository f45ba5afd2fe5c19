import os

import pytest

from orrery.plans import text_jobs
from tests.conftest import duck, duck_rows, spark_rows

CASES = [
    (text_jobs.invoice_text_load, text_jobs.INVOICE_TEXT_LOAD_SQL),
    (text_jobs.invoice_text_reject_counts, text_jobs.INVOICE_TEXT_REJECT_COUNTS_SQL),
    (text_jobs.retail_report_top, text_jobs.RETAIL_REPORT_TOP_SQL),
    (text_jobs.retail_report_listing, text_jobs.RETAIL_REPORT_LISTING_SQL),
    (text_jobs.point_text_load, text_jobs.POINT_TEXT_LOAD_SQL),
    (text_jobs.point_text_reject_counts, text_jobs.POINT_TEXT_REJECT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert spark_rows(job(spark, tables)) == duck_rows(duck(tables), sql)
