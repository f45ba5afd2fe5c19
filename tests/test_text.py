import pytest
from pyspark.sql import functions as F

from orrery.sources import text
from orrery.operators.ordering import with_position

# Raw export lines made up for the test, one per check the loader applies.
INVOICE_LINES = [
    ("a.csv", 1, "invoice,product,text,units,time,price,buyer,land"),
    ("a.csv", 2, "70001,P-11B,Tin kite,12,2024-03-04 09:15:00,4.10,501,Nordmark"),
    ("a.csv", 3, "70001,P-12,Glass owl,1,2024-03-04 09:15:00,8.00,007,Nordmark\r"),
    ("a.csv", 4, "70002,P-13,Spoons, set of six,2,2024-03-04 09:40:00,5.25,501,Nordmark"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "   "),
    ("a.csv", 7, "70003,P-14,Wool hat,six,2024-03-05 11:00:00,3.30,502,Sudland"),
    ("a.csv", 8, "70003,P-14,Wool hat,3.5,2024-03-05 11:00:00,3.30,502,Sudland"),
    ("a.csv", 9, "70003,P-14,Wool hat,-2,2024-03-05 11:00:00,3.30,,Sudland,,"),
    ("a.csv", 10, "70003,P-14,Wool hat,2,2024-03-05 11:00:00,3.30,5x2,Sudland"),
    ("a.csv", 11, "70004,P-15,Paper boat,+4,no time,NaN,503,Westerland"),
    ("a.csv", 12, "70004,P-15,Paper boat,99999999999,2024-03-05 12:30:00,1.0,503,Westerland"),
    ("a.csv", 13, "70004,P-15,Paper boat, 4,2024-03-05 12:30:00,1.0,503,Westerland"),
]


@pytest.fixture
def invoice_text(spark):
    return spark.createDataFrame(INVOICE_LINES, "source string, line_no bigint, value string")


def test_invoice_reasons(invoice_text):
    got = {r["line_no"]: r["reason"] for r in text.parse_invoice_text(invoice_text).collect()}
    assert got == {
        1: "quantity", 2: None, 3: None, 4: "field_count", 5: "blank", 6: "blank", 7: "quantity",
        8: "quantity", 9: None, 10: "customer", 11: None, 12: "quantity", 13: "quantity",
    }


def test_invoice_values(invoice_text):
    valid, quarantine = text.invoice_text_load(invoice_text)
    rows = {r["line_no"]: r for r in valid.collect()}
    assert rows[3]["customer_id"] == 7 and rows[3]["country"] == "Nordmark"
    assert rows[9]["customer_id"] is None and rows[9]["quantity"] == -2
    assert rows[11]["quantity"] == 4 and rows[11]["invoice_ts"] is None and rows[11]["unit_price"] is None
    assert rows[2]["invoice_ts"].strftime("%Y-%m-%d %H:%M:%S") == "2024-03-04 09:15:00"
    assert valid.count() + quarantine.count() == len(INVOICE_LINES)
    counts = {r["reason"]: (r["lines"], r["first_line_no"]) for r in text.invoice_reject_counts(invoice_text).collect()}
    assert counts == {"quantity": (5, 1), "field_count": (1, 4), "blank": (2, 5), "customer": (1, 10)}


# GPS lines made up for the test.
POINT_LINES = [
    ("b.txt", 1, "lat,lon"),
    ("b.txt", 2, "47.1, 8.5"),
    ("b.txt", 3, "47.2,8.6,"),
    ("b.txt", 4, "4.71e1,8.7\r"),
    ("b.txt", 5, ""),
    ("b.txt", 6, "NaN,8.1"),
    ("b.txt", 7, "n/a,8.1"),
    ("b.txt", 8, "47.3"),
    ("b.txt", 9, "47.3,8.1,9.0"),
    ("b.txt", 10, "0.0,0.0"),
    ("b.txt", 11, "1e999,8.0"),
    ("a.txt", 1, "-47.5,-8.5"),
]


def test_point_loader(spark):
    df = spark.createDataFrame(POINT_LINES, "source string, line_no bigint, value string")
    reasons = {(r["source"], r["line_no"]): r["reason"] for r in text.parse_point_text(df).collect()}
    assert reasons[("b.txt", 1)] == "not_number"
    assert reasons[("b.txt", 5)] == "blank"
    assert reasons[("b.txt", 6)] == "non_finite"
    assert reasons[("b.txt", 7)] == "not_number"
    assert reasons[("b.txt", 8)] == "field_count" and reasons[("b.txt", 9)] == "field_count"
    assert reasons[("b.txt", 11)] == "non_finite"
    pts, quarantine = text.point_text_load(df)
    got = [(r["point_id"], r["source"], r["line_no"], list(r["features"])) for r in pts.orderBy("point_id").collect()]
    assert got == [
        (0, "a.txt", 1, [-47.5, -8.5]),
        (1, "b.txt", 2, [47.1, 8.5]),
        (2, "b.txt", 3, [47.2, 8.6]),
        (3, "b.txt", 4, [47.1, 8.7]),
        (4, "b.txt", 10, [0.0, 0.0]),
    ]
    assert pts.count() + quarantine.count() == len(POINT_LINES)


def test_with_position_matches_sort(spark):
    df = spark.range(0, 5000).selectExpr("cast((id * 7919) % 5003 as string) as k", "id")
    got = {r["k"]: r["position"] for r in with_position(df, ["k"], ranges=7).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(got))}
    assert got == expected


def test_numbering_evaluates_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(i):
        seen.add(1)
        return -i

    df = spark.range(0, 300, numPartitions=3).select(counted("id").alias("k"))
    rows = with_position(df, ["k"]).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(i - 299, i + 1) for i in range(300)]
    assert seen.value == 300
    assert with_position(df.limit(0), ["k"]).count() == 0


def test_text_files_keep_exact_line_numbers_across_splits(spark, tmp_path):
    # Made-up export files, large enough to be cut into many input splits.
    files = {}
    for f in range(3):
        lines = []
        for i in range(1, 401):
            if i % 97 == 0:
                lines.append("")
            else:
                lines.append(f"{f}{i:05d},P{i % 13},DESC {i},{(i % 5) - 1},2023-01-01 00:00:00,1.5,{100 + i % 7},Italy")
        path = tmp_path / f"export-{f}.csv"
        path.write_text("\n".join(lines) + "\n")
        files[str(path)] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = text.read_text_lines(spark, str(tmp_path)).collect()
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in got:
        by_file.setdefault(r["source"].replace("file://", "").replace("file:", ""), {})[r["line_no"]] = r["value"]
    for path, lines in files.items():
        assert by_file[path] == {i + 1: v for i, v in enumerate(lines)}
    valid, quarantine = text.read_transactions(spark, str(tmp_path))
    assert quarantine.where("reason = 'blank'").count() == 3 * (400 // 97)
    assert valid.count() + quarantine.count() == 3 * 400
