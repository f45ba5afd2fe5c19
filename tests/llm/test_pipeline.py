import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def written_tables(spark, folder, rows, labels):
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)

    def text(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))

    # Prose, its copies, a short text and a credential, all made up for the test.
    prose = [text(80 + i) for i in range(60)]
    rows = [(i, t, "big" if i % 3 else "small") for i, t in enumerate(prose)]
    rows += [(100 + i, t + " end", "copies") for i, t in enumerate(prose[:20])] + [(5, prose[5], "copies")]
    rows += [(200, "too short", "big"), (201, None, None), (202, text(90) + " password=hunter2222", "big")]
    folder = written_tables(spark, tmp_path, rows, [(i, 1, 0) for i in range(0, 60, 2)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns

    for (name, stage), check in zip(corpus_pipeline.STAGES, (
        lambda d: len(d) == 82 and {200, 201}.isdisjoint(r["doc_id"] for r in d),
        lambda d: len(d) == 61,
        lambda d: len(d) == 61 and [r["text"][-8:] for r in d if r["doc_id"] == 202] == ["[secret]"]
        and all(r["n_chars"] == len(r["text"]) for r in d),
        lambda d: len({r["doc_id"] for r in d}) > 20,
        lambda d: all(len(r["ids"]) > 50 for r in d),
    )):
        docs = stage(spark, docs, folder)
        path = f"{folder}/{name}.parquet"
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        assert check(docs.collect()), name
        assert name == "encoding" or docs.columns == columns


def test_near_copies_when_files_are_split_anew(spark, tmp_path):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(8)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(100 + i, t + " end", "b") for i, t in enumerate(texts)]
    folder = str(tmp_path / "documents.parquet")
    made = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], COLUMNS)
    made.repartition(16, "doc_id").write.parquet(folder)
    # One file per task at first, then all files in one task.
    settings = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in zip(settings, ("1k", "1k", "16")):
            spark.conf.set(k, v)
        kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(folder), str(tmp_path))
        for k, v in zip(settings, ("1g", "1", "1")):
            spark.conf.set(k, v)
        assert sorted(r["doc_id"] % 100 for r in kept.collect()) == list(range(8))
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, written_tables(spark, tmp_path, [], [])).collect() == []
