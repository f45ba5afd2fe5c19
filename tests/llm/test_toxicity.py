import random
import time

from orrery.llm.toxicity import ToxicityModel, fit_toxicity, fold, matched_weight, toxicity

# Insults made up for the test.
INSULTS = ["grumblesnout", "wobblehead", "snotbucket"]


def made_up_documents():
    rng = random.Random(3)

    def words(n):
        return ["".join(rng.choice("abcdeilmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(n)]

    rows, labels = [], []
    for i in range(600):
        text, toxic = words(rng.randrange(30, 200)), i % 5 == 0
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
        elif i % 3 == 0:
            text.append("wobbleheaded-doll" if i % 2 else "wobbleheadedness")
        rows.append((i, " ".join(text)))
        if i % 4:
            labels.append((i, int(toxic)))
    return rows, labels


def test_folding_undoes_disguises():
    assert fold("Wоbblehеаd!").split() == ["wobblehead"]
    assert fold("W0BBLE​HE4D, ｇｒｕｍｂｌｅsnout, élan").split() == ["wobblehead", "grumblesnout", "élan"]


def test_exceptions_cancel_matches_inside_them():
    automaton = ToxicityModel({"snot": 2.0, "snotbucket": 5.0}, ("snot green sea",)).automaton()
    assert matched_weight(fold("snotbucket snotty"), automaton) == 7.0
    assert matched_weight(fold("The snot-green sea"), automaton) == 0.0
    assert matched_weight(fold("unsnot"), automaton) == 0.0


def test_long_texts_full_of_exceptions():
    automaton = ToxicityModel({"snot": 2.0}, ("snot green",)).automaton()
    start = time.process_time()
    assert matched_weight(fold("snot green snotty " * 60_000), automaton) == 120_000.0
    assert time.process_time() - start < 5


def test_held_out_documents(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows + [(None, "x"), (1, None)], "doc_id long, text string").selectExpr("*", "1 AS label", "2 AS id")
    model = fit_toxicity(docs, spark.createDataFrame(labels + [(None, 1), (2, None)], "doc_id long, toxic int"))
    got = docs.select("doc_id", toxicity(docs.text, model).alias("score")).collect()
    held = [r for r in got[: len(rows)] if r["doc_id"] % 4 == 0]
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in held)
    odd = spark.createDataFrame([(None,), ("",), ("Gr0mblesn0ut " * 3 + "GRUMBLESNОUT!",), ("plain " * 50000,)], "text string")
    scores = [r[0] for r in odd.select(toxicity(odd.text, model)).collect()]
    assert scores[0] == scores[1] == scores[3] < 0.5 < scores[2]


def test_without_labels_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r[0] < 0.5 for r in docs.select(toxicity(docs.text, model)).collect()} == {True}
    assert docs.limit(0).select(toxicity(docs.text, model)).collect() == []
