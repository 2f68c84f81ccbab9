import random

from martlet.llm.quality import score_quality


def test_held_out_accuracy_and_odd_rows(spark, documents, odd_rows):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("etaoinshr", k=rng.randrange(2, 9)))
    good = [(100 + i, ". ".join(" ".join(word() for _ in range(9)) for _ in range(9))) for i in range(150)]
    bad = [(300 + i, " | ".join(word().upper() + "!!" for _ in range(60))) for i in range(150)]
    labels = [(i, 1) for i, _ in good[:100]] + [(i, 0) for i, _ in bad[:100]] + [(100, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    found = score_quality(documents(good + bad + odd_rows), labels).collect()
    assert len(found) == 300 + len(odd_rows)
    assert all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert all(score[i] > 0.5 for i, _ in good[100:])
    assert all(score[i] < 0.5 for i, _ in bad[100:])
    assert score_quality(documents(good), labels, sample=120).count() == 150
    assert score_quality(documents([]), labels).collect() == []
    assert {r.score for r in score_quality(documents(good[:3]), labels.limit(0)).collect()} == {0.5}
