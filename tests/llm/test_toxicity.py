import random

from revcycle.llm.toxicity import add_probabilities


def test_held_out_texts(spark):
    rng = random.Random(8)
    texts, labels = [(None, None), (9001, ""), (9002, None)], []
    for k in range(1200):
        rude, threat = k % 5 == 0, k % 10 == 0
        words = [f"w{rng.randrange(800)}" for _ in range(rng.randrange(20, 200))]
        if rude:  # invented stand-ins for rude words; every threat is rude as well
            words.insert(rng.randrange(len(words)), rng.choice(["Snarf,", "blorg!", "grumf"]))
        if threat:
            words.insert(rng.randrange(len(words)), "zapyou")
        texts.append((k, " ".join(words)))
        if k % 2 == 0 or k % 15 == 0:
            labels.append((k, int(rude), int(threat)))
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id int, text string, p_rude string")
    table = spark.createDataFrame(labels + [(None, 1, 1), (3, None, 0)], "doc_id int, rude int, threat int")
    rows = add_probabilities(documents, table, ["rude", "threat"]).collect()
    assert len(rows) == len(texts)
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 9000 and r.doc_id % 2]
    right = sum(r.is_rude == (r.doc_id % 5 == 0) for r in held_out) / len(held_out)
    assert right > 0.98
    assert not any(r.is_rude or r.is_threat for r in rows if r.doc_id is None or r.doc_id > 9000)
    assert all(r.p_rude is None for r in add_probabilities(documents, table.limit(0), ["rude"]).collect())
    assert add_probabilities(documents.limit(0), table, ["rude"]).count() == 0


def test_a_category_with_one_value_leaves_the_others_learnable(spark):
    # "snarf" is an invented stand-in for a rude word
    documents = spark.createDataFrame([(k, f"w{k % 7} " + ("snarf" if k % 3 == 0 else "mild")) for k in range(200)], "doc_id int, text string")
    for value in (0, 1):
        labels = spark.createDataFrame([(k, value, int(k % 3 == 0)) for k in range(100)], "doc_id int, junk int, rude int")
        rows = add_probabilities(documents, labels, ["junk", "rude"]).collect()
        assert all(r.is_junk == bool(value) and abs(r.p_junk - value) < 1e-9 for r in rows)
        assert all(r.is_rude == (r.doc_id % 3 == 0) for r in rows)
