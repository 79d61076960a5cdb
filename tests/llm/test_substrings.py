import random

from revcycle.llm import substrings
from revcycle.llm.substrings import remove_repeated, repeated_spans


def sentence(name, words=12):
    return " ".join(f"{name}{k}" for k in range(words)) + ". "


PASSAGE = sentence("é") + sentence("q") + sentence("r") + sentence("s")


def test_later_copies_of_a_passage_go(spark):
    texts = {1: sentence("a") + PASSAGE + sentence("b"), 2: sentence("c") + "joined on " + PASSAGE.upper() + sentence("d"),
             3: PASSAGE, 4: sentence("e") + PASSAGE + sentence("f") + PASSAGE, 5: sentence("q") + sentence("own"), 6: None, 7: "",
             8: "no end " * 20000, 9: sentence("g") * 9}
    documents = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(3, PASSAGE, "x"), (None, None, None)],
                                      "doc_id int, text string, span string")
    left = {}
    for row in remove_repeated(documents).collect():
        left.setdefault(row.doc_id, []).append(row.text)
    assert left[1] == [texts[1]] and left[5] == [texts[5]] and left[8] == [texts[8]]
    assert left[2] == [sentence("c") + "joined on " + sentence("é").upper() + sentence("d")]
    assert left[3] == ["", ""]
    assert left[4] == [sentence("e") + sentence("f")]
    assert left[6] == [None] and left[7] == [""] and left[None] == [None]
    assert left[9] == [sentence("g")]  # spans overlap: every one but the first goes, with all that it covers
    found = {r.doc_id: r.first_seen_in for r in repeated_spans(documents).collect()}
    assert found == {2: [1], 3: [1], 4: [1], 9: [9]}


def test_passages_go_wherever_they_begin_and_end(spark):
    long = sentence("l", 40)
    inside = sentence("m", 20).strip() + " " + sentence("n", 20).strip()  # no whole sentence run of 30 words is shared
    texts = {1: sentence("a") + long + "x1 x2 " + inside + " x3. " + PASSAGE + sentence("z", 3), 2: "y1 " + long + "y2. ",
             3: "y3 y4 " + inside + " y5.", 4: sentence("b") + PASSAGE + sentence("z", 3) + "y6", 5: " ".join(long.split()[:29]) + " y7"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    left = {r.doc_id: r.text for r in remove_repeated(documents).collect()}
    assert left == {1: texts[1], 2: "y1 y2. ", 3: "y3 y4 y5.", 4: sentence("b") + "y6", 5: texts[5]}


def test_result_equals_comparing_all_windows(spark, monkeypatch):
    rng = random.Random(4)
    pool = [f"w{k}{'.' * (k % 9 == 0)}" for k in range(500)]
    source = [rng.choice(pool) for _ in range(600)]
    texts = []
    for _ in range(80):
        words = []
        for _ in range(rng.randrange(5)):
            begin = rng.randrange(600)
            words += source[begin:begin + rng.randrange(90)] + rng.choices(pool, k=rng.randrange(20))
        texts.append(words)
    first, expected = {}, []
    for k, words in enumerate(texts):
        sentence_of = [sum(w[-1] == "." for w in words[:i]) for i in range(len(words))]
        gone = set()
        for i in range(len(words) - 29):
            place = (k, sentence_of[i])
            if first.setdefault(tuple(words[i:i + 30]), place) != place:
                gone |= set(range(i, i + 30))
        expected.append([w for i, w in enumerate(words) if i not in gone])
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id int, text string")
    for slots in (substrings.ANCHOR_SLOTS, 64):  # with few slots nearly all windows are compared
        monkeypatch.setattr(substrings, "ANCHOR_SLOTS", slots)
        left = {r.doc_id: r.text.split() for r in remove_repeated(documents).collect()}
        assert [left[k] for k in range(80)] == expected


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id int, text string")).count() == 0
