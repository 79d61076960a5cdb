import re
from collections import Counter

import pyarrow as pa
import pytest

from revcycle.llm.quality import STATISTICS, calibrate, judge, keep_good, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)]


def test_statistics_equal_a_plain_count():
    texts = [None, "", " \n ", "a a a a", "x\nx\n x\nx", "é ü\u00a0b\tc # | <i>", "a b c\na b c\n\na b c d", "A a a A a a",
             "word " * 3000, "\nq\n", "q", "one two three one two three four"]
    assert text_statistics(pa.array(texts, pa.string())).tolist() == [plain_statistics(t) for t in texts]


@pytest.fixture(scope="module")
def texts(spark):
    good = [(k, " ".join(f"w{k * 7 % 91}x{j}" for j in range(60 + k % 40))) for k in range(300)]
    bad = [(1000 + k, " ".join(f"w{k}x{j}###" for j in range(60))) for k in range(30)]
    odd = [(None, None), (2000, ""), (2001, "too short"), (2002, "la " * 200), (1, good[1][1])]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in good + bad + odd], "doc_id int, text string, path string, lang int")


def test_forest_rejects_symbols_and_keeps_ordinary_texts(spark, texts):
    # half of either kind is labelled; the verdicts of the rest are held out
    labels = spark.createDataFrame([(k, 1) for k in range(0, 300, 2)] + [(1000 + k, 0) for k in range(0, 30, 2)]
                                   + [(None, 1), (0, None)], "doc_id int, quality int")
    rows = judge(texts, labels).collect()
    assert len(rows) == texts.count()
    kept = {r.doc_id for r in rows if r.kept}
    assert not kept & {None, *range(1000, 3000)}
    assert len(kept) >= 0.97 * 300
    assert set(STATISTICS) | {"lang", "path"} <= set(rows[0].asDict())


def test_kept_rows_equal_the_verdicts_and_stay_in_spark(spark, texts):
    labels = spark.createDataFrame([(k, 1) for k in range(0, 300, 2)] + [(1000 + k, 0) for k in range(0, 30, 2)],
                                   "doc_id int, quality int")
    kept = keep_good(texts, labels)
    assert kept.columns == texts.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judge(texts, labels).collect() if r.kept)
    assert "MapInArrow" not in kept._jdf.queryExecution().toString()  # which would send whole rows to Python and back


def test_without_labels_only_the_fixed_rules_decide(spark, texts):
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert {r.doc_id for r in judge(texts, labels).collect() if not r.kept} == {None, 2000, 2001, 2002}
    assert judge(texts.limit(0), labels).count() == 0


def test_limit_lies_between_bad_and_good_paths(spark):
    def limit(bad, good, loss=0.0):
        return calibrate(spark.createDataFrame([(p, 0) for p in bad] + [(p, 1) for p in good], "path double, quality int"), loss)

    assert limit([2.0, 3.995], [6.0, 7.0]) == 5.0
    assert limit([2.0, 6.5], [6.0, 7.0]) == 4.005  # the second bad text cannot go without a good one
    assert limit([2.0, 6.5], [6.0, 7.0], 0.5) == 6.755
    assert limit([], [6.0, 7.0]) == limit([8.0], [6.0]) == 0.0
