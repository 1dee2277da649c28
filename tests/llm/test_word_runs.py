"""Periodic runs of words, against a search of every period."""

import hashlib
import random

from dailymart.llm import jobs, word_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    pick = random.Random(4)
    texts = [None, "", " \n\t", "x", "spam " * 5, "spam " * 6, "spam " * 30_000, "a b " * 4, "a b a b a b a", "\x00 " * 7, "é " * 9]
    for _ in range(600):
        letters, words = "abcdé"[:pick.randint(1, 5)], []
        for _ in range(pick.randint(0, 5)):
            words += pick.choices(letters, k=pick.randint(1, 7)) * pick.choice([1, 1, 3, 4, 5, 9]) + pick.choices(letters, k=pick.randint(0, 3))
        texts.append(pick.choice(["", " "]) + pick.choice([" ", "\r\n "]).join(words) + pick.choice(["", "\t"]))
    return texts + texts[20:40]


def test_runs_equal_those_of_a_search_of_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r[0]: r[1] for r in docs.select("doc_id", word_runs.word_runs(docs["text"])).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        assert ([tuple(r) for r in got[i]["runs"]], got[i]["collapsed"], got[i]["n_words"]) == (runs, collapsed(words, runs), len(words))


def test_digests_of_runs(spark):
    text = "x a b a b a b a b a b y y y y y y y y y y z"
    docs = spark.createDataFrame([(1, text, "r"), (2, None, "r"), (2, None, "r")], "doc_id long, text string, runs string")
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.run_digests(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (2, 1, 10, 2, 5000, sha("1,10,2\n11,10,1\n"), sha("x a b y z")), 2: (0, None, None, None, None, sha(""), sha(""))}
    assert jobs.run_digests(docs.limit(0)).count() == 0
