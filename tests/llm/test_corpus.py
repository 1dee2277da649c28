"""Corpus operators on small rows made up for the tests, against brute force where it can say the result."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailymart.llm import (
    benchmark_leaks,
    languages,
    licenses,
    mixing,
    near_duplicates,
    page_text,
    perplexity,
    quality_rules,
    repeated_passages,
    toxicity,
    word_model,
)
from dailymart.llm.suffix_arrays import suffix_array
from dailymart.llm.words import Fingerprints

ODD = [None, "", " \n\t", "x", "é" * 3, "word " * 3000, "\x00", "...", "12 34"]


def words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n)]


def frame(spark, texts, **more):
    """Documents with some extra columns; ids repeat where texts are given as pairs."""
    rows = [(i, t, *[v[i] for v in more.values()]) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} {'double' if k == 'score' else 'string'}" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# Repeated passages


def test_suffix_array_equals_sorted_suffixes():
    pick = np.random.default_rng(0)
    for trial in range(300):
        text = np.r_[pick.integers(1, pick.integers(2, 6), pick.integers(1, 70)), 0]
        if trial % 3 == 0:
            text = np.r_[np.tile(text[:7], 6) % 5 + 1, 0]
        assert suffix_array(text, 1000).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def cut_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield (bytes(x for x, y in zip(b, gone, strict=True) if not y), sum(gone),
               sum(1 for i, y in enumerate(gone) if y and not (i and gone[i - 1])))


@pytest.mark.parametrize("runs_per_shard", [3000, 2])
def test_repeated_passages_equal_brute_force(spark, runs_per_shard):
    pick = random.Random(1)
    base = [" ".join(words(k, 90)) + " é" * 20 for k in range(5)]
    texts = [*ODD, "a" * 900, "ab" * 300, "a" * 250 + "b" + "a" * 300]
    for k in range(40):
        at = pick.randint(0, 250)
        texts.append(" ".join(words(100 + k, 9)) + pick.choice(base)[at:at + pick.randint(60, 350)] + " ".join(words(200 + k, 25)))
    texts += [*texts[10:20], base[0], base[0][:-3]]
    got = by_id(repeated_passages.remove_repeats(frame(spark, texts, kept=texts), length=100, runs_per_shard=runs_per_shard))
    assert [(bytes(got[i]["kept"]), got[i]["n_removed"], got[i]["n_spans"]) for i in range(len(texts))] == list(cut_by_brute_force(texts, 100))


# Near duplicates


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(2)
    texts = list(ODD)
    for k in range(12):
        base = words(k, 60)
        for _ in range(5):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[9:12]

    def grams(text):
        own = (text or "").split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = {t: grams(t) for t in texts}
    links = {t: {u for u in sets if u != t and sets[t] and sets[u] and len(sets[t] & sets[u]) >= 0.8 * len(sets[t] | sets[u])} for t in sets}
    got = by_id(near_duplicates.classify(frame(spark, texts, class_key=texts)))
    assert [got[i]["n_links"] for i in range(len(texts))] == [len(links[t]) for t in texts]
    for i, t in enumerate(texts):
        for j, u in enumerate(texts):
            if t == u or u in links[t]:
                assert got[i]["class_key"] == got[j]["class_key"]
    assert len({r["class_key"] for r in got.values()}) >= 12


def test_a_bucket_over_the_block_size_loses_no_link(spark):
    base = words(3, 300)
    texts = [" ".join([*base, f"end{k}"]) for k in range(40)]
    got = by_id(near_duplicates.classify(frame(spark, texts), block=7))
    assert {r["n_links"] for r in got.values()} == {39}
    assert len({r["class_key"] for r in got.values()}) == 1


# Benchmark passages


def test_benchmark_items_are_found_despite_changed_words(spark):
    item, other = words(5, 40), words(6, 40)
    changed = [w if i % 9 else "new" for i, w in enumerate(item)]
    texts = [*ODD, " ".join([*words(7, 50), *item, *words(8, 50)]), " ".join(changed), " ".join(words(9, 400)),
             " ".join(item[:12]), ", ".join(item).upper()]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, ""), (5, "one two")],
                                      "item_id int, text string")
    for block in (1_000_000, 45):
        got = by_id(benchmark_leaks.find_leaks(frame(spark, texts, leaks=texts), benchmark, block_words=block))
        found = {i: [x["item_id"] for x in r["leaks"]] for i, r in got.items() if r["leaks"]}
        n = len(ODD)
        assert found == {n: [1], n + 1: [1], n + 4: [1]}
    assert by_id(benchmark_leaks.find_leaks(frame(spark, texts), benchmark.limit(0)))[len(ODD)]["leaks"] == []


def test_passages_of_long_items_and_short_items_are_found(spark):
    long, short, tiny = words(15, 200), words(16, 8), words(17, 3)
    around = words(18, 60), words(19, 60)
    parts = [long[90:120], [w if i % 7 else "new" for i, w in enumerate(long[50:80])], [*long[20:30], "more", *long[30:40]], long[5:15],
             short, [*short[:5], "new", *short[6:]], ["new", *short[1:4], "new", *short[5:]], tiny, tiny[:2]]
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate((long, short, tiny))], "item_id int, text string")
    texts = [" ".join([*around[0], *x, *around[1]]) for x in parts]
    got = by_id(benchmark_leaks.find_leaks(frame(spark, texts), benchmark))
    assert [[x["item_id"] for x in got[i]["leaks"]] for i in range(len(texts))] == [[0], [0], [0], [], [1], [1], [], [2], []]


# Licences


def test_licences_follow_from_the_order_of_sentences(spark):
    grant, notice = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-notice"]
    texts = [*ODD, f"Intro.\n{grant}:\n\n{notice}.", f"{notice}. {grant}:", grant.replace(" to ", "\n * to ") + f":\n{notice}.",
             "Licensed under the Apache License, Version 2.0", "Copyright of the licence. All Rights  Reserved."]
    got = by_id(licenses.scan(frame(spark, texts, licenses=texts)))
    assert [got[i]["licenses"] for i in range(len(texts))] == [
        *[[]] * len(ODD), ["MIT"], [], ["MIT"], ["Apache-2.0"], ["LicenseRef-all-rights-reserved"]]


NOTICES = {
    "MIT": """MIT License

Copyright (c) 2020 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "Apache-2.0": """Copyright 2020 Jane Doe

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "BSD-3-Clause": """Copyright (c) 2020, Jane Doe

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
    "ISC": """Copyright (c) 2020 Jane Doe

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "GPL-2.0-or-later": """Copyright (C) 2020 Jane Doe

This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "GPL-3.0-or-later": """Copyright (C) 2020 Jane Doe

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "MPL-2.0": """Copyright (c) 2020 Jane Doe

This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": """Copyright 2020 Jane Doe
This is free and unencumbered software released into the public domain.""",
}


def test_official_notices_are_found_under_a_copyright_line(spark):
    # The holder of rights is made up.
    rows = [(name, form) for name, notice in NOTICES.items() for form in (
        notice, notice.replace("Doe\n\n", "Doe\n"), "\n".join(f" * {x}".rstrip() for x in notice.split("\n")), notice.replace("\n", "\r\n"))]
    short = [(name, ids) for name, ids in licenses.RULES if name not in NOTICES or len(ids) == 1]
    rows += [(name, "Copyright (c) 2020 Jane Doe\n" + ".\n".join(licenses.SENTENCES[i] for i in ids).replace(" the ", "\nthe ") + ".") for name, ids in short]
    got = by_id(licenses.scan(frame(spark, [text for _, text in rows])))
    assert [name for i, (name, _) in enumerate(rows) if name not in got[i]["licenses"]] == []


# Quality rules


def measured(text):
    own = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
    again = {j for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))


def test_quality_measures_equal_brute_force(spark):
    line = " ".join(words(1, 12))
    texts = [*ODD, line, f"{line}\n{line}\n\n{line} #", "a b " * 20, " ".join([*words(2, 30), *words(2, 9), "$x", *words(2, 30)]), "\xa0 a\r\nb"]
    got = by_id(quality_rules.judge(frame(spark, texts, n_words=texts)))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured(text), text


def test_a_rule_table_says_which_rules_break(spark):
    rules = (quality_rules.Rule("short", "n_words", 2, None), quality_rules.Rule("marks", "symbols_per_word", None, 0.5))
    got = by_id(quality_rules.judge(frame(spark, ["a", "a b", "# |", None]), rules))
    assert [got[i]["broken_rules"] for i in range(4)] == [["short"], [], ["marks"], ["short"]]


# Mixing


def test_sources_come_near_their_targets(spark):
    pick = random.Random(4)
    source = ["big"] * 300 + ["small"] * 20 + [None] * 60 + ["empty"] * 2
    texts = [" ".join(["w"] * pick.randint(1, 30)) + f" {i}" for i in range(380)] + [None, ""]
    docs = frame(spark, texts, source=source, taken=texts)
    weights = spark.createDataFrame([("big", 1), ("small", 5), (None, 2), ("empty", 1)], "source string, weight int")
    got = mixing.mix(docs, weights, mixing.word_count(F.col("text")), ["doc_id"]).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(382))
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in got)
    total = sum(r["size"] for r in got)
    for name in set(source):
        own = [r for r in got if r["source"] == name]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 62
    assert abs(sum(r["taken"] for r in got) - 1.5 * total) <= 62
    again = mixing.mix(docs.repartition(7), weights, mixing.word_count(F.col("text")), ["doc_id"]).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in got}


# Classifiers


def speech(seed, sounds, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(sounds, k=pick.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_and_mixed_texts(spark):
    sounds = {"aa": ["tha", "ing", "wo", "er"], "bb": ["ßch", "ung", "ei", "rr"]}
    train = [(speech(i, sounds[k], 40), k) for k in sounds for i in range(30)]
    model = languages.train(spark.createDataFrame([*train, (None, "aa"), ("x", None)], "text string, lang string"))
    texts = [None, "", "12 ² ½ ... 5", speech(90, sounds["aa"], 30), speech(91, sounds["bb"], 3000),
             speech(92, sounds["aa"], 20) + " " + speech(93, sounds["bb"], 60)]
    got = by_id(frame(spark, texts).select("doc_id", languages.identify(F.col("text"), model).alias("found")))
    assert [got[i]["found"]["lang"] for i in range(6)] == ["und", "und", "und", "aa", "bb", "bb"]
    assert np.allclose(got[5]["found"]["words"], [20, 60], atol=3)
    empty = languages.train(spark.createDataFrame([], "text string, lang string"))
    assert by_id(frame(spark, texts).select("doc_id", languages.identify(F.col("text"), empty).alias("found")))[3]["found"]["lang"] == "und"


def test_naming_a_group_does_not_make_a_text_toxic(spark):
    # Made-up sentences in which insults often name one group.
    pick = random.Random(5)
    rows = []
    for i in range(300):
        plain = " ".join(pick.choices(words(1, 40), k=15))
        rows.append((f"{plain} {'women' if i % 3 else 'today'} scum trash", 1) if i % 2 else (f"{plain} {'men' if i % 4 else 'today'}", 0))
    train = spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int")
    texts = [None, "", " ".join(words(1, 10)) + " women", " ".join(words(1, 10)) + " men", "men scum trash"]

    def scores(**options):
        model = toxicity.train(train, share=0.5, **options)
        got = by_id(frame(spark, texts, score=[0.0] * 5).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")))
        return [got[i]["score"] for i in range(5)]

    fair, plain = scores(), scores(fairness=0.0)
    assert fair[0] == fair[1] < 0.5 and fair[4] > 0.5
    assert abs(fair[2] - fair[3]) < 0.1 and abs(fair[2] - fair[3]) < abs(plain[2] - plain[3])


def test_perplexity_tells_noise_from_trusted_text(spark):
    good = [speech(i, ["the ", "and", "ing", "wo"], 60) for i in range(60)]
    texts = [*good, "#|%$ 99 XX!!" * 30, None, "", "ab", speech(99, ["the ", "and", "ing", "wo"], 2000)]
    docs = frame(spark, texts, lang=["aa"] * 60 + ["aa", "aa", None, "zz", None])
    model = perplexity.train(docs.where("doc_id < 40"))
    contexts = np.exp(model.logs.astype(float)).reshape(-1, perplexity.SYMBOLS).sum(axis=1)
    assert np.allclose(contexts, 1, atol=1e-3)  # chances of all next symbols add up
    scored = docs.withColumn("perplexity", perplexity.perplexity(F.col("text"), model))
    trusted = spark.range(40).select(F.col("id").alias("doc_id"))
    got = by_id(perplexity.judge(scored, trusted, by="doc_id"))
    assert sum(got[i]["kept"] for i in range(40, 60)) >= 19
    assert [got[i]["kept"] for i in range(60, 65)] == [False, False, False, False, True]
    nothing = perplexity.train(docs.limit(0))
    assert np.allclose(np.exp(nothing.logs), 1 / perplexity.SYMBOLS)


@pytest.mark.parametrize("common_keys", [0, 7, 1000])
def test_losses_of_word_pairs_equal_brute_force(spark, common_keys):
    pick = random.Random(6)
    own = words(3, 12)
    good = [" ".join(own[k % 12] if pick.random() < 0.9 else pick.choice(own) for k in range(i, i + 20)) for i in range(30)]
    texts = [None, "", " \n", " ".join(own), " ".join(own[::-1]), " ".join(own[:1] * 12), "new words " + own[0], *good[:3], good[0]]
    chars = perplexity.train(frame(spark, good))
    got = by_id(word_model.score(frame(spark, texts), word_model.train(frame(spark, good), chars), common_keys=common_keys))

    def spelled(word):
        signs = perplexity.KINDS[list(f"   {word} ".encode())].tolist()
        return np.exp(sum(chars.logs[sum(k * perplexity.SYMBOLS ** (3 - j) for j, k in enumerate(signs[i:i + 4]))] for i in range(len(signs) - 3)))

    def follow(text):
        return list(zip([None, *text.split()], [*text.split(), ""], strict=True))  # None starts a text, "" ends it

    pairs = Counter(p for t in good for p in follow(t))
    kinds = Counter(w for _, w in pairs)

    def discounts(counts):
        of = Counter(counts.values())
        share = of[1] / max(1, of[1] + 2 * of[2])
        return [0, *(min(k, max(0.1 * k, k - (k + 1) * share * of[k + 1] / max(1, of[k]))) for k in (1, 2, 3))]

    def mixture(n, counts, cuts, lower):
        return (n - cuts[min(n, 3)] + sum(cuts[min(m, 3)] for m in counts) * lower) / sum(counts)

    pair_cuts, word_cuts = discounts(pairs), discounts(kinds)

    def after(word, following):
        alone = mixture(kinds[following], kinds.values(), word_cuts, spelled(following))
        seen = [n for (a, _), n in pairs.items() if a == word]
        return mixture(pairs[word, following], seen, pair_cuts, alone) if seen else alone

    for i, text in enumerate(texts):
        own_words = (text or "").split()
        if not own_words:
            assert got[i]["loss"] is None and got[i]["n_words"] is None
            continue
        chances = [after(*pair) for pair in follow(text)]
        assert got[i]["n_words"] == len(chances) and np.isclose(got[i]["loss"], -np.log(chances).sum(), rtol=1e-4)
    assert got[3]["loss"] < got[4]["loss"]  # the same words in an order that trusted text does not have


# Web pages


def test_articles_of_pages_without_an_article_element(spark):
    def page(k, comments="", extra=""):
        body = "".join(f"<p>{' '.join(words(10 * k + i, 30))} &amp; more" for i in range(1 + k % 3))
        return (f"<html><head><title>t</title></head><body><div class='top'><ul><li><a href='/'>Home<li>News</ul></div>"
                f"<div id=cookie-notice>We use cookies</div>{extra}<div class='story-{k} text'><h2>Title {k}</h2>{body}</div>"
                f"<div class=tail>Same words on all pages</div>{comments}<script>if (a < b) x('</p>')</script></body></html>")

    def article(k):
        return " ".join([f"Title {k}", *[" ".join(words(10 * k + i, 30)) + " & more" for i in range(1 + k % 3)]])

    pages = [page(k, "<div class='comments'><p>First!</p></div>" if k % 2 else "", "<form>Search <input></form>" if k % 4 == 0 else "")
             for k in range(12)]
    rows = [*[(k, "http://a.example/x", p) for k, p in enumerate(pages)], (20, "http://a.example/y", None), (21, None, ""),
            (22, "http://b.example", "<main><h1>A<br>b</h1> c&nbsp;<b>d</b>e &lt;p&gt;</main><p>not this"), (23, "no host", "just  text")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5)).collect()
    found = {r["page_id"]: r["main_text"] for r in got}
    assert found == {**{k: article(k) for k in range(12)}, 20: "", 21: "", 22: "A b c de <p>", 23: "just text"}


@pytest.mark.parametrize("box", ["div id=content", "main"])
def test_headings_and_leads_beside_the_text_stay(spark, box):
    def parts(k):
        return [f"Title {k}", " ".join(words(900 + k, 6)), *[" ".join(words(10 * k + i, 40)) for i in range(2 + k % 3)]]

    def page(k):
        title, lead, *body = parts(k)
        return (f"<body><div class=top><ul><li>Home<li>News<li>Sport</ul></div><{box}><h1>{title}</h1><p>{lead}</p>"
                f"<div class=body>{''.join(f'<p>{x}</p>' for x in body)}</div></{box.split()[0]}><div class=tail>Same words</div></body>")

    rows = [(k, "http://a.example/x", page(k)) for k in range(12)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3)).collect()
    assert {r["page_id"]: r["main_text"] for r in got} == {k: " ".join(parts(k)) for k in range(12)}


# No rows


def test_empty_tables_give_empty_tables(spark):
    docs = frame(spark, ["x"], source=["s"]).limit(0)
    weights = spark.createDataFrame([], "source string, weight double")
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert near_duplicates.classify(docs).count() == 0
    assert licenses.scan(docs).count() == 0
    assert quality_rules.judge(docs).count() == 0
    assert mixing.mix(docs, weights, mixing.word_count(F.col("text")), ["doc_id"]).count() == 0
    assert page_text.main_text(spark.createDataFrame([], "url string, html string")).count() == 0


# Cases that were once missed


def test_names_and_other_versions_in_licences(spark):
    texts = [NOTICES["BSD-3-Clause"].replace("the copyright holder", "Example Inc."),
             NOTICES["BSD-3-Clause"].split("3. Neither")[0],
             "This program is free software; you can redistribute it and/or modify it under the terms\nof the GNU General Public License "
             "version 2 as published by the Free Software Foundation.",
             "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright", "CC0 1.0 Universal\n\nStatement of Purpose"]
    got = by_id(licenses.scan(frame(spark, texts)))
    assert [got[i]["licenses"] for i in range(len(texts))] == [["BSD-3-Clause"], ["BSD-2-Clause"], ["GPL-2.0-only"], ["LGPL-3.0"], ["CC0-1.0"]]


def test_stop_words_count_only_for_known_languages(spark):
    text = " ".join(words(60, 80))
    rows = [(1, text, "ru"), (2, text, "en"), (3, text, None), (4, f"the {text} of and", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(quality_rules.judge(docs, lang="lang"))
    assert [got[i]["broken_rules"] for i in (1, 2, 3, 4)] == [[], ["stop_words"], ["stop_words"], []]


def test_all_forms_of_a_group_are_swapped():
    kind = (("women", "men"),)
    assert list(toxicity.swapped({"women,", "women", "here"}, kind)) == [{"men", "here"}]


@pytest.mark.parametrize("start", ['<div style="overflow: hidden">', '<div class="text hidden-print">', '<div class="related-work">', "<svg/><div>"])
def test_articles_in_divisions_of_doubtful_names_stay(spark, start):
    pages = [(i, f"https://a.example/{i}", f"<body><nav>Home</nav>{start}<p>{' '.join(words(70 + i, 50))}</p></div><div class='share'>Share this</div>"
              f"<div hidden>{' '.join(words(99, 9))}</div></body>") for i in range(6)]
    got = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["main_text"] for r in got} == {i: " ".join(words(70 + i, 50)) for i in range(6)}


def test_hashes_of_small_parts_need_little_memory():
    data = np.random.default_rng(5).integers(0, 256, 300_000, dtype=np.uint8)
    at = np.arange(0, 900, 50)
    small = Fingerprints(data[:1000])
    assert small._inverse.nbytes <= 1 << 20
    assert (small(at, at + 40) == Fingerprints(data)(at, at + 40)).all()
