"""Operators that look at one text at a time, and the mix of sources."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ratingkit.llm import benchmark_leaks, language, mixing, personal_data, quality

SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["eau", "oi", "que", "ille"]}


def prose(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, prose(lang, rng.randint(5, 60), rng), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id >= 30"))
    odd = spark.createDataFrame([(900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], docs.schema)
    found = {r.doc_id: r for r in language.identify(docs.unionByName(odd), model).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:30])
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902))
    assert language.keep_identified(docs.unionByName(odd), model).count() == len(rows)
    assert language.identify(docs, language.train(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_only_texts_in_a_learned_language_stay(spark):
    rng = random.Random(9)
    rows = [(k, prose(lang, rng.randint(1, 60), rng), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # Made-up texts: random letters, digits with one letter, and a language that isn't learned.
    strange = ["".join(rng.choices("bdfghjpqwxyz", k=300)), "12 34 ;; 5 " * 20 + "x", "Все люди рождаются свободными и равными. " * 3]
    mixed = docs.unionByName(spark.createDataFrame([(900 + k, t, None) for k, t in enumerate(strange)], docs.schema))
    labelled = docs.where("doc_id >= 60")
    model = language.train(labelled)
    kept = language.keep_identified(mixed, model, language.least_fit(labelled, model))
    assert sorted(r.doc_id for r in kept.collect()) == [k for k, *_ in rows]
    nothing = language.train(docs.limit(0))
    assert language.keep_identified(mixed, nothing, language.least_fit(docs.limit(0), nothing)).count() == len(rows) + 3


@pytest.mark.parametrize("languages", [2, 4, 7, 20])
def test_codewords_differ(languages):
    codes = language.codewords(languages)
    assert min((codes[a] != codes[b]).sum() for a in range(languages) for b in range(a)) >= (1 if languages == 2 else 2)


def test_grades_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for k in range(1200):
        words, grade = prose("aa", rng.randint(20, 200), rng).split(), k % 3
        extra = {0: ["nasty", "awful"], 1: ["###", "$$$"], 2: []}[grade]
        for word in extra * 3:
            words.insert(rng.randrange(len(words)), word)
        rows.append((k, " ".join(words), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    graded = quality.grade(docs, quality.train(docs.where("doc_id >= 150"), 3), least_grade=2)
    found = graded.join(docs, "doc_id").where("doc_id < 150").groupBy("grade").agg(F.avg("expected_grade").alias("e"), F.avg(F.col("kept").cast("int")).alias("k"))
    by_grade = {r.grade: r for r in found.collect()}
    assert by_grade[0].e < by_grade[1].e < by_grade[2].e
    assert by_grade[0].k < 0.05 and by_grade[1].k < 0.05 and by_grade[2].k > 0.95
    empty = quality.train(docs.limit(0), 3)
    assert quality.grade(docs, empty, 2).count() == 1200


def edit_distance_anywhere(pattern, text):
    row = [0] * (len(text) + 1)
    for k, c in enumerate(pattern, 1):
        new = [k]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(4)
    items = [(k, prose("aa", 25, rng)) for k in range(5)] + [(5, "ka"), (6, None), (7, "")]
    docs = []
    for k in range(60):
        item = list(items[k % 5][1])
        for _ in range(rng.randint(0, 16)):
            item[rng.randrange(len(item))] = rng.choice("xyz ")
        docs.append((k, f"{prose('bb', 30, rng)}, {''.join(item).upper()}! {prose('bb', 30, rng)}"))
    docs += [(90, None), (91, ""), (92, "ka")]
    expected = set()
    for key, item in items[:5]:
        item = benchmark_leaks.normalize(item)
        for k, text in docs:
            distance = edit_distance_anywhere(item, benchmark_leaks.normalize(text))
            if distance <= int(benchmark_leaks.EDITS * len(item)):
                expected.add((k, key, distance))
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert 10 < len(expected) < 60
    assert set(map(tuple, benchmark_leaks.find_leaks(frame, benchmark).collect())) == expected
    clean = benchmark_leaks.remove_leaks(frame, benchmark)
    assert {r.doc_id for r in clean.collect()} == {k for k, _ in docs} - {k for k, *_ in expected}


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Who was Plato?"), (2, "水在标准大气压下的沸点是多少摄氏度?"), (3, "光の速さは"), (4, "yes")]
    docs = [(1, "so, WHO was Plato, yes"), (2, "who was platonic"), (3, "问题:水在标准大气压下的沸点是多少摄氏度?一百度"), (4, "真空中の光の速さは一定"), (5, "水的沸点")]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 0), (3, 2, 0), (4, 3, 0)]


# The personal data below is made up for the tests.
PERSONAL = [
    "a@b.c@d.e.f x@@y.z %@a.b 1.2.3.4.5.6.7.8 999.1.1.1 +1 (222) 333-4444 4785 3805 9239 1139 +12+123456789 a@b",
    "1.2.3.4" * 5, "4111111111111111 and 4111-1111-1111-1112", "é 12@3.4.5.6 7 8-9 0 1 2", "", "+", "@", "0" * 5000 + ".1.1.1",
]


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")))
    yield from (("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
    yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15)


@pytest.mark.parametrize("text", PERSONAL)
def test_patterns_as_defined(text):
    assert personal_data.base_spans(text) == list(plain_spans(text))


def test_field_adds_secrets_and_keeps_the_rest(spark):
    rng = random.Random(7)
    secret = lambda: "".join(rng.choices("0123456789abcdefabcdef", k=40))
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(k, f"{prose('aa', 9, rng)} token = \"{secret()}\" {prose('aa', 9, rng)} {number()} so {k} {prose('aa', 4, rng)}") for k in range(80)]
    docs = spark.createDataFrame([*rows, (99, None)], "doc_id long, text string").withColumn("spans", F.lit(3))
    field = personal_data.train(docs.where("doc_id >= 20"))
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert all(found[k].base == f"phone:{t.index('+1')}:{t.index('+1') + 17}" for k, t in rows)
    added = [f"secret:{t.index(chr(34)) + 1}:{t.rindex(chr(34))}" for _, t in rows[:20]]
    assert sum(found[k].spans == f"{found[k].base},{added[k]}" for k in range(20)) >= 18
    redacted = {r.doc_id: r.text for r in personal_data.redact_documents(docs, field).collect()}
    assert redacted[99] is None and all("<phone>" in redacted[k] and "555-" not in redacted[k] for k, _ in rows)


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    rows = [(k, rng.choice(["a", "b", "c", None]), " ".join("w" * rng.randint(0, 30))) for k in range(2000)] + [(5000, "a", None), (5001, "é", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    plan = mixing.plan_mix(docs).select("row.doc_id", "row.source", F.col("size"), "source_size", "target", "copies").collect()
    total = sum(r.size for r in plan)
    size = lambda s: sum(r.size for r in plan if r.source == s)
    expected, open_, left = {}, {"a": 5, "b": 2, "c": 1, "é": 5, None: 2}, 1.5 * total
    while open_:
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 2 * size(s)]
        if not full:
            expected |= share
            break
        for s in full:
            expected[s] = 2 * size(s)
            left -= expected[s]
            del open_[s]
    assert len(plan) == len(rows)
    for s, target in expected.items():
        own = [r for r in plan if r.source == s]
        assert own[0].target == pytest.approx(target) and own[0].source_size == size(s)
        assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own)
    assert {r.copies for r in plan} <= {0, 1, 2}
    again = mixing.plan_mix(docs.repartition(7)).select("row.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in plan}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
