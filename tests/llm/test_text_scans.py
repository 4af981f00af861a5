"""Quality, personal data, secrets, leaked questions and rules on small texts.

All texts, credentials and personal data here are made up for the tests.
"""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from lakeport.llm import benchmark_leaks, line_quality, rule_cascade, secret_scan


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice("the of and river stone green walks under old tree".split())
                            for _ in range(rng.randrange(6, 20))).capitalize() + "."
    junk = lambda: " ".join(w + rng.choice(("$$$", "%%%", "&&&")) for w in line().split())
    make = lambda good: "\n".join((line if good or k == 0 else junk)() for k in range(rng.randrange(2, 9)))
    rows = [(i, make(i % 2), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = line_quality.learn_from_labels(df, df.where("doc_id < 200").select("doc_id", "quality"))
    scored = line_quality.with_quality(df.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.quality_score >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("\n\n",), ("x" * 100_000,)], "text string")
    assert all(0 <= r.quality_score <= 1 for r in line_quality.with_quality(odd, model).collect())
    unlearned = line_quality.learn_from_labels(df, df.limit(0))
    assert line_quality.with_quality(odd, unlearned).first().quality_score == 0.5


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_secrets_are_told_from_lookalikes(spark):
    forest = secret_scan.train(secret_scan.labelled_findings(spark))
    texts = ['set token = "5f1d7a9c3b2e8f60417a9c3b2e8f60415f1d7a9c" here', "commit 5f1d7a9c3b2e8f60417a9c3b2e8f60415f1d7a9c",
             "see images/photo_20210304.jpg", "password=9f3b77ac01de45b2aa", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: r.text for r in secret_scan.redact(df, forest).collect()}
    assert got == dict(enumerate(texts)) | {0: 'set token = "[secret]" here', 3: "password=[secret]"}


def test_secrets_without_digits_and_with_any_signs(spark):
    # The passwords are made up for the test.
    forest = secret_scan.train(secret_scan.labelled_findings(spark))
    texts = {"password=CorrectHorseBattery": "password=[secret]", "my password=k#9x!Qz@4m then": "my password=[secret] then",
             "password: kTzQwLpRvXaB": "password: [secret]",
             '{"user":"bob","password":"k#9x!Qz@4m","n":1}': '{"user":"bob","password":"[secret]","n":1}',
             "the key idea is that the author passed the test: nothing more": None, "password=getPassword()": None}
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("given", F.col("text"))
    got = {r.given: r.text for r in secret_scan.redact(df, forest).collect()}
    assert got == {given: wanted or given for given, wanted in texts.items()}


def test_redaction_changes_nothing_but_the_found_places(spark):
    # The keys are made up for the test.
    forest = secret_scan.train(secret_scan.labelled_findings(spark))
    key = "9f3b77ac01de45b2aa"
    texts = [f"é𝄞 password={key}; commit {key}x password={key}\n{key[:9]} end", f"password={key}", None, "", "plain"]
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, secrets int, `row` string")
    found = secret_scan.with_secrets(df.select("text"), forest).collect()
    assert found[0].secrets and found[1].secrets
    for before, after in zip(found, secret_scan.redact(df, forest).collect(), strict=True):
        wanted = before.text
        for s in reversed(before.secrets):
            wanted = wanted[:s.start] + "[secret]" + wanted[s.start + len(s.value):]
        assert tuple(after) == (wanted, 1, "x")
    assert secret_scan.redact(df.limit(0), forest).count() == 0


def test_every_occurrence_of_a_secret_has_its_place(spark):
    # The key is made up for the test.
    key = "9f3b77ac01de45b2aa"
    text = f"  é𝄞 password={key}\n\n then again  password={key} and\tpassword={key},pwd={key}"
    df = spark.createDataFrame([(text,)], "text string")
    forest = secret_scan.train(secret_scan.labelled_findings(spark))
    found = secret_scan.with_secrets(df, forest).first().secrets
    assert [(s.value, s.start) for s in found] == [(key, m.start()) for m in re.finditer(key, text)]


def test_leaks_with_other_names_and_numbers(spark):
    asked = "If Anna buys 12 apples and gives 5 apples to Ben, how many apples does Anna have left over?"
    again = "If Carla buys 30 apples and gives 9 apples to Tom, how many apples does {} have left over?"
    texts = [asked, "Well. " + again.format("Carla") + " Tell me.", again.format("Ben"), "Apples are green.", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    items = spark.createDataFrame([(7, asked), (8, None), (9, "")], "item_id long, text string")
    leaks = benchmark_leaks.find_leaks(docs, items)
    assert sorted((r.item_id, r.refilled) for r in leaks.collect()) == [(7, 0), (7, 4)]
    kept = benchmark_leaks.without_leaks(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert benchmark_leaks.without_leaks(docs, items.limit(0)).count() == len(texts)


def leaked(spark, texts, questions):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    leaks = benchmark_leaks.find_leaks(docs, items)
    return {(r.doc_id, r.item_id) for r in docs.withColumn("text_key", benchmark_leaks.text_key("text"))
            .join(leaks, "text_key").collect()}


def test_leaks_with_longer_names_and_added_words(spark):
    asked = "If Anna buys 12 apples and gives 5 apples to Ben, how many apples does Anna have left over?"
    texts = [asked.replace("Ben", "Mary Ann"), asked.replace("gives 5", "then gives 5"), asked.replace("and gives", "gives"),
             "If Anna buys 12 apples and gives them all away, then nobody will ever ask how many there were."]
    assert leaked(spark, texts, [asked]) == {(0, 0), (1, 0), (2, 0)}


def test_leaks_of_questions_with_few_plain_words(spark):
    questions = ["Solve 3 x + 5 = 20 for x", "Did Anna Lee, Ben, 12 and Carl of Rome meet 5 or 6 Danes in Oslo on 7 May?"]
    texts = ["so " * k + q + " and on" for q in questions for k in range(4)]
    texts += ["Exercise " + q for q in questions] + ["Did Tom, 3 and Jim of Bonn"]
    assert leaked(spark, texts, questions) == {(k, k // 4) for k in range(8)} | {(8, 0), (9, 1)}


def test_leaks_of_short_questions_and_without_spaces(spark):
    questions = ["What is the capital of Australia?", "小明有十二个苹果他给了小红五个还剩几个"]
    texts = ["Well. What is the capital of Australia? Canberra.", "Q: what is the capital of Australia\nA: Canberra",
             "He knows what is the capital of Australia today.", "问题是：小明有十二个苹果，他给了小红五个，还剩几个？", "小明喜欢苹果。"]
    assert leaked(spark, texts, questions) == {(0, 0), (1, 0), (3, 1)}


def repeated_words(words):
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    return len({k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)})


def test_rule_figures_and_order(spark):
    rng = random.Random(4)
    texts = ["", None, "a\n\na\n b\nB#", "x y " * 30]
    texts += [" ".join(rng.choice("abc") for _ in range(60)) for _ in range(20)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    rows = rule_cascade.measured(df).collect()
    for r in rows:
        words = (texts[r.id] or "").split()
        assert (r.n_words, r.word_chars) == (len(words), len("".join(words)))
        assert r.n_repeat_words == repeated_words(words)
    rules = rule_cascade.BASE_RULES | rule_cascade.FURTHER_RULES
    figures = rule_cascade.measured(df)
    kept = [{r.id for r in rule_cascade.cascade(figures, rules, order).where(F.col("rejected_by").isNull()).collect()}
            for order in (list(rules), list(rules)[::-1])]
    assert kept[0] == kept[1]
