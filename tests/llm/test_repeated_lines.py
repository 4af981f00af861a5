"""Repeated lines against a search through all documents."""

import hashlib
import random
from collections import defaultdict

from lakeport.llm import queries
from lakeport.llm.repeated_lines import LineRuns, without_repeated_lines

SPACE = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(texts, min_docs=3, min_chars=20):
    """Per id the number of lines, of dropped lines, and the text that is left."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars
                or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == i]
        found[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


def corpus():
    rng = random.Random(3)
    pool = [f"line {k} " + "wörd " * rng.randrange(6) for k in range(60)] + ["É" * 19, "É" * 20, " " * 25]
    change = [str, str.upper, str.title, lambda t: f"\t {t} \r", lambda t: f"\x1f{t}"]
    texts = ["\n".join(rng.choice(change)(rng.choice(pool)) for _ in range(rng.randrange(1, 12)))
             for _ in range(120)]
    texts += [None, "", "\n\n", "a long line that every text repeats\n" * 5000]
    return dict(enumerate(texts + ["a long line that every text repeats"] * 40, 7))


def test_query_equals_a_search_through_all_documents(spark, tmp_path):
    texts = corpus()
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in queries.deduplicated_lines(spark, str(tmp_path)).collect()}
    assert got == {i: (n, dropped, hashlib.sha256(text.encode()).hexdigest())
                   for i, (n, dropped, text) in expected(texts).items()}


def test_all_rows_and_columns_stay(spark):
    line = "the same line in all of these texts"
    rows = [(1, line, "a", 5), (1, line, "b", 5), (2, line, None, 5), (3, f"{line}\nx", "", 5),
            (None, line, "c", 5), (None, None, "d", 5), (4, None, "e", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, n_lines int")
    cleaned = without_repeated_lines(df)
    assert cleaned.columns == ["doc_id", "text", "id", "n_lines", "n_dropped"]
    assert sorted(map(str, map(tuple, cleaned.collect()))) == sorted(map(str, [
        (1, "", "a", 1, 1), (1, "", "b", 1, 1), (2, "", None, 1, 1), (3, f"{line}\nx", "", 2, 0),
        (None, line, "c", 1, 0), (None, None, "d", 1, 0), (4, None, "e", 1, 0)]))
    assert without_repeated_lines(df.limit(0)).count() == 0


def test_runs_are_merged_and_removed(spark):
    runs = LineRuns(spark, width=2)
    for k in range(7):
        runs.add(spark.range(k * 5, k * 5 + 10).selectExpr("cast(cast(id as string) as binary) AS line", f"{9 - k} AS id"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    held = [r.id for run in runs.runs() for r in run.collect()]
    assert sorted(held) == sorted([9] * 10 + [9 - k for k in range(1, 7) for _ in range(5)])
    runs.drop()
    assert runs.database not in [d.name for d in spark.catalog.listDatabases()]
