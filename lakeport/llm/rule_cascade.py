"""Text quality rules that stop at the first rejection, in the cheapest order."""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeport.llm.stages import staged
from lakeport.llm.text_columns import let, total, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# A text is rejected when any of these holds. Each names the figures it needs.
BASE_RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
FURTHER_RULES = {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of WINDOW_WORDS words that occurs again in the text."""
    windows = F.when(F.size(found) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size(found) - WINDOW_WORDS + 1),
        lambda i: F.xxhash64(F.slice(found, i, WINDOW_WORDS)))).otherwise(
            F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ranked, lambda r: F.filter(r, lambda x, k: F.coalesce(
            F.get(r, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get(r, k + 1)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        return let(places, lambda p: total(F.transform(p, lambda x, k: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW_WORDS))).cast("long"))))

    return let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)))


def measured(df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the figures that the rules use. NULL counts as an empty text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one)
    and ``n_repeat_words``. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda signs: F.length(F.translate(text, signs, ""))
    return df.withColumns({
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": without(" \t\n\x0b\f\r").cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(words(text), _repeated_words),
    })


def order_rules(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules by rejections per second on ``sample``, the best first.

    Each rule is timed by itself. Figures that are computed when read count with
    the rules that need them. The order changes how much work the cascade does,
    not what it decides.
    """
    def timed(condition: str) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - start, rejected

    idle = min(timed("false")[0] for _ in range(2))
    scores = {}
    for name, condition in rules.items():
        seconds, rejected = min(timed(condition) for _ in range(2))
        scores[name] = (rejected + 1) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -scores[name])


def cascade(df: DataFrame, rules: dict[str, str], order: list[str]) -> DataFrame:
    """Add ``rejected_by``: the first rule in ``order`` that holds, else NULL.

    Later rules are not evaluated. A condition that is NULL doesn't reject.
    """
    verdict = F
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    return df.withColumn("rejected_by", verdict if order else F.lit(None).cast("string"))


def stored_sample(df: DataFrame, rows: int = 2000) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by hash and stored, to time rules on."""
    share = max(1, df.count() // rows)
    return staged(df.where(F.pmod(F.xxhash64(*df.columns), F.lit(share)) == 0), "rule_sample")
