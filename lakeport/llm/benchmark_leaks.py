"""Find benchmark questions in a corpus, also with other numbers, names and units.

Numbers, capitalised words and units are slots: in a template all numbers look
alike, and so do all names and all units, however many words they have. A hash join on runs of template words
tells where a text may hold a question. There the whole question is compared, and
its slots: one that occurs again in the question must do so in the text, whatever
it is filled with. Questions of a few words are looked for as whole sentences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeport.llm.stages import staged
from lakeport.llm.text_columns import let

PUNCTUATION = ".,;:!?()[]{}\"'|*&#。、，．；：！？（）「」『』“”‘’"
# Scripts written without spaces between words: Thai to Burmese, Khmer, kana and Chinese.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
# Where sentences end; the second also parts what a colon introduces.
SENTENCE_END = r"""[.!?]+["'”’)]*(?:\s+|$)|[。！？]+|[\r\n]+"""
CLAUSE_END = SENTENCE_END + r"|:\s+|："
# Texts are looked up at every fourth word, questions at each, so that any eleven
# words in common meet.
STRIDE = 4
# Ends a run of names or numbers; a stop after a short word is taken for an abbreviation.
RUN_END = r"""[!?:;]["')]*$|[^.]{4}[.]["')]*$"""
# The words of a copy may stand so many places from where the rest of it tells.
SPREAD = 4
# What stands for all numbers, all units and all names.
NUMBER, UNIT, NAME = 1, 2, 3
UNITS = """
% $ € £ mm cm km inch inches foot feet yard yards mile miles meter meters metre metres
mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
ml liter liters litre litres gallon gallons cup cups mph kph
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees watt watts volt volts
""".split()


def tokens(text: Column) -> Column:
    """Words between white space, and single characters of scripts without spaces."""
    return let(F.coalesce(text, F.lit("")), lambda t: F.when(
        t.rlike(f"[{UNSPACED}]"), F.split(t, rf"\s+|(?<=[{UNSPACED}])|(?=[{UNSPACED}])"))
        .otherwise(F.split(t, r"\s+")))


def _bare(token: Column) -> Column:
    return F.btrim(token, F.lit(PUNCTUATION))


def _code(token: Column) -> Column:
    """A word's place in a template: the kind of a slot, or the hash of a plain word.

    Names start with a capital and go on in small letters; words all in capitals
    are plain. Amounts such as $5 are numbers.
    """
    # Most words start with a small ASCII letter and skip the dearer tests.
    capital = (token < "a") | (token >= "À")
    first = F.substring(token, 1, 1)
    return (F.when((token > "#") & (token < ":"), NUMBER)
            .when(token.isin(UNITS), UNIT)
            .when(capital & (F.lower(first) != first) & (F.upper(token) != token), NAME)
            .otherwise(F.xxhash64(F.lower(token))))


def _is_slot(code: Column) -> Column:
    return code.between(NUMBER, NAME)


def template(found: Column) -> Column:
    """Array of (code, words) of a text's tokens; a run of slots of one kind is one slot.

    Plain words are told by their code and have NULL ``words``.
    """
    def parts(written: Column, words: Column, codes: Column) -> Column:
        places = F.filter(F.transform(codes, lambda c, i: F.when(
            ~_is_slot(c) | (i == 0) | (c != F.get(codes, i - 1))
            | F.get(written, i - 1).rlike(RUN_END), i)), lambda i: i.isNotNull())
        return let(places, lambda starts: F.transform(starts, lambda i, k: F.struct(
            F.get(codes, i).alias("code"),
            F.when(_is_slot(F.get(codes, i)), F.transform(
                F.slice(words, i + 1, F.coalesce(F.get(starts, k + 1), F.size(codes)) - i),
                F.lower)).alias("words"))))

    # What starts with a small ASCII letter is a word without a closer look.
    is_word = lambda token: ((token >= "a") & (token < "{")) | (_bare(token) != "")
    return let(F.filter(found, is_word), lambda written: let(
        F.transform(written, _bare), lambda words: let(
            F.transform(words, _code), lambda codes: parts(written, words, codes))))


def _windows(parts: Column, length: int | Column, stride: int | Column, least_plain: int) -> Column:
    """(length, place, hash) of runs of ``length`` template words, from every ``stride``-th one.

    Runs with fewer than ``least_plain`` plain words say too little as a template: their
    hash is that of their literal words. Names or numbers around a copy may have joined
    its first and last slot, so of these only the inner word counts.
    """
    length = F.lit(length) if isinstance(length, int) else length
    def window(i: Column) -> Column:
        return let(F.slice(parts, i + 1, length), lambda run: F.struct(
            length.alias("length"), i.alias("place"),
            F.when(F.size(F.filter(run["code"], lambda c: ~_is_slot(c))) >= least_plain, F.xxhash64(run["code"]))
            .otherwise(F.xxhash64(
                run["code"], F.element_at(run[0]["words"], -1), F.slice(run, F.lit(2), F.greatest(length - 2, F.lit(0)))["words"],
                F.get(F.element_at(run, -1)["words"], F.lit(0)))).alias("hash")))

    return F.when(F.size(parts) >= length, F.transform(
        F.sequence(F.lit(0), F.size(parts) - length, F.lit(stride)), window))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
               question_column: str = "item_id", window: int = 8, least_plain: int = 4,
               least_share: float = 0.7) -> DataFrame:
    """Texts of ``docs`` that hold a question of ``benchmark``, one row per text and question.

    A text holds a question if ``least_share`` of the question's template words stand
    in it in the same order, ``window + 3`` of them (or all words of a shorter question)
    next to each other, and if every slot among them is filled consistently. Words may be
    added or left out between them. With fewer than ``least_plain`` plain words among
    them, slots must be filled as in the question. Questions with fewer than ``window``
    words must be a whole sentence or line, word for word. NULL and empty texts match
    nothing on either side.

    Returns ``text_key`` (see ``text_key``), the question's id, ``share`` of its words
    found and ``refilled``, the number of slots with other contents than in the question.
    Equal texts are one row, equal questions with different ids one each.
    """
    items = benchmark.select(F.col(question_column).alias("question"), "text",
                             tokens(F.col("text")).alias("asked")).distinct()
    items = items.withColumn("long", F.size(F.filter("asked", lambda t: _bare(t) != "")) >= window)
    size = F.size("parts")
    # Where slots leave less than a window, texts are looked up at every word.
    questions = staged(
        items.where("long").select("question", template(F.col("asked")).alias("parts"))
        .withColumn("length", F.when(size >= window, F.least(F.lit(window), size - STRIDE + 1))
                    .otherwise(F.least(F.lit(window - STRIDE + 1), size)))
        .withColumn("stride", F.when(size >= window, STRIDE).otherwise(1)), "questions")
    asked = questions.select("question", F.explode(
        _windows(F.col("parts"), F.col("length"), 1, least_plain)).alias("window")).select("question", "window.*")
    # At most window + STRIDE different ones.
    runs = [tuple(r) for r in questions.select("length", "stride").distinct().collect()]

    texts = docs.select(text_key(text_column).alias("text_key"), F.col(text_column).alias("text"))
    seen = texts.select("text_key", F.explode(let(template(tokens(F.col("text"))), lambda parts: F.flatten(
        F.filter(F.array(*(_windows(parts, n, stride, least_plain) for n, stride in runs or [(window, STRIDE)])),
                 lambda found: found.isNotNull())))).alias("window")).select(
        "text_key", "window.length", F.col("window.place").alias("text_place"), "window.hash")
    matches = staged(
        seen.join(asked, ["hash", "length"])
        .select("text_key", "question", (F.col("text_place") - F.col("place")).alias("shift"))
        .distinct(), "matches")

    # Only texts with a match are read again, once each, to compare the whole question.
    found = (texts.join(matches.select("text_key").distinct(), "text_key", "left_semi")
             .groupBy("text_key").agg(F.first("text").alias("text"))
             .select("text_key", template(tokens(F.col("text"))).alias("given")))
    compared = (matches.join(questions, "question").join(found, "text_key")
                .select("text_key", "question", F.size("parts").alias("words"),
                        _agreeing().alias("agreeing"))
                .withColumn("share", F.size("agreeing") / F.col("words"))
                .withColumn("plain", F.size(F.filter("agreeing", lambda w: ~_is_slot(w["code"]))))
                .withColumn("slots", F.array_distinct(F.flatten(F.transform(
                    F.filter("agreeing", lambda w: _is_slot(w["code"])), _fillings)))))
    contents = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    refilled = F.size(F.filter("slots", lambda s: s["asked"] != s["given"]))
    leaks = (compared.where((F.col("share") >= least_share) & (F.size(contents) == F.size("slots"))
                            & ((F.col("plain") >= least_plain) | (refilled == 0)))
             .select("text_key", "question", F.struct("share", refilled.alias("refilled")).alias("best")))
    return (leaks.union(_short_questions(texts, items.where("not long")))
            .groupBy("text_key", "question").agg(F.max("best").alias("best"))
            .select("text_key", F.col("question").alias(question_column), "best.*"))


def _short_questions(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Texts with one of ``items`` as a whole line, sentence or clause after a colon."""
    signs = "".join("\\" + c for c in PUNCTUATION)
    plain = lambda text: F.trim(F.regexp_replace(
        F.lower(text), rf"[{signs}]*\s[{signs}\s]*|^[{signs}]+|[{signs}]+$", " "))
    asked = staged(items.select("question", plain(F.col("text")).alias("asked")).where("asked <> ''"), "short_questions")
    longest = asked.agg(F.max(F.length("asked"))).first()[0] or 0
    # Signs and spaces around the words are not counted in the longest question.
    parts = F.flatten(F.array(*(F.split(F.col("text"), end) for end in (r"[\r\n]+", SENTENCE_END, CLAUSE_END))))
    short = F.filter(F.transform(parts, plain), lambda part: (part != "") & (F.length(part) <= longest))
    said = texts.where(F.lit(longest > 0) & F.col("text").isNotNull()).select(
        "text_key", F.explode(F.array_distinct(short)).alias("asked"))
    return said.join(asked, "asked").select("text_key", "question", F.struct(
        F.lit(1.0).alias("share"), F.lit(0).alias("refilled")).alias("best")).distinct()


def _agreeing() -> Column:
    """The question's template words that the text has too, with what fills them in both.

    They stand at ``shift``, or in a run of three or more up to SPREAD places beside it.
    """
    beside = F.array(*(F.lit(d) for d in sorted(range(-SPREAD, SPREAD + 1), key=abs)))

    def in_runs(same: Column) -> Column:
        at = lambda i: F.coalesce(F.get(same, i), F.lit(False))
        return F.transform(same, lambda here, i: here & (
            (at(i - 1) & at(i + 1)) | (at(i - 2) & at(i - 1)) | (at(i + 1) & at(i + 2))))

    def same(by: Column) -> Column:
        return F.transform("parts", lambda part, i: F.coalesce(
            F.get("given", i + F.col("shift") + by)["code"] == part["code"], F.lit(False)))

    def paired(runs: Column) -> Column:
        def pair(part: Column, i: Column) -> Column:
            by = F.get(F.filter(runs, lambda r: F.get(r["same"], i)), F.lit(0))["by"]
            return F.struct(by.alias("by"), part["code"].alias("code"), part["words"].alias("asked"),
                            F.get("given", i + F.col("shift") + by)["words"].alias("given"))
        return F.filter(F.transform("parts", pair), lambda w: w["by"].isNotNull())

    runs = F.transform(beside, lambda by: F.struct(by.alias("by"), let(same(by), in_runs).alias("same")))
    alone = F.array(F.struct(F.lit(0).alias("by"), same(F.lit(0)).alias("same")))
    return let(F.concat(runs, alone), paired)


def _fillings(slot: Column) -> Column:
    """(asked, given) word by word, or as a whole if their numbers of words differ.

    What the question has amid other words is unchanged.
    """
    asked, given = F.array_join(slot["asked"], " "), F.array_join(slot["given"], " ")
    within = F.contains(F.concat(F.lit(" "), given, F.lit(" ")), F.concat(F.lit(" "), asked, F.lit(" ")))
    return F.when(F.size(slot["asked"]) == F.size(slot["given"]), F.zip_with(
        slot["asked"], slot["given"], lambda a, b: F.struct(a.alias("asked"), b.alias("given")))).otherwise(
        F.array(F.struct(asked.alias("asked"), F.when(within, asked).otherwise(given).alias("given"))))


def text_key(text_column: str) -> Column:
    """What equal texts have in common: a 64-bit hash, NULL for NULL.

    It is short, so that the texts to read again can be told to all tasks rather
    than shuffling the corpus to find them.
    """
    return F.when(F.col(text_column).isNotNull(), F.xxhash64(text_column))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no question; other columns pass through."""
    leaks = find_leaks(docs, benchmark, text_column).select(F.col("text_key").alias("_leak"))
    return docs.join(leaks, text_key(text_column) == F.col("_leak"), "left_anti")
