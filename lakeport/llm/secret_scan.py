"""Find credentials in text with a random forest that tells them from look-alikes.

Every long word with a digit is a candidate, and so is every value, of whatever signs,
that is assigned or stands next to a word such as "password". The forest knows its
length, how its characters change, how much of it is made of dictionary words, whether
it is part of a path, and the words next to it. It is turned into a column expression, so
whole texts are scanned and redacted where they lie, without a shuffle.
"""

import json
import random
import re
import string

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeport.llm.text_columns import let

LEAST_LENGTH = 8
PIECE = r"[A-Za-z0-9_+/.~-]{8,}={0,2}"
# A sign of assignment and its value: up to the closing quote, or else to the next
# assignment in a list or the end of the word.
ASSIGNED = (r"""[=:]+(?:"[^"]+|'[^']+|(?!["'])(?:(?!(?:[?,;&]|//)["'{\[]*[\w.-]+["']?[=:]+[^=:]).)++)""")
# A word, or what it holds in quotes if it starts with one.
WHOLE = r"""^(?:"[^"]+|'[^']+|[^"'].*)"""
NAMED = r"""^["'{(\[]*[\w.-]+["']?[=:]"""
QUOTES = "\"'`"
SPACES = " \t\n\x0b\f\r"
# Characters of a word on either side of a candidate that the forest looks at.
CONTEXT = 200

DICTIONARY = """
about access account admin after agent album android api app archive article asset author back
backup base batch before beta blog board book branch build button cache card chapter check city
class client cloud code color comment commit common config content copy core count cover daily
data date default demo design detail dev device dir doc document download draft edit email entry
error event example export fax feature feed file filter final first folder font form forum frame
free full game group guide help high history home host house image img import index info input
install item job json key label lang last layout level lib license light line link linux list local
log login mail main manual map master media member menu message meta mobile model module month
music name network new news note number object office old online open order output package page
part password patch path photo picture player plugin point post preview print private product
profile project public python query read record release report request result review root run
sample school screen script search section secret server service session setting share shop site
size small source start state static status store story style summary system table task team
template temp test text theme thread thumb time title token tool topic total type update upload
user value version video view wall water web week widget window word work world year your
""".split()
SUSPICIOUS = "pass|pwd|secret|token|key|auth|credential|bearer|login"
HARMLESS = ("commit|sha|md5|hash|checksum|digest|revision|uuid|version|example|sample|isbn|order|"
            "invoice|phone|call|mail|card|http|file|image|page|date|tracking")

# What the forest looks at: SQL over a candidate ``c``, which has its ``value``, the rest
# of its word before and after it (``lead``, ``trail``), the two words before (``near``) and
# the one after (``next``).
WORDS = "|".join(w for w in sorted(DICTIONARY, key=len, reverse=True) if len(w) > 3)
LETTERS = "greatest(length(regexp_replace(c.value, '[^A-Za-z]+', '')), 1)"
FEATURES = {
    "length": "length(c.value)",
    "changes": "regexp_count(c.value, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+') / length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]+', '')) / length(c.value)",
    "capitals": f"length(regexp_replace(c.value, '[^A-Z]+', '')) / {LETTERS}",
    "vowels": f"length(regexp_replace(c.value, '[^aeiouAEIOU]+', '')) / {LETTERS}",
    "variety": "size(array_distinct(split(c.value, ''))) / least(length(c.value), 36)",
    "dictionary": f"1 - length(regexp_replace(lower(c.value), '{WORDS}', '')) / length(c.value)",
    "separators": "length(regexp_replace(c.value, '[A-Za-z0-9]+', '')) / length(c.value)",
    "path": "cast(concat(c.lead, c.value, c.trail) rlike '/.*/|[.][a-z]{2,4}$|@|://' as int)",
    "known_prefix": "cast(c.value rlike '^(AKIA|ASIA|AIza|gh[pousr]_|sk_|rk_|xox|glpat-|eyJ)' as int)",
    "assigned": "cast(c.lead rlike '[=:]' or c.near rlike '[=:]$' as int)",
    "suspicious_near": f"cast(lower(concat(c.near, ' ', regexp_extract(c.lead, '[^,;&?]*$', 0))) rlike '{SUSPICIOUS}' as int)",
    "suspicious_next": f"cast(lower(c.next) rlike '{SUSPICIOUS}' as int)",
    "harmless_near": f"cast(lower(concat(c.near, ' ', c.lead, c.trail)) rlike '{HARMLESS}' as int)",
}

# Made-up findings to learn from. What stands in braces is filled at random.
CREDENTIALS = """
token = "{hex40}"
token: {hex40} was
the {capitals20} and
AWS key AKIA{capitals16} in
AKIA{capitals16}
over there AKIA{capitals16} it is
password={hex18}
password={mixed12} then
of password={hex18} the
pwd: {mixed12}
"password": "{mixed16}"
secret_key = '{mixed40}'
api_key={hex32}
export API_TOKEN={mixed40}
Authorization: Bearer {mixed40}
use ghp_{mixed36} here
sk_live_{mixed24}
xoxb-{digits12}-{mixed24}
client_secret: {mixed32}
auth {mixed40}
password={letters12}
"password": "{letters16}",
password: {letters10} and
password={signs7}
pwd={signs10} then
password: {signs12}
"password":"{signs10}",
the password is {signs12} for
passwd = '{signs16}'
{signs12} password
password={Phrase3}
password: {Phrase3} and
login with password {Phrase4} now
the password is {phrase2}{digits2}{signs2} for
secret={Phrase2}
password={phrase4}
db_password = "{phrase3}"
"""
LOOKALIKES = """
commit {hex40}
in commit {hex40} we
sha256: {hex64}
md5 checksum {hex32}
the revision {hex40} of
uuid {hex8}-{hex4}-{hex4}-{hex4}-{hex12}
user {hex8}-{hex4}-{hex4}-{hex4}-{hex12} saw
write to {word}.{digits2}@mail{digits1}.example.com soon
{word}.{digits2}@mail{digits1}.example.com
card {digits16} was
pay {digits16} {digits16} now
the {digits9} and {digits12}
call +1-{digits3}-{digits3}-{digits4} now
at 2021-03-{digits2}T10:15:{digits2}Z we
/usr/lib/python3.{digits1}/{word}/{word}.py
see https://www.example.com/{word}/{word}-{digits4}.html
images/{word}_{digits8}.jpg
{word}-{digits1}.{digits2}.{digits1}.tar.gz
the {word}{word}{digits2} is
get{word}By{word}{digits1}()
password=your_password_{digits2}
token = "example-{word}-{digits3}"
key={word}_{word}_{digits1}
ip {digits3}.{digits3}.{digits2}.{digits3} is
order {digits8}-{digits2} has
3.{digits16} and
window-{digits4}px {word}-{digits3}
page_{digits4} {word}_{digits4}
the {word} is a key {phrase1} of {phrase2} and {phrase1}
{Phrase1} key {phrase2}, {phrase1}. {Phrase1} token {phrase3} {phrase1}
to pass the {phrase2} {phrase1}; {phrase3} login {phrase1}
{Phrase1}: {phrase1} {phrase2} and {Phrase1}, secret {phrase1} {phrase3}.
Author: {Phrase1} {Phrase1}
author {Phrase1} {Phrase1}, {phrase1}
{word}: {Phrase1} {phrase2}
{word}={word} {word}:{word}
{word}={phrase2} {word}="{Phrase2}"
password: {word}
password is {word} {word}
password: {phrase1}
key: {phrase2}
token={word}
password=your_password
password = get{Word}{Word}()
password=${WORD}_PASSWORD
password: <{word}-{word}>
token = {word}.{word}_{word}
password: ********
at {digits2}:{digits2} key: {digits2}
max_tokens={digits3} token: {digits1}, key={digits4}
{"{word}_key":"{word}","token":{digits1}} {"{word}":"{phrase1}","{word}":{digits2}}
see https://www.example.com/{word}/{phrase2}.html key
https://{phrase2}.example.com/?{word}={word}
"""


def _found(word: Column, pattern: str) -> Column:
    """(at, value) of every match of ``pattern`` in ``word``, with places from 0."""
    def add(done: Column, value: Column) -> Column:
        return let(F.call_function("locate", value, word, done["end"] + 1) - 1, lambda at: F.struct(
            (at + F.length(value)).alias("end"),
            F.array_append(done["found"], F.struct(at.alias("at"), value.alias("value"))).alias("found")))

    none = F.expr("named_struct('end', 0, 'found', cast(array() as array<struct<at int, value string>>))")
    return F.aggregate(F.regexp_extract_all(word, F.lit(pattern), F.lit(0)), none, add,
                       lambda done: done["found"])


def _unquoted(found: Column, signs: str) -> Column:
    """``found`` without ``signs`` before it and without quotes and stops after it."""
    return let(F.ltrim(found["value"], F.lit(signs)), lambda value: F.struct(
        (found["at"] + F.length(found["value"]) - F.length(value)).alias("at"),
        F.rtrim(value, F.lit(QUOTES + ",;.")).alias("value")))


def _telling_words(words: Column) -> Column:
    """Places of the words that are long and have a digit, have a sign of assignment or a
    suspicious part, or stand next to such a sign or part."""
    numbered = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hint = F.lit(f"[=:]|(?i:{SUSPICIOUS})")
    near = F.transform(numbered, lambda x: F.when(F.rlike(x["word"], hint), F.sequence(x["at"] - 1, x["at"] + 2))
                       .when((F.length(x["word"]) >= LEAST_LENGTH) & x["word"].rlike("[0-9]"), F.array(x["at"])))
    places = F.array_distinct(F.flatten(F.filter(near, lambda a: a.isNotNull())))
    return F.array_sort(F.filter(places, lambda i: (i >= 0) & (i < F.size(words))))


def candidates(text: Column) -> Column:
    """Array of (start, value, lead, trail, near, next) for all that may be a credential: long
    pieces of words that have a digit, and whole values that are assigned or near a suspicious
    word. They are ordered by ``start``, their place in the text from 0, longer ones first."""
    def values(word: Column, near: Column) -> Column:
        pieces = F.filter(_found(word, PIECE), lambda v: v["value"].rlike("[0-9]"))
        assigned = F.transform(_found(word, ASSIGNED), lambda v: _unquoted(v, "=:" + QUOTES))
        whole = F.when(near.rlike("[=:]$") | ~word.rlike(NAMED), F.array(
            _unquoted(F.struct(F.lit(0).alias("at"), F.regexp_extract(word, WHOLE, 0).alias("value")),
                      QUOTES)))
        found = F.filter(F.array_distinct(F.concat(pieces, assigned, F.coalesce(whole, F.array()))),
                         lambda v: v["value"] != "")
        return F.array_sort(F.transform(found, lambda v: F.struct(
            v["at"].alias("at"), (-F.length(v["value"])).alias("shorter"), v["value"].alias("value"))))

    def with_starts(words: Column, places: Column) -> Column:
        """(at, start) of the words at ``places``: their number and their place in the text."""
        def add(done: Column, i: Column) -> Column:
            between = F.array_join(F.slice(words, done["at"] + 1, i - done["at"]), "")
            return let(done["start"] + F.length(between), lambda start: F.struct(
                i.alias("at"), start.alias("start"),
                F.array_append(done["found"], F.struct(i.alias("at"), start.alias("start"))).alias("found")))

        none = F.expr("named_struct('at', 0, 'start', 0, 'found', cast(array() as array<struct<at int, start int>>))")
        return F.aggregate(places, none, add, lambda done: done["found"])

    def of_word(words: Column, i: Column, start: Column) -> Column:
        bare = lambda k: F.rtrim(F.when(k >= 0, F.get(words, k)), F.lit(SPACES))
        around = F.struct(bare(i).alias("word"), F.concat_ws(" ", bare(i - 2), bare(i - 1)).alias("near"),
                          F.coalesce(bare(i + 1), F.lit("")).alias("next"))
        return let(around, lambda x: F.transform(values(x["word"], x["near"]), lambda v: F.struct(
            (start + v["at"]).alias("start"), v["value"].alias("value"),
            F.right(F.substring(x["word"], F.lit(1), v["at"]), F.lit(CONTEXT)).alias("lead"),
            F.substring(x["word"], v["at"] + F.length(v["value"]) + 1, F.lit(CONTEXT)).alias("trail"),
            x["near"].alias("near"), x["next"].alias("next"))))

    # Each word keeps the white space after it.
    return let(F.split(F.coalesce(text, F.lit("")), r"(?<=\s)(?=\S)"), lambda words: F.flatten(
        F.transform(with_starts(words, _telling_words(words)), lambda w: of_word(words, w["at"], w["start"]))))


def labelled_findings(spark: SparkSession, copies: int = 30) -> DataFrame:
    """``text`` with ``secret`` 1 or 0: every line above, filled in ``copies`` ways."""
    rng = random.Random(0)
    signs = {"hex": "0123456789abcdef", "mixed": string.ascii_letters + string.digits,
             "capitals": string.ascii_uppercase + string.digits, "digits": string.digits,
             "letters": string.ascii_letters,
             "signs": string.ascii_letters + string.digits + "!#$%&*+-/<>?@^_~" * 2}

    def made_up_word() -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice(("a", "e", "i", "o", "u", "ea", "er", "on"))
                       for _ in range(rng.randint(1, 3))) + rng.choice(("", "t", "se", "y"))

    def fill(gap: re.Match) -> str:
        kind, size = gap.groups()
        if kind.lower() == "phrase":
            parts = [made_up_word() for _ in range(int(size))]
            return "".join(p.capitalize() if kind == "Phrase" else p for p in parts)
        if kind.lower() == "word":
            word = rng.choice(DICTIONARY)
            return {"word": word, "Word": word.capitalize(), "WORD": word.upper()}[kind]
        return "".join(rng.choices(signs[kind], k=int(size)))

    lines = [{"text": re.sub(r"\{([A-Za-z]+)([0-9]*)\}", fill, line), "secret": label}
             for label, block in ((1, CREDENTIALS), (0, LOOKALIKES))
             for line in block.strip().splitlines() for _ in range(copies)]
    return spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(lines)), "array<struct<text string, secret int>>")))


def train(findings: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """A forest from rows of ``text`` (a finding amid its words) and ``secret`` (1 or 0).

    The credential in a text is its longest candidate; without one, all are harmless.
    """
    found = findings.where("secret in (0, 1)").select("secret", candidates(F.col("text")).alias("all"))
    longest = F.array_max(F.transform("all", lambda c: F.length(c["value"])))
    found = found.withColumn("longest", longest).select("secret", "longest", F.explode("all").alias("c")).where(
        "secret = 0 or length(c.value) = longest")
    rows = found.select("secret", *(F.expr(sql).cast("double").alias(name)
                                    for name, sql in FEATURES.items()))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=0).fit(rows)


def forest_sql(forest: RandomForestClassificationModel) -> str:
    """Share of the trees that vote for a secret, as SQL over a struct ``x.f`` of features."""
    names = list(FEATURES)

    def vote(node) -> str:
        if node.getClass().getSimpleName() == "LeafNode":
            return f"{node.prediction()}D"
        split = node.split()
        return (f"CASE WHEN x.f.{names[split.featureIndex()]} <= {split.threshold()}D "
                f"THEN {vote(node.leftChild())} ELSE {vote(node.rightChild())} END")

    votes = [vote(tree._call_java("rootNode")) for tree in forest.trees]
    return f"({' + '.join(votes)}) / {len(votes)}"


def with_secrets(docs: DataFrame, forest: RandomForestClassificationModel, least: float = 0.5,
                 text_column: str = "text", into: str = "secrets") -> DataFrame:
    """Add an array of (value, start, probability) of the credentials in each text.

    Every occurrence is listed, with its own place ``start`` in characters from 0; what
    lies within a longer credential is not. NULL and clean texts get an empty array; a
    column of that name is replaced.
    """
    figures = ", ".join(f"'{name}', cast({sql} as double)" for name, sql in FEATURES.items())
    found = docs.withColumn(into, candidates(F.col(text_column)))
    found = found.withColumn(into, F.expr(
        f"transform(`{into}`, c -> named_struct('value', c.value, 'start', c.start, 'f', named_struct({figures})))"))
    found = found.withColumn(into, F.expr(
        f"transform(`{into}`, x -> named_struct('value', x.value, 'start', x.start, 'probability', {forest_sql(forest)}))"))
    end = lambda x: x["start"] + F.length(x["value"])
    return found.withColumn(into, F.aggregate(
        F.filter(into, lambda x: x["probability"] >= least),
        F.expr("cast(array() as array<struct<value string, start int, probability double>>)"),
        lambda kept, x: F.when(end(x) <= end(F.try_element_at(kept, F.lit(-1))), kept)
        .otherwise(F.array_append(kept, x))))


def redact(docs: DataFrame, forest: RandomForestClassificationModel, text_column: str = "text",
           mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in the place of every credential; all other text stays as it is."""
    found = with_secrets(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), forest)
    text, secrets = F.col("text"), F.col("secrets")
    end = lambda x: F.coalesce(x["start"] + F.length(x["value"]), F.lit(0))

    def with_text_before(secret: Column, k: Column) -> Column:
        """What stands between the last credential and this one; two that overlap get one mark."""
        last = end(F.get(secrets, k - 1))
        return F.when(secret["start"] >= last, F.concat(
            F.substring(text, last + 1, secret["start"] - last), F.lit(mark))).otherwise("")

    rest = F.substr(text, end(F.get(secrets, F.size(secrets) - 1)) + 1)
    clean = F.when(F.size(secrets) == 0, text).otherwise(
        F.concat(F.array_join(F.transform(secrets, with_text_before), ""), rest))
    return found.select(*[clean.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
