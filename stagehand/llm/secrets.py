"""Credentials and keys in text: known forms by pattern, unknown ones by how random they look.

Known forms are assignments to names such as ``password``, cloud access keys and long hexadecimal strings.
Any other long token with a letter is tested as a random string of the alphabet it seems to use (letters only,
hexadecimal, base 32 or base 64): a chi-squared test for equal use of the letters, a runs test around the middle of the
alphabet, and a test for correlation between neighbours. Tokens of letters only, case aside, are also tested for
a preference for the letters that are frequent in words. Words, names and paths fail at least one.

Testing many tokens rejects some real keys by chance. For each class of length and alphabet, the
Benjamini-Hochberg procedure sets the level at which at most 1 % of the tokens dismissed as ordinary are
expected to be random. It works on counts by p-value bin, so it needs no sorting of the tokens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.bind import bind
from stagehand.llm.store import stored

_VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGNMENT = rf"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?({_VALUE})"
#: Kind, pattern. A run of the characters is matched whole, so the least length can be part of it.
KNOWN = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
LONG_TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HEX = "0123456789abcdef"
#: The most frequent letters of languages in Latin script first.
LETTERS = "eaintrsoludcmpghvbfykzwjqx"
FALSE_DISMISSALS = 0.01
_BIN = 0.05


def matches(text: Column, pattern: str) -> Column:
    """Where ``pattern`` matches: an array of (start, end, value) in characters, ``end`` exclusive."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    pairs = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda a, b: F.struct(a.alias("gap"), b.alias("value")))

    def place(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["value"]), F.lit(0))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("out"))

    placed = F.aggregate(pairs, start, place, lambda done: F.filter(done["out"], lambda m: m["value"].isNotNull()))
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, within 0.0002."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """(class, p): the alphabet and length class of ``token``, and the chance that a random one looks as regular."""
    n = F.length(token).cast("double")

    def tested(name: str, alphabet: str, clean: Column, by_frequency: bool = False) -> Column:
        size = len(alphabet)
        chars = F.split(clean, "")
        counts = F.transform(F.array_distinct(chars), lambda c: F.length(clean) - F.length(F.replace(clean, c, F.lit(""))))
        squares = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b * b)
        chi = F.greatest(squares * size / n - n, F.lit(0.0))
        free = size - 1.0
        uniform = _tail((F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5)
        # Places in the alphabet, from -1 to 1.
        places = F.transform(chars, lambda c: (F.instr(F.lit(alphabet), c) - (size + 1) / 2) * (2 / size))

        def ordered(v: Column) -> Column:
            pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
            above = F.size(F.filter(v, lambda x: x > 0)).cast("double")
            turns = F.size(F.filter(pairs, lambda x: (x["a"] > 0) != (x["b"] > 0))) + 1.0
            product = 2 * above * (n - above)
            spread = F.sqrt(F.greatest(product * (product - n), F.lit(1.0)) / (n * n * (n - 1)))
            runs = F.when(product == 0, 0.0).otherwise(2 * _tail(F.abs(turns - product / n - 1) / spread))
            total = F.aggregate(v, F.lit(0.0), lambda a, b: a + b * b)
            serial = F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b["a"] * b["b"])
            least = F.least(runs, 2 * _tail(F.abs(serial / F.greatest(total, F.lit(0.01))) * F.sqrt(n)))
            if by_frequency:
                least = F.least(least, _tail(-F.aggregate(v, F.lit(0.0), lambda a, b: a + b) / F.sqrt(n / 3)))
            return least

        length = F.when(n < 32, "20").when(n < 64, "32").otherwise("64")
        p = F.least((4 if by_frequency else 3) * F.least(uniform, bind(places, ordered)), F.lit(1.0))
        return F.struct(F.concat(F.lit(f"{name}-"), length).alias("kind"), p.alias("p"))

    sixty_four = F.translate(token, "-_=", "+/A")
    return (
        F.when(token.rlike("^[A-Za-z]+$"), tested("letters", LETTERS, F.lower(token), by_frequency=True))
        .when(token.rlike("^[0-9a-fA-F]+$"), tested("hex", HEX, F.lower(token)))
        .when(token.rlike("^[A-Z2-7]+$"), tested("base32", BASE32, token))
        .otherwise(tested("base64", BASE64, sixty_four))
    )


def dismissal_levels(tokens: DataFrame) -> dict[str, float]:
    """For each class, the p-value up to which tokens count as ordinary text. At most twelve classes exist."""
    bins = tokens.groupBy("kind", F.floor(-F.log10(F.greatest("p", F.lit(1e-12))) / _BIN).alias("bin")).count()
    smaller = F.sum("count").over(Window.partitionBy("kind").orderBy(F.col("bin").desc()))
    all_tokens = F.sum("count").over(Window.partitionBy("kind"))
    highest = F.pow(F.lit(10.0), -F.col("bin") * _BIN)
    passed = bins.select("kind", highest.alias("p"), (FALSE_DISMISSALS * smaller / all_tokens).alias("level")).where("p <= level")
    return {row["kind"]: row["p"] for row in passed.groupBy("kind").agg(F.max("p").alias("p")).collect()}


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, order, kind, end, value) sorted by place, for every row.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; the last never overlaps another. A NULL or
    empty text has no spans. Places count characters.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in KNOWN.items():
        text = text.withColumn(kind, matches(F.col("text"), pattern))
    text = text.withColumn("assign", F.filter("assign", lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 1)) >= 6))
    text = text.withColumn("long", F.filter(matches(F.col("text"), LONG_TOKEN), lambda m: m["value"].rlike("[A-Za-z]")))

    def as_spans(kind: str, order: int, found: Column) -> Column:
        return F.transform(
            found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value"))
        )

    known = F.concat(*[as_spans(kind, k, F.col(kind)) for k, kind in enumerate(KNOWN)])
    found = text.select("doc_id", known.alias("known"), "long")
    apart = lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    found = found.withColumn("long", F.filter("long", apart))
    tested = F.transform("long", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), randomness(m["value"]).alias("test")))
    found = stored(found.select("doc_id", "known", tested.alias("long")), "secret_spans")
    levels = dismissal_levels(found.select(F.explode("long.test").alias("test")).select("test.*"))
    ordinary = lambda m: reduce(lambda a, b: a | b, [(m["test"]["kind"] == k) & (m["test"]["p"] <= p) for k, p in levels.items()], F.lit(False))
    random = as_spans("random", len(KNOWN), F.filter("long", lambda m: ~ordinary(m)))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
