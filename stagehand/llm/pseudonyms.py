"""Personal data replaced by keyed pseudonyms of the same format.

E-mail addresses, phone numbers, card and identity numbers, IP addresses and dates are found by pattern,
checked, and permuted inside their own format: a card number becomes another one with a check digit as right or wrong
as before, a date another real date of the same era. The permutation is a Feistel network keyed with
a secret, so equal values get equal pseudonyms in every document and different values never
meet, and nobody without the key can undo it. All other text stays as it is.

Only built-in functions are used, in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.bind import bind

ROUNDS = 8
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
DATE = r"(?:19|20)\d\d-\d\d-\d\d|\d\d?([/.])\d\d?\1(?:19|20)\d\d"
NUMBERS = (
    r"\d{3}-\d\d-\d{4}",  # social security numbers
    r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}",  # cards
    r"\d{4}[ -]\d{6}[ -]\d{5}",  # cards of fifteen digits in print
    r"\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}",  # international phone numbers
    r"\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}",  # national phone numbers
)
PERSONAL = rf"(?<![\w.%+-])(?:{EMAIL}|(?:{'|'.join([IP, DATE, *NUMBERS])})(?![\w@]))"
# What every match contains; cheap enough to run on all text.
_HINT = r"@|[0-9][0-9 ()./-]{5}"
# 28 years hold every mix of weekdays and leap days: 10,227 days, which is 21 times 487.
_ERA_DAYS, _ERA_SIDES = 10_227, (21, 487)


def permuted(values: Column, sizes: Column, secret: Column) -> Column:
    """A keyed permutation of number arrays that keeps ``values[i]`` in 0 .. ``sizes[i]`` - 1.

    Each round adds a hash of one half of the positions to the other half, modulo their sizes.
    """

    def rounds(start: Column, size: Column, half: Column) -> Column:
        def mix(now: Column, turn: Column) -> Column:
            left = turn % 2 == 0
            other = F.when(left, F.slice(now, half + 1, F.size(now))).otherwise(F.slice(now, 1, half))
            digest = F.sha2(F.concat_ws("|", secret, turn.cast("string"), F.array_join(other.cast("array<string>"), ",")), 256)
            added = lambda hashed, i: F.conv(F.substr(hashed, (i * 4) % 60 + 1, F.lit(4)), 16, 10).cast("int")
            moved = lambda hashed, x, i: F.when((i < half) == left, (x + added(hashed, i)) % F.get(size, i)).otherwise(x)
            return bind(digest, lambda hashed: F.transform(now, lambda x, i: moved(hashed, x, i)))

        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mix)

    halved = lambda v, s: bind(F.floor(F.size(v) / 2).cast("int"), lambda half: rounds(v, s, half))
    return bind(values, lambda v: bind(sizes, lambda s: halved(v, s)))


def _refilled(shape: Column, characters: str, new: Column) -> Column:
    """``shape`` with its characters that match ``characters`` replaced in turn by those of ``new``."""
    start = F.struct(F.lit(0).alias("k"), F.lit("").alias("out"))

    def put(done: Column, char: Column) -> Column:
        fits = char.rlike(characters)
        text = F.concat(done["out"], F.when(fits, F.get(new, done["k"])).otherwise(char))
        return F.struct((done["k"] + fits.cast("int")).alias("k"), text.alias("out"))

    return F.aggregate(F.split(shape, ""), start, put, lambda done: done["out"])


def _number(value: Column, key: str) -> Column:
    """Digits permuted but for the first and the last; the last keeps the Luhn remainder of the whole."""
    digits = F.split(F.regexp_replace(value, r"\D", ""), "").cast("array<int>")

    def luhn(body: Column) -> Column:
        # Of the digits before the last, every other one counts double, beginning at the end.
        doubled = lambda d, i: F.when((F.size(body) - i) % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
        return F.aggregate(F.transform(body, doubled), F.lit(0), lambda a, b: a + b)

    def renamed(old: Column) -> Column:
        inner = F.slice(old, 2, F.size(old) - 2)
        new = F.concat(F.slice(old, 1, 1), permuted(inner, F.transform(inner, lambda _: F.lit(10)), F.lit(f"{key}|number")))
        remainder = luhn(F.slice(old, 1, F.size(old) - 1)) + F.element_at(old, -1)
        return bind(new, lambda body: F.concat(body, F.array(F.pmod(remainder - luhn(body), F.lit(10)).cast("int"))))

    return bind(bind(digits, renamed).cast("array<string>"), lambda new: _refilled(value, "[0-9]", new))


def _email(value: Column, key: str) -> Column:
    """Letters and digits before the @ permuted within their kind; the provider stays."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    chars = F.split(F.regexp_replace(name, "[^A-Za-z0-9]", ""), "")
    base = lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[A-Z]"), 65).otherwise(97)
    size = F.transform(chars, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26))
    new = permuted(F.transform(chars, lambda c: F.ascii(c) - base(c)), size, F.concat(F.lit(f"{key}|email|"), host))
    new = F.zip_with(new, chars, lambda n, c: F.char(n + base(c)))
    filled = bind(new, lambda letters: _refilled(name, "[A-Za-z0-9]", letters))
    return F.when(name.rlike("[A-Za-z0-9]"), F.concat(filled, F.lit("@"), host)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.").cast("array<int>")
    new = permuted(parts, F.transform(parts, lambda _: F.lit(256)), F.lit(f"{key}|ip"))
    return F.array_join(new.cast("array<string>"), ".")


def _other_day(day: Column, key: str) -> Column:
    """A day number permuted among those of its 28 years."""
    within = F.pmod(day, F.lit(_ERA_DAYS))
    pair = F.array(F.floor(within / _ERA_SIDES[1]).cast("int"), (within % _ERA_SIDES[1]).cast("int"))
    new = permuted(pair, F.array(*map(F.lit, _ERA_SIDES)), F.lit(f"{key}|date"))
    return bind(new, lambda n: (day - within + F.get(n, F.lit(0)) * _ERA_SIDES[1] + F.get(n, F.lit(1))).cast("int"))


def _late_day(day: Column, key: str) -> Column:
    """A day after the 12th of a month permuted among such days: the permutation is repeated until it meets one."""
    late = lambda now: F.dayofmonth(F.date_from_unix_date(now)) > 12
    # Four in ten days are early ones, so a hundred turns always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(100)), _other_day(day, key), lambda now, _: F.when(late(now), now).otherwise(_other_day(now, key)))


def _date(value: Column, key: str) -> Column:
    """Another day of the same 28 years, written alike; text that is no real date stays.

    A date that can only be read with the day first becomes one of that kind, so it never meets a date with the month first.
    """
    out = value
    # Later formats win: with slashes the month comes first where that is a date.
    for form in ("d.M.yyyy", "M.d.yyyy", "d/M/yyyy", "M/d/yyyy", "yyyy-MM-dd"):
        day = F.unix_date(F.try_to_date(value, form))
        moved = F.date_from_unix_date(bind(day, lambda d: _late_day(d, key) if form[0] == "d" else _other_day(d, key)))
        padded = F.date_format(moved, form.replace("d", "dd", 1).replace("M", "MM", 1) if form[0] != "y" else form)
        short = F.date_format(moved, form)
        out = F.when(day.isNotNull(), F.when(value.rlike(r"^\d\d.\d\d\D"), padded).otherwise(short)).otherwise(out)
    return out


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_personal``, the number of values.

    ``key`` is the secret of the permutation; the same key gives the same pseudonyms. A NULL text stays
    NULL with a count of 0. Rows and other columns stay as they are, but for one named ``n_personal``, which is replaced.
    """
    personal = "_personal"
    while personal in docs.columns:
        personal += "_"
    found = F.when(F.col("text").rlike(_HINT) & F.col("text").rlike(PERSONAL), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))

    def renamed(value: Column) -> Column:
        other = F.when(value.rlike(f"^{IP}$"), _ip(value, key)).when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        return F.when(value.contains("@"), _email(value, key)).otherwise(other.otherwise(_number(value, key)))

    between = F.split("text", PERSONAL)
    whole = F.flatten(F.zip_with(between, F.transform(personal, renamed), lambda a, b: F.array(a, b)))
    return (
        docs.withColumn(personal, found)
        .withColumn("text", F.when(F.col(personal).isNotNull(), F.array_join(whole, "")).otherwise(F.col("text")))
        .withColumn("n_personal", F.coalesce(F.size(personal), F.lit(0)))
        .drop(personal)
    )
