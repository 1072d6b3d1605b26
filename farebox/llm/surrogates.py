"""Replace personal data and secrets by keyed surrogates of the same kind and format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import free_name

FEMALE = "Mrs|Ms|Miss|Madame|Mme|Frau|Señora|Sra|Госпожа"
MALE = "Mr|Sir|Monsieur|Herr|Señor|Sr|Господин"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: What stands before a secret: a name like api_key, in any case, and the sign after it, also in JSON.
LABEL = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)(?:[_-]\w{1,20}){0,3}+[\"']?\s?[=:]\s?[\"']?"
#: Phone numbers with an area code in brackets, in North America, abroad (+ or 00), and with a leading zero.
PHONES = (r"(?<![\d.])\+?\d{1,3}[ -]?\(\d{2,4}\)[ -]?\d{3}[ -]?\d{4}",
          r"(?<![\w.+-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
          r"(?<![\w.+-])(?:\+|00(?=\d{1,3}[ .-]))(?=(?:[ .()/-]{0,2}\d){8})\d{1,3}(?:[ ./-]?\(?\d{1,4}\)?){2,7}",
          r"(?<![\w.+-])(?!\d\d[./-]\d\d[./-]\d{4})\(?0(?=(?:[ ()/.-]{0,2}\d){8,10}(?!\d))\d{1,4}\)?(?:[ /.-]\d{2,8}){1,4}")

#: What counts as an entity of each kind. Kinds are tried in this order at each position. Secrets may have any length;
#: short ones must stand in quotes or hold a digit, or else they are mostly plain words.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+){0,8}\.[A-Za-z]{2,24}",
    "secret": rf"\bAKIA[0-9A-Z]{{16}}\b|{LABEL}(?:(?<=[\"'])[^\"'\n]{{4,}}+(?=[\"'])|[^\s\"]{{8,}}+|(?=[^\s\"]{{0,6}}\d)[^\s\"]{{4,7}}+)",
    "card": r"(?<![\d.+])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3})?|\d{4}[ -]?\d{6}[ -]?\d{4,5}|\d{13,19})(?!\d)",
    "phone": rf"(?:{'|'.join(PHONES)})(?!\d)",
    "address": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d]|\.\d)",
    "name": rf"\b(?:{FEMALE}|{MALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
ANY_KIND = "|".join(KINDS.values())
#: Every entity holds one of these, and most texts none. Looking for plain strings is much faster than matching patterns.
HINTS = (*"0123456789@=:", "AKIA", "Mr", "Ms", "Miss", "Madame", "Mme", "Monsieur", "Frau", "Herr", "Señor", "Sr", "Sir", "Госпо")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Consonants, vowels, and how names end, per script.
SYLLABLES = {"latin": ("bdfgklmnprstvz", "aeiou", "a", "n"), "cyrillic": ("бвгдклмнпрстфз", "аеиоу", "а", "н")}


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), F.pmod(number, F.lit(len(letters))).cast("int") + 1, F.lit(1))


def _digits(text: Column, key: Column) -> Column:
    """Permute all numbers of equal length: six keyed rounds, each adding a hash of one half to the other.

    Every round can be undone, so different numbers always stay different.
    """
    first = F.floor(F.length(text) / 2).cast("int")
    second = F.length(text) - first
    below = lambda size: F.pow(F.lit(10.0), size).cast("long")

    def mix(s: Column, r: Column) -> Column:
        a = F.when(r % 2 == 0, F.pmod(s["a"] + F.pmod(F.xxhash64(key, r, s["b"]), below(first)), below(first))).otherwise(s["a"])
        b = F.when(r % 2 == 1, F.pmod(s["b"] + F.pmod(F.xxhash64(key, r, s["a"]), below(second)), below(second))).otherwise(s["b"])
        return F.struct(a.alias("a"), b.alias("b"))

    start = F.struct(F.substring(text, F.lit(1), first).cast("long").alias("a"), F.substring(text, first + 1, second).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(5)), start, mix, lambda s: F.concat(
        F.lpad(s["a"].cast("string"), first, "0"), F.lpad(s["b"].cast("string"), second, "0")))


def _refill(layout: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones, keeping everything between them."""
    return F.aggregate(F.split(layout, ""), F.struct(F.lit("").alias("s"), F.lit(1).alias("k")), lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["s"], F.substring(digits, s["k"], F.lit(1))).alias("s"), (s["k"] + 1).alias("k")))
        .otherwise(F.struct(F.concat(s["s"], c).alias("s"), s["k"].alias("k"))), lambda s: s["s"])


def _luhn(digits: Column) -> Column:
    """Luhn sum modulo 10, which is 0 for valid cards."""
    def add(s: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return s + F.when(d > 9, d - 9).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def _is(entity: Column, kind: str) -> Column:
    return entity.rlike(rf"^(?:{KINDS[kind]})$")


def _no_card(entity: Column) -> Column:
    """True for numbers that only look like a card: their check digit is wrong."""
    return F.when(_is(entity, "card"), _luhn(F.regexp_replace(entity, r"\D", "")) != 0).otherwise(False)


def _value(entity: Column) -> Column:
    """A secret without its label; other entities as they are."""
    return F.regexp_replace(entity, f"^{LABEL}", "")


def canonical(entity: Column) -> Column:
    """The form under which mentions count as one entity: e-mail addresses ignore case, numbers their layout."""
    value = _value(entity)
    return (F.when(value != entity, value).when(entity.contains("@"), F.lower(entity)).when(_is(entity, "address"), entity)
            .when(entity.rlike(r"^\+?[\d()./ -]+$"), F.regexp_replace(entity, r"\D", "")).otherwise(entity))


def surrogate(entity: Column, key: str, attempt: Column | int = 0) -> Column:
    """The replacement of one entity. ``attempt`` gives another one where the first is taken."""
    attempt = F.lit(attempt) if isinstance(attempt, int) else attempt
    seed = F.xxhash64(F.sha2(F.concat_ws("\x1f", F.lit(key), canonical(entity), attempt.cast("string")), 256))
    fixed = F.xxhash64(F.sha2(F.lit(key), 256))  # for permutations, which are one for all entities of a kind

    number = F.regexp_replace(entity, r"\D", "")
    card_head = _digits(F.substring(number, F.lit(1), F.length(number) - 1), fixed)
    card = F.transform(F.array(card_head), lambda h: _refill(entity, F.concat(  # the last digit keeps the Luhn sum
        h, F.pmod(_luhn(number) - _luhn(F.concat(h, F.lit("0"))), F.lit(10)).cast("string"))))[0]
    # country codes stay where they stand apart
    prefix = F.regexp_extract(entity, r"^(\+?\d{1,3}[ -]?(?=\()|(?:\+|00)\d{1,3}[ ./-]|1[ .-](?=\d{3}[ .-]\d{3}[ .-])|\+)", 1)
    own = F.regexp_replace(F.substring(entity, F.length(prefix) + 1, F.length(entity)), r"\D", "")
    phone = F.concat(prefix, _refill(F.substring(entity, F.length(prefix) + 1, F.length(entity)),
                                     _digits(own, fixed)))

    part = F.split(entity, r"\.")
    half = lambda i: F.get(part, F.lit(i)).cast("long") * 256 + F.get(part, F.lit(i + 1)).cast("long")

    def mix(s: Column, r: Column) -> Column:
        return F.struct(s["b"].alias("a"), F.pmod(s["a"] + F.pmod(F.xxhash64(fixed, r, s["b"]), F.lit(65536)), F.lit(65536)).alias("b"))
    address = F.aggregate(F.sequence(F.lit(0), F.lit(5)), F.struct(half(0).alias("a"), half(2).alias("b")), mix, lambda s: F.concat_ws(
        ".", *[F.floor(s[x] / d).cast("int") % 256 for x in "ab" for d in (256, 1)]))

    stream = lambda i: F.xxhash64(seed, i)
    domain = F.regexp_extract(entity, r"@(.*)(\.[^.]*)$", 1)
    email = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: _pick(LETTERS, stream(i))), ""), F.lit("@"),
                     F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: _pick(LETTERS, F.xxhash64(fixed, F.lower(domain), i))), ""),
                     F.regexp_extract(entity, r"(\.[^.]*)$", 1))
    head = F.when(entity.startswith("AKIA"), 4).otherwise(0)
    value = _value(entity)
    label = F.substring(entity, F.lit(1), F.length(entity) - F.length(value))
    secret = F.concat(label, F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(i < head, c)
                                      .when(c.rlike("[0-9]"), _pick("0123456789", stream(i))).when(c.rlike("[a-f]"), _pick("abcdef", stream(i)))
                                      .when(c.rlike("[g-z]"), _pick(LETTERS, stream(i))).when(c.rlike("[A-Z]"), _pick(LETTERS.upper(), stream(i)))
                                      .otherwise(c)), ""))
    title = F.regexp_extract(entity, rf"^((?:{FEMALE}|{MALE})\.? )", 1)
    woman = title.rlike(rf"^(?:{FEMALE})\b")

    def name_word(word: Column, script: str) -> Column:
        consonants, vowels, her, his = SYLLABLES[script]
        seed = F.xxhash64(F.sha2(F.concat_ws("\x1f", F.lit(key), word, attempt.cast("string")), 256))
        syllables = F.transform(F.sequence(F.lit(1), F.lit(5)), lambda i: F.concat(_pick(consonants, F.xxhash64(seed, i)), _pick(vowels, F.xxhash64(seed, -i))))
        return F.initcap(F.concat(F.array_join(syllables, ""), F.when(woman, F.lit("l" + her if script == "latin" else "л" + her)).otherwise(F.lit(his))))

    words = F.split(F.substring(entity, F.length(title) + 1, F.length(entity)), " ")
    name = F.concat(title, F.array_join(F.transform(words, lambda w: F.when(
        w.rlike(r"\p{IsCyrillic}"), name_word(w, "cyrillic")).otherwise(name_word(w, "latin"))), " "))

    return (F.when(_is(entity, "email"), email).when(_no_card(entity), entity).when(_is(entity, "card"), card).when(_is(entity, "phone"), phone)
            .when(_is(entity, "address"), address).when(title != "", name).otherwise(secret))


def _entities(text: Column) -> Column:
    return F.when(reduce(Column.__or__, [text.contains(h) for h in HINTS]), F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0)))


def taken_twice(docs: DataFrame, key: str) -> dict[str, int]:
    """Entities that need another attempt, because an earlier entity has their surrogate or it equals the entity.

    Numbers are permuted and can't clash. Other surrogates come from over 10^9
    possibilities for names and 10^16 for the rest, so this list stays short and
    may pass through the driver program.
    """
    found = (docs.select(F.explode(_entities(F.col("text"))).alias("entity")).distinct()
             .where(~(_is(F.col("entity"), "card") | _is(F.col("entity"), "phone") | _is(F.col("entity"), "address")))
             .select(canonical(F.col("entity")).alias("canon"), "entity").groupBy("canon").agg(F.min("entity").alias("entity")))
    attempts: dict[str, int] = {}
    while True:
        tries = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in attempts.items() for x in kv]), F.col("canon")), F.lit(0)) if attempts else F.lit(0)
        made = found.select("canon", canonical(surrogate(F.col("entity"), key, tries)).alias("new"))
        groups = made.groupBy("new").agg(F.min("canon").alias("first"), F.max("canon").alias("last")).where("first != last or new = first")
        late = [r["last"] for r in groups.collect()]
        if not late:
            return attempts
        for canon in late:
            attempts[canon] = attempts.get(canon, 0) + 1


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace every detected entity of ``text`` by its surrogate.

    Equal entities get equal surrogates in all documents, different ones get
    different surrogates, and another ``key`` gives other ones. Kind and format
    stay: numbers keep their layout, cards their check digit, addresses their
    range, secrets their character classes, and names that follow a title its
    gender and script. Returns the input columns and ``entities``, the number of
    replacements (underscores are added if that name is taken). Null texts stay
    null with 0 entities; an empty table gives an empty result.
    """
    attempts = taken_twice(docs, key)
    tries = lambda e: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in attempts.items() for x in kv]), canonical(e)), F.lit(0)) if attempts else 0
    found, count = free_name(docs, "found_entities"), free_name(docs, "entities")
    new = F.transform(F.col(found), lambda e: surrogate(e, key, tries(e)))
    between = F.split("text", ANY_KIND)
    text = F.when(F.coalesce(F.size(found), F.lit(0)) < 1, F.col("text")).otherwise(
        F.array_join(F.flatten(F.zip_with(between, new, lambda b, n: F.array(b, F.coalesce(n, F.lit(""))))), ""))
    rows = docs.withColumn(found, _entities(F.col("text")))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns],
                       F.greatest(F.coalesce(F.size(F.filter(found, lambda e: ~_no_card(e))), F.lit(0)), F.lit(0)).alias(count))
