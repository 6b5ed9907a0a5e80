"""Replace personal data by surrogates of the same kind and format.

Every e-mail address, phone number, IP address, payment card number, bank account, social security number, secret and
titled name gets a replacement derived from a secret key, so the same entity has the same surrogate in all documents.
Where a text names a person with a title, its other mentions of that name change as well.  Surrogates look like the originals:
digits stay digits, letters keep case and script, card numbers keep a valid check digit, and given names keep their
gender.  Two entities never share a surrogate, and none equals a real entity: such collisions are found over the whole
corpus and drawn again.

Only built-in functions are used.  Texts without entities are passed on without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..session import materialize

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IP = rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]?\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)"
PHONE += r"|(?<!\w)\+\d{10,15}(?!\w)"
HEX = "[0-9a-fA-F]{1,4}"
IPV6 = rf"(?<![\w:])(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:)+(?::{HEX})+)(?![\w:])"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
IBAN = r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
CARD = r"(?<!\w)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)"
#: A secret comes with the word that announces it, which stays as it is.
ANNOUNCED = r"""(?i:token|secret|password|api.?key)["']? ?[=:] ?["']?"""
SECRET = ANNOUNCED + r"""[^\s"'<>]{8,}(?!\w)"""
WOMEN = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа"
MEN = "Mr|Herr|Señor|Monsieur|Господин"
ANYONE = "Dr|Prof|Доктор"
NAME = rf"(?<![\p{{L}}])(?:{WOMEN}|{MEN}|{ANYONE})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})"
ENTITY = "|".join([SECRET, EMAIL, IP, IPV6, SOCIAL, IBAN, PHONE, CARD, NAME])
#: Where a word starts or ends.
EDGE = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"
#: What every text with an entity holds; quick to look for.
HINT = rf"[0-9@=:]|{NAME}"

GIVEN = {("f", False): ["Anna", "Clara", "Elena", "Julia", "Laura", "Nina", "Sofia", "Vera"],
         ("m", False): ["Daniel", "David", "Felix", "Martin", "Oliver", "Paul", "Simon", "Victor"],
         ("f", True): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
         ("m", True): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"]}
SYLLABLES = {False: ["bal", "dor", "fen", "gar", "hol", "kel", "lin", "mar", "nor", "pel", "ros", "sen", "tal", "ver", "wal", "zim"],
             True: ["бал", "вер", "гор", "дор", "зим", "кал", "лин", "мар", "нор", "пет", "рос", "сен", "тал", "фед", "хол", "чер"]}
LETTERS, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя"


def _drawn(seed: Column, place: Column | int, below: Column | int) -> Column:
    """A number below ``below`` that depends on the keyed seed and a place."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.pmod(F.xxhash64(seed, place), F.lit(below) if isinstance(below, int) else below).cast("int")


def _pick(choices: str | list[str], at: Column) -> Column:
    if isinstance(choices, str):
        return F.substr(F.lit(choices), at + 1, F.lit(1))
    return F.element_at(F.array(*map(F.lit, choices)), at + 1)


def alike(text: Column, seed: Column, letters: str = LETTERS, lowest_digit: int = 0) -> Column:
    """Draw every digit and letter anew, keeping case, script and all other characters."""

    def draw(c: Column, i: Column) -> Column:
        latin, other = _pick(letters, _drawn(seed, i, len(letters))), _pick(CYRILLIC, _drawn(seed, i, len(CYRILLIC)))
        digit = (_drawn(seed, i, 10 - lowest_digit) + lowest_digit).cast("string")
        return (F.when(c.rlike("[0-9]"), digit).when(c.rlike("[a-z]"), latin).when(c.rlike("[A-Z]"), F.upper(latin))
                .when(c.rlike(r"\p{IsCyrillic}"), F.when(c == F.lower(c), other).otherwise(F.upper(other)))
                .when(c.rlike(r"\p{Ll}"), latin).when(c.rlike(r"\p{Lu}"), F.upper(latin)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def check_sum(number: Column) -> Column:
    """Luhn sum of the digits of a number, separators ignored; divisible by 10 for valid card numbers."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, r"\D", "")), ""), lambda c: c.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))


def kind(entity: Column) -> Column:
    """The kind of a matched text; null for a long number that is no card number."""
    whole = lambda p: entity.rlike(rf"^(?:{p})$")
    return (F.when(whole(SECRET), "secret").when(whole(EMAIL), "email").when(whole(IP), "ip").when(whole(NAME), "name")
            .when(whole(IPV6), "ipv6").when(whole(SOCIAL), "social").when(whole(IBAN), "iban")
            .when(whole(CARD), F.when(check_sum(entity) % 10 == 0, "card")).when(whole(PHONE), "phone"))


def keys(entity: Column) -> Column:
    """What is replaced as a unit, as kind and text: each word of a name, else the whole entity.

    The last word of a name is a family name whatever the title, so "Mrs. Anna Roth" and "Mr. Roth" stay related.
    """
    words = F.slice(F.split(entity, " "), 2, 2)
    gender = F.when(entity.rlike(rf"^(?:{WOMEN})\b"), "f").when(entity.rlike(rf"^(?:{MEN})\b"), "m").otherwise("x")
    named = F.transform(words, lambda w, i: F.concat(F.when(i == F.size(words) - 1, "family").otherwise(gender), F.lit(":"), w))
    of = kind(entity)
    return F.when(of == "name", named).when(of.isNull(), F.array().cast("array<string>")) \
        .otherwise(F.array(F.concat(of, F.lit(":"), F.regexp_replace(entity, f"^{ANNOUNCED}", ""))))


def surrogate(unit: Column, text: Column, secret: str, attempt: Column) -> Column:
    """The replacement of one unit (its kind and its text) at the given attempt."""
    seed = F.sha2(F.concat_ws("\n", F.lit(secret), unit, text, attempt.cast("string")), 256)
    prefix = F.regexp_extract(text, r"^\+\d{1,3}(?=\D)", 0)
    body = alike(F.substr(text, F.lit(1), F.length(text) - 1), seed)
    body = F.concat(F.substr(text, F.lit(1), F.lit(1)), F.substr(body, F.lit(2)))
    card = F.concat(body, F.pmod(10 - check_sum(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string"))
    local = alike(F.substring_index(text, "@", 1), seed)
    octets = F.transform(F.split(text, r"\."), lambda _, i: (_drawn(seed, i, 254) + 1).cast("string"))
    cyrillic = text.rlike(r"^\p{IsCyrillic}")

    def joined(parts: list[str], count: Column) -> Column:
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: F.lower(
            _pick(parts, _drawn(seed, i, len(parts))))), ""))

    # Names grow longer when attempts run out of short ones.
    more = (attempt / 4).cast("int")
    by_script = lambda make: F.when(cyrillic, make(True)).otherwise(make(False))
    given = lambda *genders: by_script(lambda c: joined([n for g in genders for n in GIVEN[g, c]], 1 + more))
    family = by_script(lambda c: joined(SYLLABLES[c], 3 + more))
    return (F.when(unit == "email", F.concat(local, F.lit("@"), _pick(["example.com", "example.net", "example.org"],
                                                                      _drawn(seed, -1, 3))))
            .when(unit == "phone", F.concat(prefix, alike(F.substr(text, F.length(prefix) + 1), seed, lowest_digit=2)))
            .when(unit == "ip", F.array_join(octets, ".")).when(unit == "card", card)
            .when(unit == "f", given("f")).when(unit == "m", given("m")).when(unit == "x", given("f", "m"))
            .when(unit == "iban", F.concat(F.substr(text, F.lit(1), F.lit(2)), alike(F.substr(text, F.lit(3)), seed)))
            .when(unit == "ipv6", alike(text, seed, "abcdef"))
            .when(unit == "family", F.concat(family, F.when(cyrillic & text.endswith("а"), "а").otherwise("")))
            .when(text.rlike("^[0-9a-fA-F]+$"), alike(text, seed, "abcdef")).otherwise(alike(text, seed)))


def draw_surrogates(units: DataFrame, secret: str, rounds: int = 50) -> DataFrame:
    """One surrogate per distinct ``key``: (key, surrogate), no two alike and none equal to an entity.

    Each round keeps the surrogates without a collision; of several entities with the same one, the first keeps it.
    """
    unit, text = F.substring_index("key", ":", 1), F.expr("substr(key, instr(key, ':') + 1)")
    real = materialize(units.select("key").distinct().select("key", unit.alias("unit"), text.alias("text")), "entities")
    open_keys, settled = real, []
    for attempt in range(rounds):
        drawn = open_keys.withColumn("surrogate", surrogate(F.col("unit"), F.col("text"), secret, F.lit(attempt)))
        first = drawn.groupBy("unit", "surrogate").agg(F.min("key").alias("owner"))
        taken = reduce(DataFrame.union, [real.select("unit", F.col("text").alias("surrogate")),
                                         *(s.select("unit", "surrogate") for s in settled)])
        owners = first.join(taken, ["unit", "surrogate"], "left_anti")
        result = materialize(drawn.join(owners.withColumnRenamed("owner", "key").select("key", F.lit(True).alias("free")),
                                        "key", "left"), "surrogates")
        settled.append(result.filter("free"))
        open_keys = result.filter("free is null").select("key", "unit", "text")
        if open_keys.isEmpty():
            return reduce(DataFrame.union, [s.select("key", "surrogate") for s in settled])
    raise RuntimeError(f"surrogates still collide after {rounds} rounds")


def replace_entities(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text column; all other columns, texts and rows stay as they are.

    Null and empty texts have no entities.  Repeated rows get equal replacements.
    """
    names, text = docs.columns, F.col("_row")[text_col]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("_row"))
    found = rows.withColumn("_found", F.when(
        text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))))
    marked = found.withColumn("_keys", F.array_sort(F.array_distinct(F.flatten(F.transform("_found", keys))))) \
        .withColumn("_set", F.sha1(F.array_join("_keys", "\n")))
    some = F.coalesce(F.size("_keys"), F.lit(0)) > 0
    sets = materialize(marked.filter(some).select("_set", "_keys").dropDuplicates(["_set"]), "entity-sets")
    units = sets.select("_set", F.explode("_keys").alias("key"))
    maps = units.join(draw_surrogates(units, secret), "key").groupBy("_set") \
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "surrogate"))).alias("_map"))

    def replaced(entity: Column) -> Column:
        new = F.transform(keys(entity), lambda k: F.element_at("_map", k))
        return F.when(F.size(new) == 0, entity).when(kind(entity) == "name", F.concat_ws(
            " ", F.substring_index(entity, " ", 1), F.array_join(new, " "))) \
            .otherwise(F.concat(F.regexp_extract(entity, f"^{ANNOUNCED}", 0), new[0]))

    # Later mentions of a named person, with or without the given name.
    mention = lambda word: F.coalesce(*(F.try_element_at("_map", F.concat(F.lit(f"{u}:"), word)) for u in ("family", "f", "m", "x")), word)
    named = F.exists("_keys", lambda k: k.rlike("^(?:family|[fmx]):"))
    others = F.transform(F.split(text, ENTITY, -1), lambda x: F.when(
        named, F.array_join(F.transform(F.split(x, EDGE, -1), mention), "")).otherwise(x))

    # The texts between the entities, each followed by the surrogate of the next entity.
    pieces = F.zip_with(others, F.transform("_found", replaced),
                        lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = marked.filter(some).join(maps, "_set").withColumn("_new", F.array_join(pieces, ""))
    out = lambda frame, new: frame.select(*(new.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in names))
    return out(marked.filter(~some), text).union(out(changed, F.col("_new")))
