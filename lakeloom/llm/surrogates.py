"""Replace personal data by surrogates that look alike and stay consistent.

Email addresses, phone and card numbers, IP addresses, secrets and titled or listed person names are found
with patterns. What denotes the same entity gets the same surrogate in every document, written in the
occurrence's own format; different entities get different ones. A person named in full is recognised in the
same document by given name, surname or capitals too. Surrogates depend on a secret key, so they can be made
again but not traced back. Everything is expressed with built-in functions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeloom.llm.given_names import ALSO_WORDS, GIVEN_NAMES
from lakeloom.llm.storage import stored

#: Syllables that surnames are made of.
SYLLABLES = {"latin": ["ba", "den", "ler", "mar", "ni", "ros", "tel", "ver"],
             "cyrillic": ["ба", "ден", "лер", "мар", "ни", "рос", "тел", "вер"]}
#: What stands for the sixteen hex digits where a surrogate needs more characters.
LETTERS = {"latin": "abcdefghijklmnop", "cyrillic": "абвгдежзиклмнопр"}


def any_of(words: Iterable[str]) -> str:
    """A pattern for any of the words, the longest first, that reads each common beginning once."""
    tails = defaultdict(set)
    for word in words:
        tails[word[:1]].add(word[1:])
    optional = tails.pop("", None)
    found = "|".join(first + (any_of(rest) if rest != {""} else "") for first, rest in sorted(tails.items()))
    return f"(?:{found})" + ("?" if optional else "")


_TITLES = (r"(?:(?:(?:Mrs?|Ms|Dr|Prof|Sra?|Mme|Mlle)\b\.?|Miss|Sir|Madam|Professor|Doctor|Herrn?|Frau|Monsieur|Madame"
           r"|Señora?|Signora?|Господин|Госпожа|Доктор) )+")
_NAME = r"\p{Lu}['’]?\p{L}*\p{Ll}(?:-\p{Lu}\p{L}+)*(?!\p{L})"
_LISTED = {name for names in GIVEN_NAMES.values() for name in names}
#: Country calling codes; those not listed with one or two digits have three.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
#: What comes before the national number and is left out when the same number is dialled from elsewhere.
_DIALLED = rf"^(?:(?:\+|00[ .-]?){_COUNTRY}[ .-]?|1(?=\d{{10}}$))?(?:\(0\) ?|\(?0)?"
_KEY_START = (r"(?:gh[opsru]_|github_pat_|glpat-|xox[abeoprs]-|[prs]k_(?:live|test)_|sk-|AIza|npm_|hf_|SG\.|eyJ)")
_PRIVATE_KEY = r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
#: Entity types in the order in which they are tried at a place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": "|".join([
        r"\bA[KS]IA[0-9A-Z]{16}\b", r"\b[0-9a-f]{18,64}\b", r"\b[0-9A-F]{32,64}\b",
        rf"\b{_KEY_START}(?=[\w-]*\d)[\w-]{{16,}}(?:\.[\w-]{{16,}})*", rf"{_PRIVATE_KEY}[A-Za-z0-9+/=\s]+"]),
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b",
    "card": r"\b(?!00)\d(?:[ -]?\d){12,15}\b",
    "phone": "|".join([
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        # With a country code, in groups of any length.
        r"(?:\+[1-9]|\b00[ .-]?[1-9]\d{0,2}[ .-]\d)(?:(?: \(|\) ?|[ ./-])?\d){7,14}\b",
        # With the leading zero of calls within a country.
        r"\b0\d(?:[ .-]\d\d){4}\b", r"(?:\(0\d{1,4}\) ?|\b0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,5}\b",
        # Without separators; not the decimals of a number or a book number.
        r"\b(?=\d{10})(?<![.,]|ISBN.{0,5})(?:1?[2-9]\d\d[2-9]\d{6}|0[1-9]\d{8,9})\b"]),
    "person": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_TITLES}{_NAME}(?: {_NAME})?|{any_of(_LISTED)} {_NAME}"
              rf"|{any_of(_LISTED - ALSO_WORDS)}(?!\p{{L}}))",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
#: Any word with a capital, which may be part of a name that the text gives in full elsewhere.
_CAPITAL = r"(?=\p{Lu})(?<!\p{L})\p{Lu}['’]?\p{L}+(?:-\p{Lu}\p{L}+)*(?!\p{L})"
_FULL_NAME = rf"^(?:{_TITLES})?{_NAME} {_NAME}$"


def _kind(value: Column) -> Column:
    kind = F.lit("person")
    for name, pattern in reversed([*PATTERNS.items()][:-1]):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return kind


def _identity(kind: Column, value: Column) -> Column:
    """What two ways to write the same entity have in common."""
    national = F.regexp_replace(F.regexp_replace(value, _DIALLED, ""), r"\D", "")
    return F.when(kind == "phone", national).when(kind == "card", F.regexp_replace(value, r"\D", "")).when(
        kind == "person", F.lower(F.regexp_replace(value, f"^{_TITLES}", ""))).otherwise(F.lower(value))


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 taken from a hex digest at a place."""
    start = (at if isinstance(at, Column) else F.lit(at)) * 3 % 60 + 1
    return F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int")


def _pick(options: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, options)), number % len(options))


def _alike(value: Column, digest: Column) -> Column:
    """Replace digits by digits and letters by letters of the same case; hex digits stay hex digits."""
    digits, lower = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    in_hex = value.rlike("^[0-9A-Fa-f]+$")
    # Counted from the end, so that a country code in front changes nothing in the rest.
    signs = F.reverse(F.filter(F.split(value, ""), lambda c: c.rlike("[0-9A-Za-z]")))

    def letter(letters: str, i: Column) -> Column:
        return F.when(in_hex, _pick(list(letters[:6]), _number(digest, i))).otherwise(_pick(list(letters), _number(digest, i)))

    new = F.transform(signs, lambda c, i: F.when(c.rlike("[0-9]"), _pick(list(digits), _number(digest, i))).when(
        c.rlike("[a-z]"), letter(lower, i)).otherwise(letter(lower.upper(), i)))
    # Each replaced character goes back to its place between the signs that stay.
    rest = F.split(value, "[0-9A-Za-z]", -1)
    return F.array_join(F.zip_with(rest, F.reverse(new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _luhn(number: Column) -> Column:
    """The number with its last digit set so that the card checksum holds."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i == 0, F.lit(0)).when(
        i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, F.lit(9)).otherwise(F.lit(0))).otherwise(
        d.cast("int"))), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.char_length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _from(text: Column, start: Column) -> Column:
    """The text without as many characters as ``start`` has."""
    return F.substring(text, F.char_length(start) + 1, F.char_length(text))


def _person(value: Column, digest: Column, more: Column) -> Column:
    title = F.regexp_extract(value, f"^{_TITLES}", 0)
    name = _from(value, title)
    given, first = F.substring_index(name, " ", 1), F.lit(None).cast("string")
    cyrillic = name.rlike(r"\p{IsCyrillic}")
    family = {script: F.initcap(F.concat(*(_pick(SYLLABLES[script], _number(digest, i)) for i in (1, 3, 5, 7)), F.translate(
        more, "0123456789abcdef", LETTERS[script]))) for script in SYLLABLES}
    # An unlisted given name gets one of the same script; a lone name after a title is a surname.
    for script, same in (("latin", ~cyrillic), ("cyrillic", cyrillic)):
        names = [x for (_, of), listed in GIVEN_NAMES.items() if of == script for x in listed]
        first = F.when(same & name.contains(" "), _pick(names, _number(digest, 9))).otherwise(first)
    for names in GIVEN_NAMES.values():
        first = F.when(given.isin(names), _pick(names, _number(digest, 9))).otherwise(first)
    # A lone given name gets a surname too: the given names alone are too few to stay distinct.
    return F.concat(title, F.concat_ws(" ", first, F.when(cyrillic, family["cyrillic"]).otherwise(family["latin"])))


def _surrogate(kind: Column, value: Column, digest: Column, attempt: Column) -> Column:
    """What replaces a value. From some attempt on it gets longer, so that surrogates never run out."""
    # Names and local parts can have any length; the other kinds keep their format while that leaves a choice.
    extra = F.when(kind.isin("email", "person"), attempt).otherwise(F.greatest(attempt - 3, F.lit(0)))
    more = F.substring(F.sha2(digest, 256), F.lit(1), extra * 2)
    digits = F.translate(more, "abcdef", "012345")
    octets = F.concat_ws(".", *((_number(digest, i) % 254 + 1).cast("string") for i in (1, 5, 9, 13)))
    long_address = F.concat(F.lit("2001:db8"), F.regexp_replace(F.substring(digest, 1, 24), "(.{4})", ":$1"))
    alike = _alike(value, digest)
    dialled = F.regexp_extract(value, _DIALLED, 0)
    start = F.regexp_extract(value, f"^(?:A[KS]IA|{_KEY_START}|{_PRIVATE_KEY})", 0)
    return (F.when(kind == "ip", F.when(extra > 0, long_address).otherwise(octets))
            .when(kind == "person", _person(value, digest, more))
            .when(kind == "card", _luhn(F.concat(F.substring(value, 1, 1), F.substring(alike, 2, 64), digits)))
            .when(kind == "phone", F.concat(dialled, _from(alike, dialled), digits))
            .when(kind == "email", F.concat(F.substring_index(alike, "@", 1), F.translate(
                more, "0123456789abcdef", LETTERS["latin"]), F.lit("@example.org")))
            .otherwise(F.concat(start, _from(alike, start), more)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(``value``, ``kind``, ``surrogate``) for each distinct value.

    Surrogates of different entities are checked against each other and against all real values; those
    that collide are drawn again, except the first, until none does; the choice grows with each attempt.
    """
    found = entities.select("value").distinct().withColumn("kind", _kind(F.col("value")))
    found = stored(found.withColumn("identity", _identity(F.col("kind"), F.col("value"))), "entities")
    real = found.select("kind", F.col("identity").alias("taken")).distinct()
    drawn = found.withColumn("attempt", F.lit(0))
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "identity", F.col("attempt").cast("string")), 256)
        drawn = stored(drawn.withColumn("digest", digest).select("value", "kind", "identity", "attempt", _surrogate(
            F.col("kind"), F.col("value"), F.col("digest"), F.col("attempt")).alias("surrogate")), "surrogates")
        taken = drawn.withColumn("taken", _identity(F.col("kind"), F.col("surrogate")))
        owner = taken.groupBy("kind", "taken").agg(F.min("identity").alias("owner"), F.max("identity").alias("other"))
        clashes = taken.join(owner.filter("owner <> other"), ["kind", "taken"]).filter("identity <> owner")
        again = clashes.select("kind", "identity").unionByName(
            taken.join(real, ["kind", "taken"], "left_semi").select("kind", "identity")).distinct()
        again = stored(again.withColumn("more", F.lit(1)), "collisions")
        if again.isEmpty():
            return drawn.select("value", "kind", "surrogate")
        drawn = drawn.join(again, ["kind", "identity"], "left").withColumn(
            "attempt", F.col("attempt") + F.coalesce("more", F.lit(0)))


def _own_pattern() -> Column:
    """The patterns, and after them the words of a text's full names that also stand alone in it."""
    return F.when(F.size("alone") == 0, F.lit(ANY)).otherwise(F.concat(
        F.lit(rf"{ANY}|(?=\p{{Lu}})(?<!\p{{L}})(?:"), F.array_join("alone", "|"), F.lit(r")(?!\p{L})")))


def _with_values(rows: DataFrame) -> DataFrame:
    """Add ``values``, what the patterns find, and ``alone``: words of full names that the text also uses alone.

    A word that the text writes in lower case as well ("Grace Period", later "period") is not taken for a name.
    Only texts with a full name are read more than once.
    """
    none = F.array().cast("array<string>")
    found = rows.withColumn("values", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    full = F.filter("values", lambda v: v.contains(" ") & v.rlike(_FULL_NAME))
    words = F.flatten(F.transform(full, lambda v: F.split(F.regexp_replace(v, f"^{_TITLES}", ""), " ")))
    named = found.withColumn("names", F.array_distinct(F.coalesce(words, none)))
    either = F.array_union("names", F.transform("names", F.upper))
    capitals = F.regexp_extract_all("text", F.lit(f"{ANY}|{_CAPITAL}"), F.lit(0))
    named = named.withColumn("alone", F.when(F.size("names") > 0, F.array_intersect(capitals, either)).otherwise(none))
    plain = F.when(F.size("alone") > 0, F.regexp_extract_all("text", F.concat(
        F.lit(r"(?<![\p{L}\d.@_/-])(?:"), F.lower(F.array_join("alone", "|")), F.lit(r")(?![\p{L}\d@_/-]|\.\w)")), F.lit(0)))
    named = named.withColumn("plain", F.transform(F.coalesce(plain, none), F.initcap))
    alone = F.array_except("alone", F.array_union("plain", F.transform("plain", F.upper)))
    named = named.withColumn("alone", F.when(F.size("alone") > 0, alone).otherwise(none))
    again = F.regexp_extract_all("text", _own_pattern(), F.lit(0))
    return named.withColumn("values", F.when(F.size("alone") > 0, again).otherwise(F.col("values")))


def link_names(places: DataFrame) -> DataFrame:
    """Add ``whole``, the value to find a surrogate for, and ``part`` (0 given name, 1 surname, null all of it).

    A given name or surname alone stands for the person last named in full with it in the same document,
    or else for the next one.
    """
    name = F.regexp_replace("value", f"^{_TITLES}", "")
    persons = places.withColumn("kind", _kind(F.col("value"))).withColumn("name", F.when(F.col("kind") == "person", name))
    full = F.when(F.col("name").contains(" "), F.col("name"))
    words = persons.filter("name is not null").select("id", "version", "place", full.alias("full"), F.posexplode(
        F.split("name", " ")).alias("part", "word"))
    same = Window.partitionBy("id", "version", F.lower("word")).orderBy("place", "part")
    named = F.when(F.col("full").isNotNull(), F.struct("full", "part"))
    before = F.last(named, True).over(same.rowsBetween(Window.unboundedPreceding, 0))
    # The next one is the last one before when read from the end.
    back = Window.partitionBy("id", "version", F.lower("word")).orderBy(F.desc("place"), F.desc("part"))
    after = F.last(named, True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    short = words.withColumn("person", F.coalesce(before, after)).filter("full is null and person is not null").select(
        F.col("id").alias("_id"), F.col("version").alias("_version"), F.col("place").alias("_place"), "person")
    here = persons["id"].eqNullSafe(short["_id"]) & (F.col("version") == F.col("_version")) & (F.col("place") == F.col("_place"))
    return persons.join(short, here, "left").select(
        *places.columns, F.coalesce("person.full", full, "value").alias("whole"), F.col("person.part").alias("part"))


def _as_written(value: Column, whole: Column, part: Column, surrogate: Column) -> Column:
    """The surrogate of a whole name in the form of one mention: its title, its part of the name, its capitals."""
    title = F.when(value == whole, "").otherwise(F.regexp_extract(value, f"^{_TITLES}", 0))
    name = F.when(part.isNull(), surrogate).otherwise(F.get(F.split(surrogate, " "), part))
    capitals = part.isNotNull() & (_from(value, title) == F.upper(_from(value, title)))
    return F.concat(title, F.when(capitals, F.upper(name)).otherwise(name))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: ``id``, ``text`` with surrogates, and ``entities`` (kind and surrogate, in order).

    Within a document "Anna", "Dr. Smith", "Smith" and "ANNA SMITH" follow the surrogate of "Anna Smith"; two
    full names stay two persons, also where they share a word. Null texts stay null, texts without personal
    data are unchanged. Rows that repeat an id and its text get the same answer. An empty table stays empty.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version"))
    # Written before it is exploded: Spark would search each text once more to leave out empty lists.
    found = stored(_with_values(rows).select("id", "version", "alone", "values"), "found-values")
    places = stored(found.select("id", "version", "alone", F.posexplode("values").alias("place", "value")).distinct(), "places")
    linked = stored(link_names(places), "linked-names")
    surrogates = stored(assign_surrogates(linked.select(F.col("whole").alias("value")), key), "surrogates")
    written = _as_written(F.col("value"), F.col("whole"), F.col("part"), F.col("surrogate"))
    entity = F.struct("place", "kind", written.alias("surrogate"))
    found = linked.join(surrogates.withColumnRenamed("value", "whole"), "whole").groupBy("id", "version").agg(
        F.array_sort(F.collect_list(entity)).alias("entities"), F.first("alone").alias("alone"))
    found = found.withColumnsRenamed({"id": "_id", "version": "_version"})
    joined = rows.join(found, rows["id"].eqNullSafe(found["_id"]) & (F.col("version") == F.col("_version")), "left")
    between = F.split("text", _own_pattern(), -1)
    text = F.array_join(F.zip_with(between, "entities", lambda a, b: F.concat(
        a, F.coalesce(b["surrogate"], F.lit("")))), "")
    none = F.array().cast("array<struct<kind: string, surrogate: string>>")
    return joined.select("id", F.when(F.col("entities").isNull(), F.col("text")).otherwise(text).alias("text"), F.coalesce(
        F.transform("entities", lambda e: F.struct(e["kind"], e["surrogate"])), none).alias("entities"))
