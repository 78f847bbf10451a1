"""Surrogates for personal data: keyed replacements of the same type and format.

E-mail and network addresses, phone, card and bank account numbers, access keys and titled names are found
by one regular expression and replaced. A replacement depends on the secret key and the
entity alone, so an entity gets the same one wherever it occurs (coreference), however it is
punctuated. Digits stay digits with their separators, network addresses stay valid, upper case
stays upper case, and a name keeps its title, script, length and ending, which carry gender.

Number, address and name replacements are one-to-one by construction: halves of a number, and
the letters of a name, are shifted by keyed hashes of each other. E-mail and
IPv6 addresses, bank accounts and access keys are replaced by hashes; a check over all entities of a corpus
looks for two that share a replacement and moves on to the next key schedule if it finds any.

Everything is built from Spark SQL functions; a text never leaves the JVM, and no text is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.verdicts import unused_name
from starfold.session import checkpoint_root

_LOCAL = r"[\p{L}\p{N}_%+\-]++"
#: The bounds on the parts of mailboxes and hosts keep a search from taking quadratic time or all the stack.
EMAIL = rf"{_LOCAL}(?:\.{_LOCAL}){{0,31}}+@(?:[A-Za-z0-9\-]+\.){{1,126}}[A-Za-z]{{2,}}"
SECRET = r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<!\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
#: Eight groups, or fewer around a double colon; addresses of hosts start with a group of four digits.
IPV6 = rf"(?:(?:{_GROUP}:){{7}}{_GROUP}|[0-9A-Fa-f]{{4}}(?::{_GROUP}){{0,5}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![\p{{L}}\p{{N}}:])"
#: Lengths of bank account numbers (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:[ \\-]?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
IBAN = rf"(?:{_ACCOUNTS})(?![\p{{L}}\p{{N}}])"
#: Numbers with a country code whose last eight digits are written in pairs.
PAIRED_PHONE = r"\+[0-9]{1,3}[ .\-]?(?:\(0\) ?)?[0-9]{1,3}(?:[ .\-][0-9]{2}){4}(?![0-9])"
PHONE = r"\+[0-9]{1,3}[ .\-]?(?:\([0-9]{1,4}\)[ .\-]?)?[0-9]{2,4}(?:[ .\-]?[0-9]{2,4}){1,3}(?![0-9])"
#: National numbers: three, three and four digits, or a leading zero and the usual groups after it.
_THREE_THREE_FOUR = r"(?:1[ .\-])?(?:\([0-9]{3}\)[ \-]?|[0-9]{3}[ .\-/])[0-9]{3}[ .\-][0-9]{4}"
_AFTER_ZERO = r"(?:[0-9]{3,4}[ .\-][0-9]{3,4}|[0-9]{3}[ .\-][0-9]{2}[ .\-][0-9]{2}|[0-9]{2}(?:[ .\-][0-9]{2}){3}|[0-9]{6,8})"
_LEADING_ZERO = rf"(?:\(0[1-9][0-9]{{0,3}}\) ?|0[1-9][0-9]{{0,3}}[ .\-/]){_AFTER_ZERO}|0[1-9][0-9]{{8,9}}"
LOCAL_PHONE = rf"(?<![0-9][.\-/])(?:{_THREE_THREE_FOUR}|{_LEADING_ZERO})(?![.\-]?[0-9]|\p{{L}})"
CARD = r"(?<![.\-])(?:[0-9]{4}([ \-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{4,5}|[0-9]{13,15}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\p{L}0-9\-])"
TITLES = "Mr Mrs Ms Miss Sir Madam Herr Frau Monsieur Madame Mademoiselle Señor Señora Señorita Господин Госпожа Κύριος Κυρία".split()
TITLES += "Mx Dr Prof Rev Doctor Professor Reverend Lord Lady Dame Captain Doktor Professorin Docteur Professeur Maître Mme Mlle".split()
TITLES += "Sr Sra Srta Don Doña Dra Doctora Profesor Profesora Доктор Профессор".split()
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_NAME_WORD = r"\p{Lu}\p{L}{1,50}+(?!\p{L})"
NAME = rf"{_TITLE} (?:{_TITLE} ){{0,9}}{_NAME_WORD}(?:[ \-]{_NAME_WORD}){{0,2}}"

#: Alternatives in order; the first that fits decides. Entities start only where no word or number goes on.
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join((EMAIL, SECRET, IPV6, ADDRESS, IBAN, PAIRED_PHONE, PHONE, CARD, LOCAL_PHONE, NAME))})"

#: Letters exchanged among themselves in names: vowels and consonants of each script.
LETTER_CLASSES = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõúùûü", "çñš", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)


def _number(key: str, part: Column, round_: str) -> Column:
    """A keyed non-negative number of 60 bits."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}/{round_}/"), part.cast("string")), 256), 1, 15), 16, 10).cast("long")


def _shifted(value: Column, by: Column, size: Column) -> Column:
    return (value + by % size) % size


def _exchanged(number: Column, low: Column, high: Column, key: str) -> Column:
    """A keyed one-to-one change of ``number`` below ``high * low``; the result always differs from the input.

    The lower part (below ``low``) moves by at least 1, the upper part twice by a hash of the lower one.
    """
    a, b = F.floor(number / low).cast("long"), number % low
    a = _shifted(a, _number(key, b, "1"), high)
    b = (b + 1 + _number(key, a, "2") % (low - 1)) % low
    a = _shifted(a, _number(key, b, "3"), high)
    return a * low + b


def _power(digits: Column) -> Column:
    return F.round(F.pow(F.lit(10.0), digits)).cast("long")


#: A digit, but not the zero of "+44 (0)20", which belongs to the spelling and not to the number.
_DIGIT = r"(?!(?<=\()0\))[0-9]"


def _with_digits(text: Column, digits: Column, replaced: str = _DIGIT) -> Column:
    """``text`` with its digits (or what ``replaced`` fits), one after another, taken from ``digits``."""
    parts = F.split(text, replaced, -1)
    return F.array_join(F.transform(parts, lambda part, i: F.concat(part, F.substring(digits, i + 1, F.lit(1)))), "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\(0\)|[^0-9]", "")


#: Country codes at the start of international numbers: those of one or two digits; all others have three.
CALLING_CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"


def _prefix_length(text: Column) -> Column:
    """How many leading digits of a number stay: its country code, or the prefix that replaces it within a country.

    What follows is the same in both spellings, and so is its replacement.
    """
    is_ = lambda pattern: text.rlike(rf"\A(?:{pattern})\z")
    return (
        F.when(F.startswith(text, F.lit("+")), F.length(F.regexp_extract(_digits(text), CALLING_CODE, 0)))
        .when(is_(_THREE_THREE_FOUR), F.length(_digits(text)) - 10)
        .when(is_(_LEADING_ZERO), F.lit(1))
        .otherwise(F.lit(0))
    )


def _new_digits(text: Column, key: str, kept: Column) -> Column:
    """``text`` with all digits but the first ``kept`` exchanged; up to 18 digits, longer numbers keep the rest."""
    digits = _digits(text)
    head, tail = F.substring(digits, F.lit(1), kept), F.substring(digits, kept + 1, F.lit(18))
    size = F.length(tail)
    low = _power(F.floor(size / 2))
    number = _exchanged(tail.cast("long"), low, _power(size - F.floor(size / 2)), f"{key}/{'digits'}")
    return _with_digits(text, F.concat(head, F.lpad(number.cast("string"), size, "0")))


def _new_address(text: Column, key: str) -> Column:
    octets = F.split(text, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o.cast("long"))
    new = _exchanged(number, F.lit(65536), F.lit(65536), f"{key}/address")
    return F.concat_ws(".", *(F.shiftright(new, s).bitwiseAND(F.lit(255).cast("long")).cast("string") for s in (24, 16, 8, 0)))


def _full_ipv6(text: Column) -> Column:
    """All eight groups of four lower-case digits."""
    sides = F.split(F.lower(text), "::", -1)
    groups = lambda i: F.filter(F.split(F.coalesce(F.get(sides, F.lit(i)), F.lit("")), ":"), lambda g: g != "")
    zeros = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), 8 - F.size(groups(0)) - F.size(groups(1))))
    return F.array_join(F.transform(F.concat(groups(0), zeros, groups(1)), lambda g: F.lpad(g, 4, "0")), ":")


def _new_ipv6(text: Column, key: str) -> Column:
    """An address in the range for documentation, in full."""
    digest = F.sha2(F.concat(F.lit(f"{key}/ipv6/"), _full_ipv6(text)), 256)
    new = F.concat_ws(":", F.lit("2001:db8"), *(F.substring(digest, 4 * i + 1, 4) for i in range(6)))
    return F.when(text.rlike("[A-F]"), F.upper(new)).otherwise(new)


def _new_iban(text: Column, key: str) -> Column:
    """The country stays; digits become other digits and letters other letters."""
    plain = F.regexp_replace(text, "[ \\-]", "")
    digests = F.concat(*(F.sha2(F.concat(F.lit(f"{key}/iban{i}/"), plain), 256) for i in (0, 1)))
    drawn = lambda i: F.conv(F.substring(digests, 3 * i + 1, F.lit(3)), 16, 10).cast("int")
    new = lambda c, i: F.when(i < 2, c).when(c.rlike("[0-9]"), (drawn(i) % 10).cast("string")).otherwise(F.char(65 + drawn(i) % 26))
    return _with_digits(text, F.array_join(F.transform(F.split(plain, ""), new), ""), "[A-Z0-9]")


def _same_case(text: Column, new: Column) -> Column:
    return F.when(text == F.upper(text), F.upper(new)).otherwise(new)


def _new_email(text: Column, key: str) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{key}/email/"), F.lower(text)), 256)
    return _same_case(text, F.concat(F.lit("user."), F.substring(digest, 1, 24), F.lit("@mail.example.net")))


def _new_secret(text: Column, key: str) -> Column:
    digests = F.concat(*(F.sha2(F.concat(F.lit(f"{key}/secret{i}/"), F.lower(text)), 256) for i in (0, 1)))
    return _same_case(text, F.substring(digests, F.lit(1), F.length(text)))


_LOWER = "".join(LETTER_CLASSES)
_UPPER = _LOWER.upper()
#: For every letter of ``_LOWER``: where its class starts there, and how many letters it has.
_CLASS_STARTS = [_LOWER.index(letters) for letters in LETTER_CLASSES for _ in letters]
_CLASS_SIZES = [len(letters) for letters in LETTER_CLASSES for _ in letters]


def _shifted_letter(letter: Column, number: Column) -> Column:
    """Another letter of the same class, ``number`` places on; letters of no class stay."""
    at = F.position(letter, F.lit(_LOWER))
    start, size = F.get(F.lit(_CLASS_STARTS), at - 1), F.get(F.lit(_CLASS_SIZES), at - 1)
    moved = start + (at - start + number % (size - 1)) % size + 1
    return F.when(at > 0, F.substring(F.lit(_LOWER), moved.cast("int"), F.lit(1))).otherwise(letter)


def _new_word(word: Column, key: str) -> Column:
    """A lower-case word with all letters but the last changed, one after another.

    How far a letter moves depends on all others, so pairs of names tell nothing about further
    names; each step can be undone, so different words stay different.
    """

    def step(w: Column, i: Column) -> Column:
        before, after = F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))
        return F.concat(before, _shifted_letter(F.substring(w, i, F.lit(1)), _number(key, F.concat(before, F.lit("_"), after), "name")), after)

    places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))), lambda i: i < F.length(word))
    return F.aggregate(places, word, step)


def _new_name(text: Column, key: str) -> Column:
    """Titles stay; each following word keeps its length, script, upper case and last letter."""

    def renamed(w: Column) -> Column:
        word = F.regexp_extract(w, r"\A\p{L}*", 0)
        new = _new_word(F.translate(word, _UPPER, _LOWER), key)
        cased = F.zip_with(F.split(word, ""), F.split(new, ""), lambda old, n: F.when(old == F.translate(old, _UPPER, _LOWER), n).otherwise(F.translate(n, _LOWER, _UPPER)))
        return F.concat(F.array_join(cased, ""), F.regexp_extract(w, r"[ \-]*\z", 0))

    words = F.split(text, "(?<=[ \\-])", -1)
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike(rf"\A{_TITLE} \z"), w).otherwise(renamed(w))), "")


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one text that matched ``ENTITY``."""
    is_ = lambda pattern: entity.rlike(rf"\A(?:{pattern})\z")
    return (
        F.when(F.contains(entity, F.lit("@")), _new_email(entity, key))
        .when(is_("[0-9a-f]{32,128}|[0-9A-F]{32,128}"), _new_secret(entity, key))
        .when(is_(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _new_address(entity, key))
        .when(F.contains(entity, F.lit(":")), _new_ipv6(entity, key))
        .when(is_(r"[+0-9(][^\p{L}]*"), _new_digits(entity, key, _prefix_length(entity)))
        .when(is_("[A-Z]{2}[0-9]{2}.*"), _new_iban(entity, key))
        .otherwise(_new_name(entity, key))
    )


def canonical(entity: Column) -> Column:
    """What makes two spellings one entity: digits without separators, addresses and keys in lower case."""
    is_number = entity.rlike(r"\A[+0-9(][0-9() .\-]*\z") & ~entity.rlike(r"\A[0-9]+(?:\.[0-9]+){3}\z")
    is_account = entity.rlike(r"\A[A-Z]{2}[0-9]{2}[A-Z0-9 \-]+\z")
    return (
        F.when(is_number, _digits(entity))
        .when(F.contains(entity, F.lit(":")), _full_ipv6(entity))
        .when(is_account, F.regexp_replace(entity, r"[ \-]", ""))
        .otherwise(F.lower(entity))
    )


def colliding(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    """(surrogate, n): replacements that two or more different entities of ``docs`` share."""
    text = F.col(text_col).cast("string")
    hashed = rf"(?<![\p{{L}}\p{{N}}])(?:{EMAIL}|{SECRET}|{IPV6}|{IBAN})"
    hashed = docs.where(F.contains(text, F.lit("@")) | text.rlike("[0-9A-Fa-f]{32}|[0-9A-Fa-f]:[0-9A-Fa-f:]|[A-Z]{2}[0-9]{2}[ \\-]?[A-Z0-9]{4}")).select(F.explode(F.regexp_extract_all(text, F.lit(hashed), 0)).alias("entity"))
    distinct = hashed.select(canonical(F.col("entity")).alias("entity")).distinct()
    return distinct.groupBy(surrogate(F.col("entity"), key).alias("surrogate")).agg(F.count("*").alias("n")).where("n > 1")


def safe_key(docs: DataFrame, text_col: str, key: str) -> str:
    """``key``, or the first of its successors under which no two entities of ``docs`` share a replacement."""
    for attempt in range(10):
        candidate = key if attempt == 0 else f"{key}#{attempt}"
        if colliding(docs, text_col, candidate).isEmpty():
            return candidate
    raise RuntimeError("replacements keep colliding; the corpus holds more entities than the replacements can tell apart")


def entities(text: Column) -> Column:
    """All entities of a text in order. Texts without digits, at signs and titles are not searched."""
    possible = F.contains(text, F.lit("@")) | text.rlike("[0-9]")
    for title in TITLES:
        possible |= F.contains(text, F.lit(title))
    return F.when(possible, F.regexp_extract_all(text, F.lit(ENTITY), 0))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with the entities in ``text_col`` replaced; other columns are unchanged.

    ``key`` is a secret: without it replacements cannot be recomputed. ``count_col``, if given,
    receives the number of entities of each text. Null and empty texts stay as they are, texts
    without entities are returned unchanged, repeated rows are treated alike, and an empty table stays empty.
    """
    checkpoint_root(docs.sparkSession)
    key = safe_key(docs, text_col, key)
    held = unused_name(docs, "_entities")
    text, found = F.col(text_col).cast("string"), F.col(held)
    new = F.transform(found, lambda entity: surrogate(entity, key))
    joined = F.zip_with(F.split(text, ENTITY, -1), new, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
    columns = {text_col: F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(text)}
    if count_col:
        columns[count_col] = F.greatest(F.size(found), F.lit(0))
    return docs.withColumn(held, entities(text)).withColumns(columns).drop(held)
