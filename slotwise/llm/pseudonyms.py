"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value that passes its check (Luhn, mod 97, calendar, octets, digit counts)
is permuted within its own format by a keyed Feistel network: a card number
becomes another valid card number with the same separators. The permutation
depends on the key and the value alone, so equal values stay equal in every
document, different ones stay different, and no table of them is kept.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Repetitions are possessive: others are matched recursively, and a very long value would exhaust the stack.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d)(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
#: Characters of an IBAN by country, so that a word or number behind it isn't taken for a part of it.
IBAN_LENGTHS = {15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
                22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
                26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
                30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![\p{L}\p{N}])(?:"
        + "|".join(rf"(?:{c.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}(?![\p{{L}}\p{{N}}])" for n, c in IBAN_LENGTHS.items())
        + r"|[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}]))")
#: The usual groupings of card numbers, by their number of groups; the likelier first.
CARD_GROUPS = ((1, r"\d{13,19}"), (4, r"\d{4}(?:[ -]\d{4}){3}"), (3, r"\d{4}[ -]\d{6}[ -]\d{4,5}"),
               (5, r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}"))
#: Not where nothing but card numbers follows.
NO_CARD = r"(?!(?<!\d)(?:(?:\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3}(?!\d))?)(?!\d)[ -]?)++(?!\d))"
PHONE = (rf"\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:[ .-]?{NO_CARD}\d{{2,4}}){{1,4}}(?!\d)"
         r"|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])")
#: A whole row of numbers, up to the next value of another kind; ``_cards`` finds the card numbers in it.
CARD = rf"(?<!\d)(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{IPV4}|{DATE}|{SOCIAL}|{PHONE})\d++)*+"
#: A card number in any grouping: alone, or with one other number behind, before or on both sides of it.
ANY_GROUPS = r"(\d(?:[ -]?\d){12,18})"
BESIDE = (rf"^(){ANY_GROUPS}([ -]?)$", rf"^(){ANY_GROUPS}([ -]\d+[ -]?)$", rf"^(\d+[ -]){ANY_GROUPS}([ -]?)$",
          rf"^(\d+[ -]){ANY_GROUPS}([ -]\d+[ -]?)$")
#: Tried in this order wherever a value may start.
PATTERN = "|".join((EMAIL, IPV4, DATE, SOCIAL, IBAN, PHONE, CARD))

DATE_FORMATS = ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d\d\.", "dd.MM.yyyy"), (r"^\d\d/", "MM/dd/yyyy"))
#: Read so if the first number can't be a month.
DAY_FIRST = "dd/MM/yyyy"
#: Days from 1900-01-01 to 2099-12-31, as a product for the two halves of the network.
DAYS = (4297, 17)


def _keyed(key: str, kind: str, *parts: Column) -> Column:
    """Hex digest that only the key's holder can compute."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts)), 256)
    return F.sha2(F.concat(F.lit(key), inner), 256)


def _permute(key: str, kind: str, left: Column, right: Column, a: Column, b: Column) -> Column:
    """Feistel permutation of the pairs (left < a, right < b): a struct of l and r."""

    def mixed(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        other, size = F.when(even, state["r"]).otherwise(state["l"]), F.when(even, a).otherwise(b)
        digest = F.conv(F.substring(_keyed(key, kind, i, other, a, b), 1, 12), 16, 10).cast("long")
        moved = (F.when(even, state["l"]).otherwise(state["r"]) + digest) % size
        return F.struct(F.when(even, moved).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise(moved).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, mixed)


def _then(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` needs it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _permute_digits(key: str, kind: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 20)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = [F.rpad(F.lit("1"), n + 1, "0").cast("long") for n in (half, rest)]
    return _then(_permute(key, kind, F.left(digits, half), F.right(digits, rest), *size),
                 lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _fill(form: Column, characters: Column, kind: str = "[0-9]") -> Column:
    """``form`` with its digits (or what else ``kind`` matches) replaced by ``characters`` one by one."""
    step = lambda s, c: F.when(c.rlike(kind), F.struct(
        F.concat(s["out"], F.substr(characters, s["n"], F.lit(1))).alias("out"), (s["n"] + 1).alias("n"))).otherwise(
        F.struct(F.concat(s["out"], c).alias("out"), s["n"].alias("n")))
    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("n")), step, lambda s: s["out"])


def _luhn(digits: Column) -> Column:
    """Weighted digit sum, modulo 10, of digits that end in a check digit."""
    weighted = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weighted), F.lit(0), lambda s, x: s + x) % 10


def _mod97(text: Column) -> Column:
    """Remainder of an IBAN with its first four characters moved to the end; letters count as 10 to 35."""
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(text, ""), F.lit(0),
                       lambda s, c: (s * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _card(key: str, m: Column) -> Column:
    digits = _digits(m)
    payload = _permute_digits(key, "card", F.left(digits, F.length(digits) - 1))
    return _then(payload, lambda p: _fill(m, F.concat(p, ((10 - _luhn(F.concat(p, F.lit("0")))) % 10).cast("string"))))


def _cards(key: str, row: Column) -> Column:
    """A row of numbers with its card numbers replaced: first those in a usual grouping, then others between them."""

    def usual(groups: Column) -> Column:
        """Card numbers in a usual grouping that don't overlap: first group, group after the last, text."""
        def at(i: Column) -> Column:
            texts = [(n, form, F.array_join(F.slice(groups, i + 1, F.lit(n)), "")) for n, form in CARD_GROUPS]
            options = F.array(*(F.struct(i.alias("at"), (i + n).alias("after"), F.when(t.rlike(rf"^{form}[ -]?$"), t).alias("text"))
                                for n, form, t in texts))
            valid = F.filter(options, lambda x: F.when(x["text"].isNotNull(), _luhn(_digits(x["text"])) == 0))
            return F.when(groups[i].rlike(r"^(?:\d{4}|\d{13,19})(?!\d)"), F.try_element_at(valid, F.lit(1)))

        found = F.filter(F.transform(F.sequence(F.lit(0), F.size(groups) - 1), at), lambda x: x.isNotNull())
        start = F.struct(F.array().cast("array<struct<at: int, after: int, text: string>>").alias("kept"), F.lit(0).alias("next"))
        step = lambda s, x: F.when(x["at"] >= s["next"], F.struct(
            F.concat(s["kept"], F.array(x)).alias("kept"), x["after"].alias("next"))).otherwise(s)
        return F.aggregate(found, start, step, lambda s: s["kept"])

    def between(text: Column) -> Column:
        """Numbers without a card number in a usual grouping."""
        parts = F.array(*(F.struct(*(F.regexp_extract(text, form, n).alias(name) for n, name in enumerate(("before", "card", "behind"), 1)))
                          for form in BESIDE))
        valid = F.filter(parts, lambda x: F.when(x["card"] != "", _luhn(_digits(x["card"])) == 0))
        return F.coalesce(_then(F.try_element_at(valid, F.lit(1)), lambda x: F.concat(x["before"], _card(key, x["card"]), x["behind"])), text)

    def replaced(groups: Column, cards: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), F.transform(cards, lambda x: x["after"]))
        starts = F.concat(F.transform(cards, lambda x: x["at"]), F.array(F.size(groups)))
        gaps = F.zip_with(ends, starts, lambda a, b: between(F.array_join(F.slice(groups, a + 1, b - a), "")))
        new = F.transform(cards, lambda x: _card(key, x["text"]))
        return F.array_join(F.zip_with(gaps, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    return _then(F.regexp_extract_all(row, F.lit(r"\d+[ -]?"), F.lit(0)),
                 lambda groups: _then(usual(groups), lambda cards: replaced(groups, cards)))


def _phone(key: str, m: Column) -> Column:
    country = F.regexp_extract(m, r"^\+\d{1,3}(?=[ .(-])|^\+\d\d", 0)
    number = F.substr(m, F.length(country) + 1)
    return F.when(F.length(_digits(m)).between(8, 15),
                  F.concat(country, _fill(number, _permute_digits(key, "phone", _digits(number)))))


def _social(key: str, m: Column) -> Column:
    """Area (1 to 899 without 666), group and serial number are numbered without their gaps."""
    area, group, serial = (F.substring(m, *at).cast("int") for at in ((1, 3), (5, 2), (8, 4)))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    back = lambda p: F.format_string("%03d-%02d-%04d", _area(F.floor(p["l"] / 99)), p["l"] % 99 + 1, p["r"] + 1)
    return _then(_permute(key, "social", place, serial - 1, F.lit(898 * 99), F.lit(9999)), back)


def _area(place: Column) -> Column:
    return place + F.when(place >= 665, 2).otherwise(1)


def _address(key: str, m: Column) -> Column:
    octet = F.split(m, r"\.")
    half = lambda i: octet[i].cast("int") * 256 + octet[i + 1].cast("int")
    return _then(_permute(key, "ip", half(0), half(2), F.lit(65536), F.lit(65536)), lambda p: F.concat_ws(
        ".", *(part.cast("string") for x in (p["l"], p["r"]) for part in (F.floor(x / 256), x % 256))))


def _date(key: str, m: Column, form: str) -> Column:
    first = F.lit("1900-01-01").cast("date")
    days = F.datediff(F.try_to_timestamp(m, F.lit(form)).cast("date"), first)
    moved = lambda d: _then(_permute(key, "date", F.floor(d / DAYS[1]), d % DAYS[1], *map(F.lit, DAYS)),
                            lambda p: (p["l"] * DAYS[1] + p["r"]).cast("int"))
    new = moved
    if form == DAY_FIRST:
        # moved on until it can't be read as month first either: else it could equal another date's pseudonym
        new = lambda d: F.aggregate(F.sequence(F.lit(1), F.lit(60)), moved(d), lambda s, _: F.when(
            F.day(F.date_add(first, s)) > 12, s).otherwise(moved(s)))
    return _then(days, lambda d: F.when(d.isNotNull(), F.date_format(F.date_add(first, new(d)), form)))


def _iban(key: str, m: Column) -> Column:
    plain = F.replace(m, F.lit(" "), F.lit(""))
    country, account = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
    new = lambda a: F.concat(country, F.lpad((98 - _mod97(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a)
    numbers = _digits(account)
    return F.when((_mod97(F.concat(account, F.left(plain, F.lit(4)))) == 1) & F.length(numbers).between(2, 20),
                  _then(_fill(account, _permute_digits(key, "iban", numbers)), lambda a: _fill(m, new(a), "[A-Z0-9]")))


def _email(key: str, m: Column) -> Column:
    return F.concat(F.lit("user."), F.left(_keyed(key, "email", F.lower(m)), F.lit(16)), F.lit("@example.invalid"))


def _whole(pattern: str) -> str:
    return f"^(?:{pattern})$"


def pseudonym(key: str, value: Column) -> Column:
    """Pseudonym of one value that ``PATTERN`` matched; the value itself if it fails its check."""
    found = F.when(value.contains("@"), _email(key, value)).when(value.rlike(_whole(IPV4)), _address(key, value))
    for start, form in DATE_FORMATS:
        new = _date(key, value, form)
        found = found.when(value.rlike(_whole(DATE)) & value.rlike(start),
                           F.coalesce(new, _date(key, value, DAY_FIRST)) if "/" in form else new)
    found = (found.when(value.rlike(_whole(SOCIAL)), _social(key, value)).when(value.rlike("^[A-Z]"), _iban(key, value))
             .when(value.rlike(_whole(PHONE)), _phone(key, value)).otherwise(_cards(key, value)))
    return F.coalesce(found, value)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal values in ``text`` replaced; all rows and other columns stay as they are.

    E-mail addresses, IPv4 addresses, dates, social security numbers, IBANs,
    phone and payment card numbers are replaced. Numbers that fail their check,
    and null and empty texts, stay unchanged. If there is a column n_chars, it
    is set to the length of the new text.
    """
    text = F.col("text")
    found = F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), lambda m: pseudonym(key, m))
    between = F.split(text, PATTERN, -1)
    new = F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    out = documents.withColumn("text", F.when(text.rlike("[0-9@]"), new).otherwise(text))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out
