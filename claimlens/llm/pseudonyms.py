"""Keyed pseudonyms for personal data, each in the format of the value that it replaces.

Numbers and dates pass through a keyed Feistel permutation of all values of their format. Equal
values therefore get equal pseudonyms in every document, different ones stay different, and the
holder of the key can turn them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Kinds in the order in which they are tried at each place of a text.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])(?:1[89]|2[01])[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9]|-[0-9])",
    "phone": r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
}
_ANY = "|".join(PATTERNS.values())
#: 400 years from 1800-01-01 have 146,097 = 189 x 773 days.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)


def _permuted(key: Column, kind: Column, a: Column, a_size: Column, b: Column, b_size: Column) -> Column:
    """Struct of a and b after the keyed rounds; a permutation of all pairs below the two sizes."""

    def noise(side: Column, number: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", key, kind, a_size, number, side), 256), 1, 15), 16, 10).cast("long")

    def swap(state: Column, number: Column) -> Column:
        odd = number % 2 == 1
        changed = (F.when(odd, state["a"]).otherwise(state["b"]) + noise(F.when(odd, state["b"]).otherwise(state["a"]), number)) % F.when(odd, a_size).otherwise(b_size)
        return F.struct(F.when(odd, changed).otherwise(state["a"]).alias("a"), F.when(odd, state["b"]).otherwise(changed).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(a.cast("long").alias("a"), b.cast("long").alias("b")), swap)


def _luhn(digits: Column) -> Column:
    """The check digit for all digits of a card number but its last."""
    values = F.transform(F.reverse(F.filter(F.split(digits, ""), lambda x: x != "")), lambda x, i: x.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    return (F.lit(10) - F.aggregate(values, F.lit(0), lambda total, x: total + x % 10 + F.floor(x / 10).cast("int")) % 10) % 10


def _refilled(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced, from the right, and everything else kept."""
    characters = F.filter(F.split(value, ""), lambda x: x != "")
    spare = F.char_length(F.regexp_replace(value, "[^0-9]", "")) - F.char_length(digits)
    before = lambda i: F.char_length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^0-9]", "")) - spare
    return F.array_join(F.transform(characters, lambda c, i: F.when(c.rlike("[0-9]") & (before(i) >= 0), F.substring(digits, before(i) + 1, F.lit(1))).otherwise(c)), "")


def _card_numbers(value: Column) -> Column:
    """Parts of `value` between separators with 13 digits or more and a valid check digit.

    Each has what comes before and after it. The first and longest comes first.
    """
    groups = F.split(value, "[ -]")
    length = lambda first, count: F.char_length(F.array_join(F.slice(groups, first, count), " "))

    def part(first: Column, last: Column) -> Column:
        start = F.when(first == 1, 0).otherwise(length(F.lit(1), first - 1) + 1)
        size = length(first, last - first + 1)
        return F.struct(F.substring(value, F.lit(1), start).alias("before"), F.substring(value, start + 1, size).alias("number"), F.substring(value, start + size + 1, F.char_length(value)).alias("after"))

    def valid(x: Column) -> Column:
        digits = F.regexp_replace(x["number"], "[^0-9]", "")
        return (F.char_length(digits) >= 13) & (_luhn(F.substring(digits, F.lit(1), F.char_length(digits) - 1)) == F.substring(digits, -1, 1).cast("int"))

    count = F.size(groups)
    parts = F.transform(F.sequence(F.lit(1), count), lambda first: F.transform(F.sequence(count, first, F.lit(-1)), lambda last: part(first, last)))
    return F.filter(F.flatten(parts), valid)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by PATTERNS; null if the value isn't valid after all."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    secret = F.lit(key)
    number = lambda text: text.cast("long")
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")

    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    ip = _permuted(secret, F.lit("ip"), octets[0] * 256 + octets[1], F.lit(65536), octets[2] * 256 + octets[3], F.lit(65536))
    ip_text = F.concat_ws(".", F.floor(ip["a"] / 256), ip["a"] % 256, F.floor(ip["b"] / 256), ip["b"] % 256)

    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date"))
    date = _permuted(secret, F.lit("date"), F.floor(day / _DAYS[1]), F.lit(_DAYS[0]), day % _DAYS[1], F.lit(_DAYS[1]))
    date_text = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), (date["a"] * _DAYS[1] + date["b"]).cast("int")), "yyyy-MM-dd")

    local = F.substring(digits, -10, 10)
    area, line = number(F.substring(local, 1, 3)), number(F.substring(local, 4, 7))
    # Codes from 200 are in use, and those below are not; each kind is permuted by itself.
    area_from, line_from = F.when(area < 200, 0).otherwise(200), F.when(line < 2_000_000, 0).otherwise(2_000_000)
    phone = _permuted(secret, F.lit("phone"), area - area_from, F.when(area < 200, 200).otherwise(800), line - line_from, F.when(line < 2_000_000, 2_000_000).otherwise(8_000_000))
    phone_text = _refilled(value, F.concat(F.lpad((phone["a"] + area_from).cast("string"), 3, "0"), F.lpad((phone["b"] + line_from).cast("string"), 7, "0")))

    def card_text(card_number: Column) -> Column:
        digits = F.regexp_replace(card_number, "[^0-9]", "")
        body = F.substring(digits, F.lit(1), F.char_length(digits) - 1)
        left = F.floor(F.char_length(body) / 2).cast("int")
        right = F.char_length(body) - left
        card = _permuted(secret, F.lit("card"), number(F.substring(body, F.lit(1), left)), power(left), number(F.substring(body, left + 1, right)), power(right))
        renewed = F.concat(F.lpad(card["a"].cast("string"), left, "0"), F.lpad(card["b"].cast("string"), right, "0"))
        return _refilled(card_number, F.concat(renewed, _luhn(renewed).cast("string")))

    card = F.get(F.transform(F.slice(_card_numbers(value), 1, 1), lambda x: F.concat(x["before"], card_text(x["number"]), x["after"])), F.lit(0))

    name = F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws("|", secret, F.lit("email"), F.lower(value)), 256), 1, 16))
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(value.contains("@"), F.concat(name, F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole("ip"), ip_text)
        .when(whole("date"), date_text)
        .when(whole("phone"), phone_text)
        .otherwise(card)
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every document by keyed pseudonyms.

    Finds e-mail addresses, IPv4 addresses, dates (ISO, 1800 to 2199), North American phone numbers
    and payment card numbers with a valid check digit, also beside other short numbers. Reads doc_id and text. Returns doc_id, text
    and n_replaced, with a row for each row of `documents`. An e-mail address keeps its domain, and
    a keyed digest replaces the name. A null text stays null, and texts without such data stay as
    they are. Other columns are left out.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    renewed = F.transform("found", lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))
    parts = F.zip_with("gaps", "renewed", lambda gap, x: F.concat(gap, F.coalesce(x["new"], x["old"], F.lit(""))))
    present = F.col("found").isNotNull()
    return (
        documents.select("doc_id", "text", F.when(text.rlike(_ANY), found).alias("found"))
        .select("doc_id", "text", "found", F.when(present, F.split(text, _ANY, -1)).alias("gaps"), F.when(present, renewed).alias("renewed"))
        .select(
            "doc_id",
            F.when(present, F.array_join(parts, "")).otherwise(text).alias("text"),
            F.coalesce(F.size(F.filter("renewed", lambda x: x["new"].isNotNull())), F.lit(0)).alias("n_replaced"),
        )
    )
