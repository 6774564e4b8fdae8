"""Format-preserving pseudonyms for private data in texts.

Validated numbers and dates are permuted within their own format by a keyed
Feistel network: a card number becomes another valid card number, a date
another date.  The permutation depends on the key and the value only, so
equal values stay linked across documents, and different ones stay different.
E-mail names and secrets have no numeric format and get a keyed digest.

Everything is built from Spark's own functions.  A text without a match comes
back as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Card numbers as they are usually written.  A group of three behind four groups
# of four belongs to the longest ones, or is a security code.
_CARD = (r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![\p{L}\d/]|-\d))?|\d{4}[ -]\d{6}[ -]\d{4,5})"
         r"(?![\p{L}\d]|-\d)")
# In order of precedence where several kinds begin at one place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?=[a-f]*\d)[0-9a-f]{32,64}(?![\p{L}\p{N}])",
    "date": r"(?<![\p{L}\d./-])(?:\d{4}-\d\d-\d\d|\d\d([./])\d\d\1\d{4})(?![\p{L}\d]|[./-]\d)",
    "ip": rf"(?<![\p{{L}}\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\d]|\.\d)",
    "social": r"(?<![\p{L}\d-])\d{3}-\d\d-\d{4}(?![\p{L}\d]|-\d)",
    "phone": r"(?<![\p{L}\d+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\d]|-\d)",
    # Digits in other groups count too, unless a usual number begins among them.
    "card": rf"(?<![\p{{L}}\d-])(?:{_CARD}|(?!(?:\d++[ -]){{1,18}}?{_CARD})"
            r"\d(?:[ -]?\d){12,18}(?![\p{L}\d]|-\d))",
}
ANY = "|".join(PATTERNS.values())
# Every kind has one of these characters; most texts have none.
HINT = "[0-9@]"


def _number(kind: str, key: str, *parts: Column) -> Column:
    """A keyed number below 2**60 that depends on all ``parts``."""
    text = F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column,
             kind: str, key: str) -> Column:
    """Feistel network over pairs below (``left_size``, ``right_size``).

    Returns a struct with the new ``a`` (left) and ``b`` (right).  Every round
    adds a keyed number made from one half to the other half.
    """
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"),
                     left_size.cast("long").alias("m"), right_size.cast("long").alias("n"))

    def step(s: Column, i: Column) -> Column:
        return F.struct(s["b"].alias("a"),
                        F.pmod(s["a"] + F.pmod(_number(kind, key, i, s["b"]), s["m"]), s["m"]).alias("b"),
                        s["n"].alias("m"), s["m"].alias("n"))

    # The halves change places each round; an even number of rounds restores them.
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """Another string of as many digits (18 at most)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = F.pow(F.lit(10.0), half), F.pow(F.lit(10.0), rest)
    new = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), *size, kind, key)
    return F.transform(F.array(new), lambda s: F.concat(
        F.lpad(s["a"].cast("string"), half, F.lit("0")),
        F.lpad(s["b"].cast("string"), rest, F.lit("0"))))[0]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum; every second digit from the right counts double."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda s, x: s + x)


def _in_format(original: Column, digits: Column) -> Column:
    """``original`` with its digits replaced in order."""
    filled = F.aggregate(
        F.split(original, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next"), digits.alias("digits")),
        lambda s, c: F.when(c.between("0", "9"), F.struct(
            F.concat(s["text"], F.substr(s["digits"], s["next"], F.lit(1))).alias("text"),
            (s["next"] + 1).alias("next"), s["digits"].alias("digits"))).otherwise(F.struct(
                F.concat(s["text"], c).alias("text"), s["next"].alias("next"), s["digits"].alias("digits"))),
        lambda s: s["text"])
    return filled


def _card(value: Column, key: str) -> Column:
    """Body permuted, check digit made anew; other long numbers stay.

    Where the first 16 of 19 grouped digits are a card number, the rest is its
    security code and stays.
    """
    def renewed(card: Column) -> Column:
        digits = F.regexp_replace(card, r"\D", "")
        body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), "card", key)
        new = F.transform(F.array(body), lambda b: F.concat(
            b, F.pmod(10 - _luhn_sum(F.concat(b, F.lit("0"))) % 10, F.lit(10)).cast("string")))[0]
        return F.when(_luhn_sum(digits) % 10 == 0, _in_format(card, new)).otherwise(card)

    first = F.substring(value, 1, 19)
    with_code = (value.rlike(r"^\d{4}(?:[ -]\d{4}){3}[ -]\d{3}$")
                 & (_luhn_sum(F.regexp_replace(first, r"\D", "")) % 10 == 0))
    return F.transform(F.array(F.when(with_code, first).otherwise(value)), lambda card: F.concat(
        renewed(card), F.substr(value, F.length(card) + 1)))[0]


def _phone(value: Column, digits: Column, key: str) -> Column:
    """The last ten digits permuted, a country code before them kept."""
    code = F.length(digits) - 10
    return _in_format(value, F.concat(F.substr(digits, F.lit(1), code),
                                      _permuted_digits(F.substr(digits, code + 1), "phone", key)))


def _ip(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    part = [octets[i].cast("long") for i in range(4)]
    new = permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), "ip", key)
    return F.transform(F.array(new), lambda s: F.concat_ws(
        ".", *[x.cast("string") for half in (s["a"], s["b"])
               for x in (F.shiftright(half, 8), half.bitwiseAND(F.lit(255)))]))[0]


def _date(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099, written alike.

    Years and days of a common year form the pair that is permuted; a 29
    February moves among the leap years.  What is no calendar day stays.
    ``dd.mm.yyyy`` and ``dd/mm/yyyy`` (or ``mm/dd/yyyy``, where only that is a
    day) are read in this order.
    """
    def moved(day: Column) -> Column:
        year, leap = F.year(day), (F.month(day) == 2) & (F.dayofmonth(day) == 29)
        common = F.dayofyear(F.make_date(F.lit(2001), F.month(day), F.dayofmonth(day)))
        new = permuted(year - 1900, common - 1, F.lit(200), F.lit(365), "date", key)
        plain = F.transform(F.array(new), lambda s: F.transform(
            F.array(F.date_add(F.lit("2001-01-01").cast("date"), s["b"].cast("int"))),
            lambda d: F.make_date((s["a"] + 1900).cast("int"), F.month(d), F.dayofmonth(d)))[0])[0]
        shift = F.pmod((year - 1904) / 4 + _number("leap", key, F.lit(0)) % 49, F.lit(49)).cast("int")
        return F.when(~year.between(1900, 2099), F.lit(None)).when(
            leap, F.make_date(1904 + 4 * shift, F.lit(2), F.lit(29))).otherwise(plain)

    out = value
    for style in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.try_to_timestamp(value, F.lit(style)).cast("date")
        out = F.coalesce(F.date_format(moved(day), style), out)
    return out


def _pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    digest = F.sha2(F.concat_ws("|", F.lit(key), value), 256)
    kind = {k: value.rlike(f"^(?:{p})$") for k, p in PATTERNS.items()}
    return (F.when(kind["email"], F.concat(F.lit("user"), F.substring(digest, 1, 12), F.lit("@"),
                                           F.substring_index(value, "@", -1)))
            .when(kind["secret"], F.substr(digest, F.lit(1), F.length(value)))
            .when(kind["date"], _date(value, key))
            .when(kind["ip"], _ip(value, key))
            .when(kind["social"], _in_format(value, _permuted_digits(digits, "social", key)))
            .when(kind["phone"], _phone(value, digits, key))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace private data in every text.

    Returns one row per input row: ``doc_id``, ``text`` and ``replaced``, the
    number of values that changed.  Whoever has ``key`` can undo the numbers
    and dates, so keep it secret.  Null texts come back empty.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")) \
        .withColumn("found", F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
                    .otherwise(F.array().cast("array<string>")))
    new = found.withColumn("new", F.transform("found", lambda v: _pseudonym(v, key)))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(
        between, "new", lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return new.select("doc_id", F.when(F.size("found") == 0, F.col("text")).otherwise(joined).alias("text"),
                      F.when(F.size("found") == 0, 0).otherwise(changed).alias("replaced"))
