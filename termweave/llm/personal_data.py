"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Patterns are written so that matching takes time in proportion to the text: runs are
possessive, and a run is tried from its start only (or from the end of the match
before), which finds the same leftmost matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.columns import let

_LOCAL = "[A-Za-z0-9._%+-]"
#: Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
# An account ends where its country's length is reached, whatever follows; only others run to the end of the capitals and digits.
_ACCOUNT = "|".join([*(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                       for length, countries in ACCOUNT_LENGTHS.items()),
                     r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"])
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: Kinds that need no support from the words before them.
BASE = ("email", "ip", "card", "phone")
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
#: Words that raise a span's score by CONTEXT_WEIGHT when they stand shortly before it.
CONTEXT = {
    "email": r"mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|visa|credit|karte|tarjeta|carte",
    "phone": r"phone|call|tel|mobile", "iban": r"iban|account|konto|cuenta|compte", "ssn": r"\bssn\b|social security",
}
CONTEXT_WEIGHT = 0.3
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5
_STRIDE = 64


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def value(i: Column) -> Column:
        d = F.ascii(F.substr(digits, F.length(digits) - i, F.lit(1))) - 48
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + value(i)) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number (country, check digits, rest) leaves 1 when divided by 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(left: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code < 58, left * 10 + code - 48).otherwise(left * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(_digits(match), lambda d: F.when(F.length(d).between(14, 19), luhn_valid(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return let(F.replace(match, F.lit(" "), F.lit("")),
                   lambda a: F.when(F.length(a).between(15, 34), mod97_valid(a)).otherwise(False))
    return F.lit(True)


def _starts(lengths: Column) -> Column:
    """For each element the sum of those before it, in strides to keep the work near linear."""
    strides = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _STRIDE).cast("int"))
    total = lambda part: F.aggregate(part, F.lit(0), lambda s, n: s + n)
    sums = F.transform(strides, lambda k: total(F.slice(lengths, k * _STRIDE + 1, _STRIDE)))
    before = F.aggregate(sums, F.array(F.lit(0)), lambda all_, s: F.concat(all_, F.array(F.element_at(all_, -1) + s)))
    return let(before, lambda b: F.transform(lengths, lambda _, i: F.get(b, F.floor(i / _STRIDE).cast("int")) + total(
        F.slice(lengths, (F.floor(i / _STRIDE) * _STRIDE + 1).cast("int"), i % _STRIDE))))


def spans_of(kind: str, text: Column) -> Column:
    """Spans of one kind as structs of start, end (code points, end exclusive), kind and score."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    rank = list(PATTERNS).index(kind)

    def placed(found: Column, between: Column) -> Column:
        steps = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(between, i)))

        def span(at: Column, i: Column) -> Column:
            match, lead = F.get(found, i), F.get(between, i)
            near = F.lower(F.right(lead, F.lit(CONTEXT_CHARS))).rlike(CONTEXT[kind])
            start = at + F.length(lead)
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(match)).alias("end"),
                F.lit(kind).alias("kind"),
                F.when(_confirmed(kind, match), F.least(F.lit(1.0), F.lit(SCORES[kind]) + F.when(near, CONTEXT_WEIGHT)
                                                        .otherwise(0.0))).otherwise(0.0).alias("score"))
        return F.filter(let(steps, lambda s: F.transform(_starts(s), span)), lambda s: s["score"] >= LEAST_SCORE)

    return let(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), 0), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, PATTERNS[kind], -1), lambda between: placed(found, between))).otherwise(none))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: personal data in the whole text, by start, then by kind in the order of PATTERNS.

    Spans of one kind do not overlap; spans of different kinds may.  A proposed span
    whose checksum or digit count fails is dropped.  Null and empty texts have none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("spans", F.sort_array(F.concat(*(spans_of(kind, whole) for kind in PATTERNS))))
