"""Find and redact personal data with built-in Spark functions only.

E-mail addresses, IP addresses, card numbers and international phone numbers
have strict formats and are found by them alone.  Looser patterns propose more
spans, which may overlap; boosted trees judge these by format and context, and
those above a calibrated threshold count too.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmacdm.llm.trees import as_column, boost, value

#: Kind, pattern, and a plain string or pattern without which the text cannot have a match.
STRICT = (
    ("email", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
)
# A full stop or hyphen is the border of a number unless it stands between digits.
_FROM = r"(?<![0-9A-Za-z+])(?<![0-9][.-])"
_TO = r"(?![0-9A-Za-z]|[.-][0-9])"
#: Patterns that propose spans for the trees to judge.
PROPOSALS = (
    ("phone", _FROM + r"\(?[0-9]{2,4}(?:\)[\x20.-]?|[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}" + _TO, r"[0-9][)\x20./-][\x20.-]?[0-9]{3}"),
    ("phone", _FROM + r"[0-9]{2}(?:[\x20.-][0-9]{2}){4}" + _TO, r"[0-9]{2}[\x20.-][0-9]{2}[\x20.-][0-9]{2}"),
    ("phone", _FROM + r"(?:\(0[0-9]{1,4}\)[\x20/-]?|0[0-9]{1,4}[\x20/-])[0-9]{5,8}" + _TO, r"[0-9]{5}"),
    ("phone", _FROM + r"[0-9]{9,12}" + _TO, r"[0-9]{9}"),
    ("identity", _FROM + r"[0-9]{3}([\x20-]?)[0-9]{2}\1[0-9]{4}" + _TO, r"[0-9]{3}[\x20-]?[0-9]{2}[\x20-]?[0-9]{4}"),
    ("account", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![0-9A-Za-z])", r"[A-Z]{2}[0-9]{2}"),
)
_CONTEXT = 24
_CUES = r"(?i)(phone|\btel|call|\bnumber is|mobile|cell|fax|contact|reach|iban|account|konto|compte|cuenta|appel|llam|\bruf|anruf)"
_IDENTITY_CUES = r"(?i)(\bssn|social sec|identity|\bid card|passport|tax id|ausweis|sozialvers|s.curit. soc|seguridad soc|\bdni)"
_COUNTER_CUES = r"(?i)(isbn|order|invoice|part|serial|version|model|article|range|page|ref|no\.|nr\.|#)"

#: Invented spans with the text before them, and whether they are personal data.
EXAMPLES = (
    ("phone", "Call me at ", "202-555-0143", 1), ("phone", "Phone: ", "(202) 555-0188", 1), ("phone", "tel. ", "030 5550 1234", 1),
    ("phone", "my mobile is ", "415.555.0199", 1), ("phone", "Fax ", "212 555 0111", 1), ("phone", "contact us under ", "089 555 1000", 1),
    ("phone", "reach her on ", "(310) 555-0123", 1), ("phone", "ruf an: ", "040 555 2000", 1), ("phone", "Appelez le ", "01 555 0200", 1),
    ("phone", "ISBN ", "978-316-1484", 0), ("phone", "order no. ", "202-555-0143", 0), ("phone", "invoice ", "100 200 3000", 0),
    ("phone", "part # ", "415.555.0199", 0), ("phone", "between them lay ", "100 200 300", 0), ("phone", "a sum of ", "12 500 000", 0),
    ("phone", "the years ", "1990 1991 1992", 0), ("phone", "serial ", "030 5550 1234", 0), ("phone", "measured ", "10.555.0100", 0),
    ("phone", "and then ", "200 300 4000", 0), ("phone", "model ", "(202) 555-0188", 0), ("phone", "about ", "10 000 000", 0),
    ("account", "IBAN ", "DE89 3704 0044 0532 0130 00", 1), ("account", "pay to account ", "GB29NWBK60161331926819", 1),
    ("account", "please use ", "FR14 2004 1010 0505 0001 3M02", 1), ("account", "Konto: ", "AT61 1904 3002 3457 3201", 1),
    ("phone", "Call ", "(202)555-0188", 1), ("phone", "she said ", "(310)555-0123", 1), ("phone", "at work it is ", "(415)555-0100", 1), ("phone", "identity number is ", "219099999", 0), ("phone", "Telephone ", "2025550143", 1),
    ("phone", "appelez le ", "01 42 68 53 00", 1), ("phone", "et puis ", "06.55.50.01.99", 1), ("phone", "bureau ", "01 55 50 02 00", 1),
    ("phone", "mobile ", "07700900123", 1), ("phone", "ruf an ", "030 5550123", 1), ("phone", "Tel. ", "(089) 5550100", 1), ("phone", "Kontakt: ", "040/5550200", 1),
    ("phone", "the sum was ", "2025550143", 0), ("phone", "a total of ", "1250000000", 0), ("phone", "since ", "1700000000", 0), ("phone", "order ", "4155550199", 0),
    ("phone", "the numbers ", "12 15 23 31 44", 0), ("phone", "we counted ", "20 30 40 50 60", 0), ("phone", "part ", "01 55 50 02 00", 0), ("phone", "scores of ", "10-12-14-16-18", 0),
    ("phone", "invoice ", "030 5550123", 0), ("phone", "serial ", "040/5550200", 0), ("phone", "SSN ", "123456789", 0), ("phone", "about ", "123456789", 0),
    ("identity", "SSN ", "123-45-6789", 1), ("identity", "he is ", "078-05-1120", 1), ("identity", "social security number ", "219 09 9999", 1),
    ("identity", "and ", "457-55-5462", 1), ("identity", "SSN: ", "123456789", 1), ("identity", "her identity number is ", "219099999", 1),
    ("identity", "part ", "123-45-6789", 0), ("identity", "order ", "457-55-5462", 0), ("identity", "about ", "123456789", 0), ("identity", "a total of ", "250000000", 0),
    ("identity", "phone ", "202555014", 0), ("identity", "between ", "100 20 3000", 0), ("identity", "they had ", "219 09 9999", 0), ("identity", "invoice ", "219099999", 0),
    ("account", "serial ", "AB12CDEF34561234", 0), ("account", "part no. ", "XK20ABCD0000EFGH", 0), ("account", "version ", "RC10BETA2000TEST", 0),
)
#: Share of right spans among those accepted from the examples.
PRECISION = 0.95

_SPANS = "array<struct<kind:string,first:int,last:int,value:string>>"


def _matches(text: Column, kind: str, pattern: str, needed: str) -> Column:
    """All matches from left to right, with their places in code points."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def place(done: Column, pair: Column) -> Column:
        first = done.at + F.length(pair["gap"])
        last = first + F.length(F.coalesce(pair["value"], F.lit("")))
        span = F.struct(F.lit(kind).alias("kind"), first.alias("first"), last.alias("last"), pair["value"].alias("value"))
        return F.struct(last.alias("at"), F.when(pair["value"].isNull(), done.spans).otherwise(F.concat(done.spans, F.array(span))).cast(_SPANS).alias("spans"))

    return F.when(text.rlike(needed), F.aggregate(pairs, start, place, lambda done: done.spans)).otherwise(F.array().cast(_SPANS))


def _luhn(digits: Column) -> Column:
    def weighted(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + doubled

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), weighted) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    octets = F.forall(F.split(span["value"], r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (
        F.when(span["kind"] == "ip", octets)
        .when(span["kind"] == "card", F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _features(kind: Column, before: Column, span: Column) -> list[Column]:
    """Format and context of a proposed span."""
    digits = F.length(F.regexp_replace(span, "[^0-9]", ""))
    return [
        F.when(kind == "phone", 0).when(kind == "account", 1).otherwise(2), digits, F.length(span), F.length(F.regexp_replace(span, "[^()./ -]", "")),
        before.rlike(_CUES).cast("int"), before.rlike(_COUNTER_CUES).cast("int"),
        span.rlike(r"[0-9]{4}$").cast("int"), span.rlike(r"(?:^|[^0-9])[0-9]{3}[^0-9][0-9]{3}[^0-9][0-9]{4}$|^\(").cast("int"),
        before.rlike(_IDENTITY_CUES).cast("int"), span.rlike(r"^0[1-9][ .-]").cast("int"), span.rlike("^[0-9]{3}-[0-9]{2}-").cast("int"), span.startswith("(").cast("int"),
    ]


def fit_span_model(spark: SparkSession) -> tuple[list, float]:
    """Boosted trees over the examples' features, and the lowest log-odds at which accepted examples reach ``PRECISION``."""
    rows = spark.createDataFrame(list(EXAMPLES), "kind string, before string, span string, label int")
    rows = rows.select(F.array(*(f.cast("double") for f in _features(F.col("kind"), F.col("before"), F.col("span")))).alias("x"), "label").collect()
    features, labels = [r["x"] for r in rows], [r["label"] for r in rows]
    trees = boost(features, labels)
    scored = sorted(((sum(value(t, x) for t in trees), y) for x, y in zip(features, labels)), reverse=True)
    right, least = 0, scored[0][0]
    for n, (score, label) in enumerate(scored, 1):
        right += label
        if right >= PRECISION * n:
            least = score
    return trees, max(least, 0.0)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with a column spans: the personal data in each whole text.

    A span has kind, first and last (code points, end excluded), value and
    strict, which says that its format alone decided.  Spans of strict formats
    always stay; an accepted proposal that overlaps one of them is dropped.  Null
    and empty texts have no spans.  A column named spans is replaced.
    """
    trees, least = fit_span_model(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = F.concat(*(F.filter(_matches(text, *how), _valid) for how in STRICT))
    proposed = F.concat(*(_matches(text, *how) for how in PROPOSALS))

    def accepted(span: Column) -> Column:
        before = F.substring(text, F.greatest(span["first"] - _CONTEXT, F.lit(0)) + 1, F.least(span["first"], F.lit(_CONTEXT)))
        features = _features(span["kind"], before, span["value"])
        return reduce(lambda a, b: a + b, (as_column(tree, features) for tree in trees)) >= least

    def free(span: Column) -> Column:
        return ~F.exists("_strict", lambda other: (other["first"] < span["last"]) & (span["first"] < other["last"]))

    def marked(spans: Column, is_strict: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["first"].alias("first"), s["last"].alias("last"), s["value"].alias("value"), F.lit(is_strict).alias("strict")))

    found = documents.drop("spans").withColumns({"_strict": strict, "_proposed": proposed})
    more = F.filter("_proposed", lambda span: free(span) & accepted(span))
    return found.withColumn("spans", F.concat(marked(F.col("_strict"), True), marked(more, False))).drop("_strict", "_proposed")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data in text replaced by its kind in brackets, such as [email].

    Of overlapping spans the first is replaced and the rest of the others too.  A
    column n_chars is brought in line with the new text; null texts stay null.
    """
    kept = documents.columns
    found = find_personal_data(documents)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last"), s["kind"].alias("kind"))))

    def replace(done: Column, span: Column) -> Column:
        between = F.when(span["first"] >= done.at, F.concat(F.substring("text", done.at + 1, span["first"] - done.at), F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(done.at, span["last"]).alias("at"), F.concat(done.text, between).alias("text"))

    rest = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
        lambda done: F.concat(done.text, F.substring("text", done.at + 1, F.length("text"))),
    )
    cleaned = found.withColumn("text", F.when(F.size("spans") > 0, rest).otherwise(F.col("text")))
    if "n_chars" in kept:
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.select(*(F.col(f"`{c}`") for c in kept))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts by strict kind, a digest of the strict spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(os.path.join(source_dir, "documents.parquet")).select("doc_id", "text"))
    kinds = [kind for kind, *_ in STRICT]
    order = F.array(*map(F.lit, dict.fromkeys([*kinds, *(k for k, *_ in PROPOSALS)])))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]).alias("place"), s["first"].alias("first"), s["last"].alias("last"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
