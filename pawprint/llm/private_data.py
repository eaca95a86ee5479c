"""Personal data in texts, found by rules and by a classifier that nobody labelled data for.

E-mail and IP addresses, card numbers and international phone numbers follow strict rules
and always count. Other spans may be personal data: phone numbers without a country code,
identity and account numbers, names after a title, passwords and access keys. Three labelers
vote on every such span: the rules of its kind (checksums, numbers never issued), a gazetteer
of words that announce this kind of data or something else, and the characters around it.
How far to trust each labeler is estimated from how they agree (expectation-maximisation),
and the resulting probabilities train a naive Bayes classifier that also sees a span's kind
and length. All work on texts is done by Spark's own functions; what reaches Python is a
count for each combination of votes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.inputs import read_documents, stored, whole_texts

# Kinds that always count, in the order of reports. Possessive quantifiers and the looks
# behind keep the search linear; they change no match.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Kinds that the classifier decides on.
POSSIBLE = {
    "local_phone": r"(?<![0-9+)(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "account": r"(?<![0-9A-Za-z-])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Sr|Sra|Mme)\.?\x20\p{Lu}\p{Ll}{1,30}(?:\x20\p{Lu}\p{Ll}{1,30})?",
    "secret": r"(?i:passw(?:or)?d|passphrase|api[_-]?key|access[_-]?key|secret|token)[\x22\x27]?\x20{0,2}[:=]\x20{0,2}[\x22\x27]?[^\s\x22\x27,;<>()]{8,}+",
}
# What comes before the secret itself in a match.
SECRET_LABEL = r"^[^:=]*[:=]\x20{0,2}[\x22\x27]?"

# Words shortly before a span that announce its kind of data.
ANNOUNCING = {
    "local_phone": ("call", "cell", "contact", "fax", "mobile", "phone", "reach", "tel", "telefon", "telefono", "téléphone", "text"),
    "id_number": ("id", "identity", "security", "social", "ssn", "taxpayer"),
    "account": ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    "name": ("contact", "customer", "dear", "from", "patient", "signed", "sincerely", "tenant"),
    "secret": ("auth", "aws", "client", "export", "login", "my", "user", "username"),
}
# Words that announce other numbers and names, or values that only stand for a secret.
ANNOUNCING_OTHERS = (
    "article", "build", "dummy", "example", "invoice", "isbn", "item", "model", "order", "part", "placeholder", "ref",
    "sample", "serial", "sku", "street", "ticket", "tracking", "version",
)
STAND_INS = ("changeme", "example", "password", "placeholder", "undefined", "xxxx", "your")
CONTEXT_CHARS = 24

_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP_PARTS = rf"^{_PART}(?:\.{_PART}){{3}}$"

EM_ROUNDS = 50
# How often a labeler that is right most of the time votes each way on other spans and on personal data.
EXPECTED_VOTES = {"+": (0.05, 0.6), "0": (0.35, 0.35), "-": (0.6, 0.05)}
# This expectation weighs as much as so many spans, and as this share of all spans.
EXPECTED_SPANS, EXPECTED_SHARE = 20, 0.1


def _found(kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first: start and end in characters, value, text before.

    Matches and the pieces between them alternate, so their lengths add up to positions.
    """
    literal = "r'" + pattern + "'"
    none = "cast(array() as array<struct<kind:string,start:int,end:int,value:string,before:string>>)"
    matches, pieces = f"regexp_extract_all(text, {literal}, 0)", f"split(text, {literal}, -1)"
    return F.expr(f"""
        CASE WHEN text RLIKE {literal} THEN
            aggregate(
                zip_with({matches}, {pieces}, (m, gap) -> named_struct('m', m, 'gap', gap)),
                named_struct('at', 0, 'spans', {none}),
                (done, x) -> CASE WHEN x.m IS NULL THEN done ELSE named_struct(
                    'at', done.at + char_length(x.gap) + char_length(x.m),
                    'spans', concat(done.spans, array(named_struct(
                        'kind', '{kind}', 'start', done.at + char_length(x.gap),
                        'end', done.at + char_length(x.gap) + char_length(x.m),
                        'value', x.m, 'before', right(x.gap, {CONTEXT_CHARS}))))) END,
                done -> done.spans)
        ELSE {none} END""")


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _luhn(value: Column) -> Column:
    """Whether the digits pass the checksum of card numbers: every second one from the right counts double."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = F.translate(digits, "0123456789", "0246813579")

    def add(total: Column, k: Column) -> Column:
        return total + F.when(k % 2 == 1, F.substr(digits, k, F.lit(1))).otherwise(F.substr(doubled, k, F.lit(1))).cast("int")

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(span: Column) -> Column:
    """Whether a match of a base kind meets the kind's further rules."""
    value, n = span["value"], _n_digits(span["value"])
    return (
        F.when(span["kind"] == "ip", value.rlike(IP_PARTS))
        .when(span["kind"] == "card", F.when(n.between(13, 19), _luhn(value)).otherwise(False))
        .when(span["kind"] == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("0")


def _account_checksum(value: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97, its first four characters read last and letters as 10 to 35."""
    plain = F.regexp_replace(value, r"\x20", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(rest: Column, k: Column) -> Column:
        code = F.ascii(F.substr(moved, k, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _rules_vote(kind: Column, value: Column) -> Column:
    """What the rules of a span's kind say about it."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    issued_phone = digits.rlike("^[2-9][0-9]{2}[2-9]") & ~digits.rlike(r"^([0-9])\1++$")
    never_issued_id = value.rlike("^(?:000|666|9)|-00-|-0000$")
    stand_in = F.lower(value).rlike("|".join(STAND_INS)) | value.rlike(r"^[\p{L}.]++$|^[$%{]")
    return (
        F.when(kind == "local_phone", _vote(issued_phone, ~issued_phone))
        .when(kind == "id_number", _vote(~never_issued_id, never_issued_id))
        .when(kind == "account", F.when(_account_checksum(value), "+").otherwise("-"))
        .when(kind == "name", _vote(value.rlike(r"\x20.*\x20"), F.lit(False)))
        .otherwise(_vote(~stand_in & value.rlike("[0-9]") & value.rlike("[A-Za-z]"), stand_in))
    )


def _pattern(span: Column) -> Column:
    """The votes on a possible span with its kind and length, such as ``name:+0-:2``."""
    kind, value, before = span["kind"], span["value"], span["before"]

    def ends_with(words: tuple[str, ...]) -> Column:
        return F.lower(before).rlike(r"(?<!\p{L})(?:" + "|".join(words) + r")(?!\p{L})")

    announced = reduce(lambda found, k: found | ((kind == k) & ends_with(ANNOUNCING[k])), ANNOUNCING, F.lit(False))
    other = ends_with(ANNOUNCING_OTHERS)
    number_before = before.rlike(r"[0-9$€£#/_\\][\x20,;]*$")
    around = _vote(~number_before & before.rlike(r"(?:^|[:=(\"'<]\x20?|\p{L}\x20)$"), number_before)
    size = F.least(F.length(value) / 8, F.lit(4)).cast("int").cast("string")
    return F.concat(kind, F.lit(":"), _rules_vote(kind, value), _vote(announced & ~other, other & ~announced), around, F.lit(":"), size)


def _beside_base(span: Column) -> Column:
    """Whether a possible span leaves all base spans alone or holds them with more around them, as a key may hold a card number."""
    def in_the_way(base: Column) -> Column:
        holds = (span["start"] <= base["start"]) & (base["end"] <= span["end"])
        longer = span["end"] - span["start"] > base["end"] - base["start"]
        return (span["start"] < base["end"]) & (base["start"] < span["end"]) & ~(holds & longer)

    return ~F.exists("base_spans", in_the_way)


def accepted(patterns: dict[str, int]) -> list[str]:
    """The patterns that the classifier takes for personal data, learned from how often each occurs.

    A labeler's reliability starts from an expectation that keeps its weight on any number of
    spans, so that few spans, or very many alike, don't turn the meaning of votes around.
    """
    votes = {p: tuple(p.split(":")[1]) for p in patterns}
    n_spans = sum(patterns.values())
    expected = EXPECTED_SPANS + EXPECTED_SHARE * n_spans
    sure = {p: 0.5 + 0.15 * (v.count("+") - v.count("-")) for p, v in votes.items()}

    def judged(others: dict[str, tuple[str, ...]]) -> dict[str, float]:
        """The probability of each pattern from its votes and ``others``, features that nothing is expected of."""
        inside = sum(n * sure[p] for p, n in patterns.items())
        totals = (n_spans - inside, inside)
        odds = dict.fromkeys(patterns, math.log((totals[1] + expected / 2) / (totals[0] + expected / 2)))
        for features, expectation in ((votes, EXPECTED_VOTES), (others, None)):
            for k in range(len(next(iter(features.values()), ()))):
                values = {f[k] for f in features.values()}
                table = {v: [expected * (expectation[v][z] if expectation else 1 / len(values)) for z in (0, 1)] for v in values}
                for p, n in patterns.items():
                    table[features[p][k]][0] += n * (1 - sure[p])
                    table[features[p][k]][1] += n * sure[p]
                for p in patterns:
                    outside, within = table[features[p][k]]
                    odds[p] += math.log(within / (totals[1] + expected)) - math.log(outside / (totals[0] + expected))
        return {p: 1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for p, x in odds.items()}

    for _ in range(EM_ROUNDS):
        sure = judged({})
    final = judged({p: (p.split(":")[0], p.split(":")[2]) for p in patterns})
    return sorted(p for p, x in final.items() if x >= 0.5)


def find_spans(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``spans`` to documents: structs of ``kind``, ``start`` and ``end`` (in characters, end exclusive).

    Spans are ordered by kind, base kinds first, then by start. A possible span that
    overlaps a base one is left out, unless it holds it with more around it. A null or empty text has none. Other columns stay, the
    text only with ``keep_text``.
    """
    own = docs.drop("spans")
    columns = [c for c in own.columns if keep_text or c != "text"]
    text = F.coalesce("text", F.lit(""))
    base = F.filter(F.concat(*[_found(kind, pattern) for kind, pattern in BASE.items()]), _valid)
    possible = F.concat(*[_found(kind, pattern) for kind, pattern in POSSIBLE.items()])

    def placed(span: Column, *more: Column) -> Column:
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), *more)

    def judged(span: Column) -> Column:
        # The span of a secret starts behind its label.
        secret = span["kind"] == "secret"
        value = F.when(secret, F.regexp_replace(span["value"], SECRET_LABEL, "")).otherwise(span["value"])
        own = span.withField("start", span["end"] - F.length(value)).withField("value", value)
        return placed(own, _pattern(own).alias("pattern"))

    kept = own.withColumn("kept_text", F.col("text")).withColumn("text", text)
    kept = kept.withColumn("base_spans", F.transform(base, lambda s: placed(s))).withColumn("possible_spans", F.transform(possible, lambda s: judged(s)))
    kept = kept.withColumn("text", F.col("kept_text")).select(*columns, "base_spans", "possible_spans")
    kept = stored(kept, "possible-spans").withColumn("possible_spans", F.filter("possible_spans", _beside_base))
    # One row for each combination of kind, votes and length.
    votes = kept.select(F.explode("possible_spans")).groupBy("col.pattern").count().collect()
    believed = accepted({row["pattern"]: row["count"] for row in votes})
    added = F.transform(F.filter("possible_spans", lambda s: s["pattern"].isin(believed)), lambda s: placed(s))
    return kept.withColumn("spans", F.concat("base_spans", added)).select(*columns, "spans")


def redact(found: DataFrame) -> DataFrame:
    """Documents with each of their ``spans`` replaced by its kind in brackets; a null text stays null."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    # Where spans overlap, the text between them is empty and both kinds are named.
    pieces = F.expr("""
        aggregate(ordered, named_struct('at', 0, 'out', cast(array() as array<string>)),
            (done, s) -> named_struct(
                'at', greatest(done.at, s.end),
                'out', concat(done.out, array(substr(text, done.at + 1, greatest(0, s.start - done.at)), concat('[', upper(s.kind), ']')))),
            done -> array_join(concat(done.out, array(substr(text, done.at + 1))), ''))""")
    changed = found.withColumn("ordered", ordered)
    return changed.withColumn("text", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text"))).drop("ordered", "spans")


def report_spans(docs: DataFrame) -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of those, and all spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    found = find_spans(whole_texts(docs), keep_text=False)

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [counted(kind) for kind in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data found in every stored document."""
    return report_spans(read_documents(spark, source_dir))
