"""Finding and redacting personal data: email addresses, IP addresses, card and phone numbers.

Strict patterns and checks give the certain spans. Wider patterns propose further
ones, which may overlap. Boosted trees score every proposal by its format and
surroundings. They learn from the certain spans, respelled the way people disguise or
shorten such data, and from look-alikes that fail a check of their kind. A proposal is
taken if it scores above a threshold at which, among examples the trees never saw,
nearly all were respelled spans. Everything runs as SQL expressions.

Long texts are cut into parts where no pattern can match across, so the work grows
with the length of a text however many numbers it holds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunedata.llm.boosting import Leaf, Split, boost
from tunedata.llm.staging import Stage

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"


def _from_run(characters: str) -> str:
    """Only the first place of a run, or where the last match ended, can start a match.

    A later place in the run fails whenever the first does, so long runs cost one try.
    """
    return rf"(?:\G|(?<!{characters}))"


#: National phone numbers: (212) 555-0134, 01 23 45 67 89, 020 7946 0958.
_PLAN = (
    r"(?<![0-9][.-]|[0-9A-Za-z+])(?:"
    r"(?:\+?1[\x20.-]?)?(?:\([2-9][0-9]{2}\)[\x20.-]?|[2-9][0-9]{2}[\x20.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
    r"|0[1-9](?:[\x20.-][0-9]{2}){4}"
    r"|(?:\(0[1-9][0-9]{1,3}\)\x20?|0[1-9][0-9]{1,3}[\x20-])[0-9]{3,4}[\x20-]?[0-9]{3,5}"
    r")(?![0-9A-Za-z]|[.-][0-9])"
)

#: Possessive repeats: what follows can never need a character back. Numbers too short for their kind never match.
STRICT = {
    "email": rf"{_from_run(_LOCAL)}{_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": rf"{_from_run('[0-9]')}[0-9]++(?:\.[0-9]++){{3}}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = {
    "email": rf"{_from_run(_LOCAL)}{_LOCAL}++(?:@|\x20?[(\[]at[)\]]\x20?)"
             rf"{_HOST}++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?){_HOST}++)++",
    "ip": rf"{_from_run('[0-9]')}[0-9]++(?:[._-][0-9]++){{3}}",
    "card": r"[0-9](?:[\x20._-]?[0-9]){11,}+",
    # A number just before a phone number is not part of it.
    "phone": rf"{_PLAN}|[+(]?[0-9](?:(?![\x20.-]{{1,2}}{_PLAN})[\x20().-]{{0,3}}[0-9]){{8,}}+",
}
#: Digits that a wide match needs to be worth judging.
WIDE_DIGITS = {"email": (0, 10**6), "ip": (4, 12), "card": (12, 19), "phone": (9, 15)}

#: Words that announce each kind, in the text just before a span.
CUES = {
    kind: rf"(?i)\b({words})(\s+(number|no|address|at|is|on|me|us))*[^A-Za-z]*$" for kind, words in {
        "email": "e-?mail|mail|contact|write|address", "ip": "ip|ipv4|host|server|address",
        "card": "card|visa|mastercard|amex|credit", "phone": "phone|telephone|tel|call|fax|mobile|cell|contact",
    }.items()
}
FEATURES = ["kind", "cue", "left", "right", "form"]
FOUND = "array<struct<start:int,kind:int,end:int,digits:int,cue:int,left:int,right:int,form:int,text:string>>"

#: A text is cut after so many characters or up to twice as many, best before words without numbers around.
PART = 1000
PARTS = (
    rf"(?s).{{{PART}}}(?:.{{0,{PART}}}?(?<=\s)(?=[A-Za-z][^0-9@(\[]{{30}})"
    r"|.*?(?:(?<=[^)\]]\s)(?=[+A-Za-z])|(?<=[^A-Za-z0-9._%+@()\[\]\x20-]))|.*)|(?s).+"
)

#: Endings of host names besides the two-letter ones of countries.
HOST_ENDING = r"(?i)[^a-z0-9-]([a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|dev|app|cloud|online|example)$"
#: Dates, and four short groups as in an IP address, are no phone numbers.
OTHER_NUMBER = (r"^([0-9]{4}[\x20.-][0-9]{1,2}[\x20.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4})(?![0-9])"
                r"|^[0-9]{1,3}([._-][0-9]{1,3}){3}$")
THOUSANDS = r"^[0-9]{1,3}([\x20.][0-9]{3})+$"

#: Share of respelled spans among all examples that a threshold must reach.
PRECISION = 0.98
#: Typical formats as (features, count, positives). They count like examples of the table, so small tables
#: are judged too and large ones by what they hold.
TYPICAL = [
    ((KINDS.index(kind), cue, left, right, form), 50, 50 * (good and left < 2 and right < 2))
    for kind, cue, form, good in [
        ("email", 0, 0, False), ("email", 0, 2, True), ("email", 1, 2, True),
        ("ip", 0, 0, False), ("ip", 1, 0, False), ("ip", 0, 1, False), ("ip", 1, 1, True),
        ("card", 0, 0, False), ("card", 1, 0, False), ("card", 0, 1, False), ("card", 1, 1, True),
        ("card", 0, 2, True), ("card", 1, 2, True),
        ("phone", 0, 0, False), ("phone", 1, 0, False), ("phone", 0, 1, False), ("phone", 1, 1, True),
        ("phone", 1, 2, True), ("phone", 0, 3, True), ("phone", 1, 3, True),
    ]
    for left, right in [(0, 0), (0, 1), (1, 0), (2, 0), (0, 2), (2, 2)]
]


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether 14 to 19 digits pass the Luhn check."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    total = reduce(add, (
        F.substring(padded, k, 1).cast("int") if k % 2 else doubled[F.substring(padded, k, 1).cast("int")]
        for k in range(1, 20)
    ))
    return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(False)


def _valid(kind: str, text: Column) -> Column:
    """The check that a strict match of ``kind`` must pass."""
    if kind == "ip":
        def small(part: Column) -> Column:
            value = F.regexp_replace(part, "^0+(?=.)", "")
            return F.when(F.length(value) <= 3, value.cast("int") <= 255).otherwise(False)
        return F.forall(F.split(text, r"\."), small)
    if kind == "card":
        return _luhn(_digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(10, 15)
    return F.lit(True)


def _side(character: Column) -> Column:
    """0 for white space or the text's edge, 1 for other marks, 2 for letters and digits."""
    return (
        F.when((character == "") | character.rlike(r"\s"), 0).when(character.rlike("[A-Za-z0-9]"), 2).otherwise(1)
    )


def _form(kind: str, text: Column) -> Column:
    """How far ``text`` has the form of its kind, from 0 (it fails a check) up."""
    if kind == "email":
        return F.when(text.rlike(HOST_ENDING), 2).when(text.rlike("[^A-Za-z-][0-9]+$"), 0).otherwise(1)
    if kind == "ip":
        wrong = text.rlike("(^|[._-])0[0-9]") | ~_valid("ip", F.regexp_replace(text, "[_-]", "."))
        return F.when(wrong, 0).otherwise(1)
    if kind == "card":
        long = F.length(_digits(text)) >= 14
        return F.when(long & ~_valid("card", text), 0).when(long & text.rlike("^[2-6]"), 2).otherwise(1)
    return (
        F.when(text.rlike(OTHER_NUMBER), 0).when(text.rlike(f"^(?:{_PLAN})$"), 3)
        .when(text.rlike("^[0-9]+$") | text.rlike(THOUSANDS), 1).otherwise(2)
    )


def _respelled(kind: str, text: Column) -> Column:
    """A certain span the way people write it when they don't follow the strict pattern."""
    if kind == "email":
        return F.replace(F.replace(text, F.lit("@"), F.lit(" [at] ")), F.lit("."), F.lit(" [dot] "))
    if kind == "phone":  # without the country code
        return F.regexp_replace(F.regexp_replace(text, r"^\+1[\x20.-]?", ""), r"^\+[0-9]{2}[\x20.-]?", "0")
    return F.translate(text, ". -", "-..")


def _is_lookalike(span: Column) -> Column:
    """Whether a proposal fails a check: of its form, of its edges, or of being announced where that is needed."""
    kind = span["kind"]
    bare = (
        (kind == KINDS.index("ip")) | ((kind == KINDS.index("card")) & (span["digits"] < 14))
        | ((kind == KINDS.index("phone")) & (span["form"] == 1))
    )
    return (span["form"] == 0) | (span["left"] == 2) | (span["right"] == 2) | (bare & (span["cue"] == 0))


def _matches(text: Column, kind: str, pattern: str, certain: bool) -> Column:
    """All matches of ``pattern`` with their places and features, from the text between them.

    The features of a certain match are those it has once respelled.
    """
    def place(done: Column, part: Column) -> Column:
        match, before = part["match"], part["before"]
        start = done["at"] + F.length(before)
        end = start + F.length(match)

        def features(spelled: Column) -> Column:
            return F.struct(
                start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                F.least(F.length(_digits(spelled)), F.lit(20)).alias("digits"),
                F.right(before, F.lit(24)).rlike(CUES[kind]).cast("int").alias("cue"),
                _side(F.right(before, F.lit(1))).alias("left"), _side(F.left(part["after"], F.lit(1))).alias("right"),
                _form(kind, spelled).alias("form"), match.alias("text"),
            )

        span = _let(_respelled(kind, match), features) if certain else features(match)
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(FOUND)

    def placed(found: Column) -> Column:
        count = F.size(found)
        parts = _let(F.split(text, pattern, -1), lambda between: F.arrays_zip(
            found.alias("match"), F.slice(between, 1, count).alias("before"), F.slice(between, 2, count).alias("after")
        ))
        start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(count > 0, F.aggregate(parts, start, place, lambda done: done["spans"])).otherwise(none)

    possible = text.rlike(r"@|[(\[]at[)\]]") if kind == "email" else text.rlike("[0-9]")
    return F.when(possible, _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def certain_spans(text: Column) -> Column:
    """Spans that match a strict pattern and pass its check."""
    def found(kind: str) -> Column:
        return F.filter(_matches(text, kind, STRICT[kind], certain=True), lambda s: _valid(kind, s["text"]))
    return F.concat(*map(found, KINDS))


def proposed_spans(text: Column) -> Column:
    """Spans that match a wide pattern."""
    def found(kind: str) -> Column:
        matches = _matches(text, kind, WIDE[kind], certain=False)
        return F.filter(matches, lambda s: s["digits"].between(*WIDE_DIGITS[kind]))
    return F.concat(*map(found, KINDS))


def parts_of(text: Column) -> Column:
    """The parts of a text with their ``certain`` spans and the ``proposed`` ones that none of those covers."""
    def found(part: Column) -> Column:
        return _let(certain_spans(part), lambda certain: F.struct(
            part.alias("text"), F.array_sort(certain).alias("certain"),
            F.filter(proposed_spans(part), lambda s: ~_overlaps(s, certain)).alias("proposed"),
        ))

    parts = F.when(F.length(text) > 2 * PART, F.regexp_extract_all(text, F.lit(PARTS), F.lit(0)))
    return F.transform(F.coalesce(parts, F.array(text)), found)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


@dataclass(frozen=True)
class SpanModel:
    """For each kind, trees for the log-odds of a proposal and the least score to take one."""

    kinds: dict[int, tuple[list[Leaf | Split], float]]

    def takes(self, span: Column) -> Column:
        features, taken = [span[f] for f in FEATURES[1:]], F.lit(False)
        for kind, (trees, threshold) in self.kinds.items():
            taken = F.when(span["kind"] == kind, reduce(add, (t.column(features) for t in trees)) >= threshold).otherwise(taken)
        return taken


def fit_spans(found: DataFrame) -> SpanModel:
    """Learn from all rows of ``found`` (``parts``, ``fold``).

    Certain spans, respelled, are the positive examples and look-alikes the negative ones.
    Those of rows with ``fold`` 0 set the thresholds, the others train the trees. Only
    counts per feature combination reach the driver, and the features have few values.
    """
    def examples(part: Column) -> Column:
        def labelled(spans: Column, good: bool) -> Column:
            return F.transform(spans, lambda s: F.struct(*(s[f].alias(f) for f in FEATURES), F.lit(good).alias("good")))
        # A number plan or host of its own keeps a respelled span apart from look-alikes; others would blur the two.
        clear = F.filter(part["certain"], lambda s: ~_is_lookalike(s))
        return F.concat(labelled(clear, True), labelled(F.filter(part["proposed"], _is_lookalike), False))

    learning = F.col("fold") != 0
    rows = (
        found.select("fold", F.explode(F.flatten(F.transform("parts", examples))).alias("s")).select("fold", "s.*")
        .groupBy(*FEATURES).agg(
            F.count_if(learning), F.count_if(learning & F.col("good")), F.count_if(~learning), F.count_if(~learning & F.col("good")),
        ).orderBy(*FEATURES).collect()
    )
    cells = [(tuple(r[: len(FEATURES)]), *r[len(FEATURES):]) for r in rows]
    cells += [(features, n, positives, n, positives) for features, n, positives in TYPICAL]
    kinds = {}
    for kind in range(len(KINDS)):
        own = [(features[1:], *counts) for features, *counts in cells if features[0] == kind]
        trees = boost([(features, n, positives) for features, n, positives, _, _ in own])
        held = sorted(((sum(t.score(f) for t in trees), n, p) for f, _, _, n, p in own if n), reverse=True)
        total = positives = 0
        for k, (score, n, p) in enumerate(held):
            total, positives = total + n, positives + p
            last = k + 1 == len(held) or held[k + 1][0] < score
            if last and positives >= PRECISION * total:
                # Sums of the same leaves may differ in their last digits from engine to engine.
                kinds[kind] = trees, score - 1e-9
    return SpanModel(kinds)


def _selected(model: SpanModel, part: Column) -> Column:
    """The certain spans of a part and the proposals taken beside them, by start and kind."""
    return F.array_sort(F.concat(part["certain"], F.filter(part["proposed"], model.takes)))


def _fold() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(4)).cast("int")


def find_personal_data(documents: DataFrame, *, folder: str | None = None) -> DataFrame:
    """``certain`` and ``spans`` for every document (``doc_id``, ``text``), in order of start and kind.

    Both are arrays of structs with ``start`` and ``end`` (in characters, end exclusive)
    and ``kind`` (a place in ``KINDS``); ``spans`` adds the proposals taken. Null and empty
    texts have none. Repeated rows and rows without an id each get a result. Other
    columns are ignored.
    """
    parts = F.transform(parts_of(F.coalesce("text", F.lit(""))), lambda p: F.struct(
        F.length(p["text"]).alias("size"), p["certain"].alias("certain"), p["proposed"].alias("proposed")
    ))
    found = Stage(documents.sparkSession, "personal-data", folder)(
        documents.select("doc_id", parts.alias("parts"), _fold().alias("fold")), "found"
    )
    model = fit_spans(found)

    def in_text(spans_of) -> Column:
        def moved(part: Column, k: Column) -> Column:
            before = F.aggregate(F.slice("parts.size", F.lit(1), k), F.lit(0), add)
            return _let(before, lambda at: F.transform(spans_of(part), lambda s: F.struct(
                (s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end")
            )))
        return F.flatten(F.transform("parts", moved))

    return found.select(
        "doc_id", in_text(lambda p: p["certain"]).alias("certain"), in_text(lambda p: _selected(model, p)).alias("spans")
    )


def redact_personal_data(documents: DataFrame, *, folder: str | None = None) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first. All rows and
    columns stay, whatever their names; a null text stays null. Each text is searched once.
    """
    rest = [F.col(c) for c in documents.columns if c != "text"]
    found = Stage(documents.sparkSession, "personal-data", folder)(
        documents.select(
            F.struct(*rest, F.lit(0)).alias("rest"), F.when(F.col("text").isNotNull(), parts_of(F.col("text"))).alias("parts"),
            _fold().alias("fold"),
        ),
        "found",
    )
    model = fit_spans(found)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def redacted(part: Column) -> Column:
        text = part["text"]

        def replace(done: Column, span: Column) -> Column:
            kept = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), names[span["kind"]])
            return F.struct(
                F.greatest(done["at"], span["end"]).alias("at"),
                F.when(span["start"] >= done["at"], kept).otherwise(done["text"]).alias("text"),
            )

        return F.aggregate(
            _selected(model, part), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace,
            lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
        )

    text = F.array_join(F.transform("parts", redacted), "")
    return found.select(*(text.alias(c) if c == "text" else F.col(f"rest.`{c}`") for c in documents.columns))
