"""Find personal data in whole texts with column functions only.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers. Other numbers, secrets such as access keys, names of people and
postal addresses have no pattern that is always right. For those, weak labelers
(shape, word lists, words before the candidate) vote; expectation-maximisation
estimates from their agreement how reliable each is; and a classifier trained
on the resulting probabilities decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

# Possessive quantifiers and the look-behinds keep each search linear on long runs without changing what is found.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for its pattern to be worth trying.
NEEDED = {"email": "@", "ip": ".", "card": None, "phone": "+"}
CONTEXT = 24
BLOCK = 64


@dataclass(frozen=True)
class Candidates:
    """Spans of one kind that may be personal, and what is asked about each.

    A question is a part of the span, ``value`` or ``before`` (the text in front
    of it), and a pattern to look for there. Each labeler has a part, a pattern
    that makes it vote for personal data and one that makes it vote against.
    ``facts`` are the questions whose answers the classifier sees.
    """

    pattern: str
    labelers: tuple[tuple[str, str | None, str | None], ...]
    facts: tuple[tuple[str, str], ...]


def _digits_at_least(count: int) -> str:
    return rf"^(?:[^0-9]*[0-9]){{{count}}}"


def _words_before(words: str, gap: str = "[^A-Za-z0-9]*") -> str:
    return rf"(?i)\b(?:{words})\b{gap}$"


PERSONAL_SHAPES = r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{4}(?:[ -][0-9]{4}){3}"
DATE = r"[0-9]{4}[-/.][0-9]{2}[-/.][0-9]{2}"
# A known shape is a number of its own, also next to others; what remains is taken up to the next known shape.
SHAPE = rf"(?:{PERSONAL_SHAPES}|{DATE})(?![./-]?[0-9])"
# Only whole tokens: digits within a longer code are no number.
NUMBER = (rf"(?<![A-Za-z0-9_]|[A-Za-z_]-)(?:{SHAPE}|[0-9](?:(?!\x20{SHAPE})[\x20./-]?[0-9]){{6,}}+)"
          r"(?![A-Za-z_]|-[A-Za-z_])")
NUMBER_WORDS = _words_before("tel|telephone|phone|mobile|cell|fax|call|contact|ssn|passport|account|iban|card|born", "[^0-9]*")
OTHER_NUMBER_WORDS = _words_before("isbn|issn|doi|version|page|vol|order|ticket|token|total|price|id|no|nr", "[^0-9]*") + r"|[$€£#=\"]\s*$"
# First digits of payment cards, and of toll-free and fictional phone numbers.
KNOWN_PREFIXES = r"^(?:4|5[1-5]|3[47]|6011|1?[ ./-]?(?:800|888|877|866|555))"

# A token of 16 characters or more with both letters and digits.
SECRET = r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}"
# How access keys and tokens of widely used services begin.
KEY_PREFIXES = r"^(?:AKIA|ASIA|AIza|eyJ|ghp_|gho_|glpat-|npm_|pypi-|sk_live_|sk-|xox[abp]-)"
# SHA-1 and SHA-256 digests, such as names of commits, and UUIDs.
DIGEST = r"^(?:[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
SECRET_WORDS = _words_before("key|apikey|api_key|access_key|secret|client_secret|token|access_token|auth|authorization|bearer|"
                             "password|passwd|pwd|credentials?")
HASH_WORDS = _words_before("commit|sha|sha1|sha256|md5|hash|checksum|digest|etag|uuid|revision|build|isbn|doi|file|image") + r"|[/.?&]$"

_NAME_PART = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}'’-]*+"
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Señor|Señora|Monsieur|Madame"
# Two or three capitalised words, with an initial between them or not.
NAME = rf"(?<![\p{{L}}\p{{N}}_'’-])(?!(?:{TITLES})\b){_NAME_PART}(?:\x20(?:\p{{Lu}}\.\x20)?{_NAME_PART}){{1,2}}"
# Common given names.
GIVEN_NAMES = ("Ahmed|Alice|Amy|Ana|Andrea|Andrew|Angela|Anna|Anne|Anthony|Antonio|Barbara|Ben|Brian|Carlos|Carol|Catherine|"
               "Charles|Chris|Christine|Claire|Daniel|David|Deborah|Diana|Donald|Edward|Elena|Elizabeth|Emily|Emma|Eric|Eva|"
               "Fatima|Francisco|Frank|George|Hans|Helen|Henry|Isabel|Jack|James|Jane|Jason|Jean|Jennifer|Jessica|Joan|John|"
               "Jose|José|Joseph|Juan|Julia|Karen|Kevin|Klaus|Laura|Linda|Lisa|Louis|Lucy|Luis|Manuel|Marco|Margaret|Maria|"
               "María|Marie|Mark|Martin|Mary|Matthew|Michael|Michelle|Mohammed|Nancy|Nicole|Olga|Oliver|Patricia|Patrick|Paul|"
               "Pedro|Peter|Philip|Pierre|Rachel|Richard|Robert|Ruth|Samuel|Sandra|Sarah|Sofia|Sophie|Stefan|Stephen|Steven|"
               "Susan|Thomas|Victoria|Wei|William|Yuki")
# Capitalised words that begin titles, places and dates rather than names.
NO_NAMES = ("The|This|That|These|A|An|In|On|At|For|From|And|But|If|When|How|What|Why|Our|Your|My|New|North|South|East|West|Great|"
            "United|Saint|San|Los|Las|El|La|Der|Die|Das|Le|Les|Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday")
# Last words of names of places and organizations.
PLACES = ("Street|Road|Avenue|Lane|Drive|Park|River|Lake|Bay|Island|City|County|State|States|University|College|School|Church|"
          "Hospital|Museum|Company|Group|Bank|Court|Act|War|Day|Times|Press|Center|Centre|Association|Institute")
NAME_WORDS = rf"\b(?:{TITLES})\.?\s*$|" + _words_before("name|name is|i am|by|dear|regards|sincerely|signed|contact|patient|employee|customer")

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# What streets are called, before or after their own name.
STREETS = (r"\b(?:Street|St|Road|Rd|Avenue|Ave|Boulevard|Blvd|Lane|Ln|Drive|Dr|Court|Ct|Square|Terrace|Highway|Hwy|Rue|Calle|Via|Plaza)\b"
           r"|(?i)(?:straße|strasse|gasse|platz|allee|weg)\b|\b(?:rue|calle|via|avenida|boulevard)\b")
ADDRESS = (r"(?<![\p{L}\p{N}.,/:-])(?:[0-9]{1,5}[A-Za-z]?,?(?:\x20(?:rue|calle|via|avenida|boulevard)(?:\x20\p{Ll}{1,3}){0,2})?"
           r"(?:\x20\p{Lu}[\p{L}'’-]*+){1,4}|\p{Lu}\p{L}{1,30}?(?:straße|strasse|gasse|platz|allee|weg)\x20[0-9]{1,4}[a-z]?(?![\p{L}\p{N}]))")
ADDRESS_WORDS = _words_before("address|lives? at|living at|resid(?:es|ing) at|residence|located at|home|ship to|deliver to|send to|moved to|at")
COUNT_WORDS = _words_before("page|chapter|section|figure|table|no|version|top|over|than|about|the|of|with|all|and")

KINDS = {
    "number": Candidates(
        NUMBER,
        (("value", f"^(?:{PERSONAL_SHAPES})$", rf"^(?:{DATE}|[0-9]+\.[0-9]+)$"),
         ("value", r"^(?:[^0-9]*[0-9]){9,16}$", _digits_at_least(20)),
         ("value", KNOWN_PREFIXES, "^0000"),
         ("before", NUMBER_WORDS, OTHER_NUMBER_WORDS)),
        (("value", _digits_at_least(10)), ("value", _digits_at_least(13)), ("value", _digits_at_least(17)), ("value", "[ -]"),
         ("value", "[./]"), ("before", NUMBER_WORDS), ("before", OTHER_NUMBER_WORDS))),
    "secret": Candidates(
        SECRET,
        (("value", KEY_PREFIXES, DIGEST),
         ("value", "(?:[0-9]+[A-Za-z]+){4}", "^[^0-9]*[0-9]+[^0-9]*$|[A-Za-z]{3,}[/_-][A-Za-z]{3,}"),
         ("before", SECRET_WORDS, HASH_WORDS)),
        (("value", KEY_PREFIXES), ("value", "(?:[0-9]+[A-Za-z]+){4}"), ("value", "^.{20}"), ("value", DIGEST),
         ("value", "[A-Za-z]{3,}[/_-][A-Za-z]{3,}"), ("before", SECRET_WORDS), ("before", HASH_WORDS))),
    "name": Candidates(
        NAME,
        (("value", rf"^(?:{GIVEN_NAMES})\b", rf"^(?:{NO_NAMES}|{MONTHS})\b"),
         ("value", r"\p{Lu}\.", rf"\b(?:{PLACES})$"),
         ("before", NAME_WORDS, r"^$|[.!?|]\s*$"),
         ("value", rf"^(?:{GIVEN_NAMES})\x20(?:\p{{Lu}}\.\x20)?\S+$", rf"^(?!(?:{GIVEN_NAMES})\b)")),
        (("value", rf"^(?:{GIVEN_NAMES})\b"), ("value", rf"^(?:{NO_NAMES}|{MONTHS})\b"), ("value", r"\p{Lu}\."),
         ("value", rf"\b(?:{PLACES})$"), ("before", NAME_WORDS), ("before", r"^$|[.!?|]\s*$"))),
    "address": Candidates(
        ADDRESS,
        (("value", STREETS, rf"^[0-9]+ (?:{MONTHS})\b"),
         ("value", rf"(?:{STREETS})(?:\x20[0-9]+[a-z]?)?$", r"^(?:1[5-9]|20)[0-9]{2}\x20|^[0-9]+[a-z]?(?:\x20\S+)$"),
         ("before", ADDRESS_WORDS, COUNT_WORDS)),
        (("value", STREETS), ("value", rf"^[0-9]+ (?:{MONTHS})\b"), ("value", r"^(?:1[5-9]|20)[0-9]{2}\x20"),
         ("before", ADDRESS_WORDS), ("before", COUNT_WORDS))),
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of payment cards holds: every second digit from the right counts double, less 9 above 9."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(at % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda value: F.when(F.length(_digits(value)).between(12, 19), _luhn(_digits(value))).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sums_before(sizes: Column) -> Column:
    """For each number, the sum of those before it.

    Sums of blocks come first, so that no sum runs over all numbers before it
    and no array grows by one at a time.
    """
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")),
                         lambda block: total(F.slice(sizes, block * BLOCK + 1, BLOCK)))
    first = _let(blocks, lambda sums: F.transform(sums, lambda _, n: total(F.slice(sums, F.lit(1), n))))
    return _let(first, lambda starts: F.transform(sizes, lambda _, n: F.get(starts, F.floor(n / BLOCK).cast("int"))
                                                  + total(F.slice(sizes, n - n % BLOCK + 1, n % BLOCK))))


def _found(text: Column, pattern: str, needed: str | None = None) -> Column:
    """All matches, with their places in code points and the characters before each.

    Spark returns matches without places, but also the text between them;
    the lengths of both add up to the places.
    """
    def placed(pieces: Column) -> Column:
        sizes = F.transform(pieces, lambda piece: F.length(piece["gap"]) + F.length(piece["value"]))

        def span(piece: Column, start: Column) -> Column:
            begin = start + F.length(piece["gap"])
            return F.struct(begin.alias("start"), (begin + F.length(piece["value"])).alias("end"), piece["value"].alias("value"),
                            F.substring(piece["gap"], -CONTEXT, CONTEXT).alias("before"))

        return F.zip_with(pieces, _let(sizes, _sums_before), span)

    pieces = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.arrays_zip(
        values.alias("value"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)).alias("gap")))
    named = pieces.cast("array<struct<value:string,gap:string>>")
    likely = F.contains(text, F.lit(needed)) if needed else F.lit(True)
    return F.when(likely & text.rlike(pattern), _let(named, placed).cast(SPAN)).otherwise(F.array().cast(SPAN))


def _pattern_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_base``: the spans of the four patterns that pass their checks, as start, kind number and end."""
    def numbered(spans: Column, number: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    for kind, pattern in PATTERNS.items():
        check = CHECKS[kind]
        docs = docs.withColumn(f"_{kind}", F.filter(_found(F.col(text), pattern, NEEDED[kind]), lambda s: check(s["value"])))
    kinds = [numbered(F.col(f"_{kind}"), n) for n, kind in enumerate(PATTERNS)]
    return docs.withColumn("_base", F.sort_array(F.concat(*kinds))).drop(*(f"_{kind}" for kind in PATTERNS))


def _blanked(text: str, kind: str) -> Column:
    """The text with as many other characters in place of each match that passes its check, so that places stay."""
    pattern, check, needed = PATTERNS[kind], CHECKS[kind], NEEDED[kind]

    def filled(values: Column) -> Column:
        fill = F.transform(values, lambda value: F.when(check(value), F.repeat(F.lit("@"), F.length(value))).otherwise(value))
        return F.array_join(F.zip_with(F.split(text, pattern, -1), fill, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")

    likely = F.contains(text, F.lit(needed)) if needed else F.lit(True)
    return F.when(likely & F.col(text).rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), filled)).otherwise(F.col(text))


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """Add a column ``_<kind>`` for each of ``KINDS``: its spans in the text that the patterns leave."""
    docs = docs.withColumn("_rest", F.col(text))
    for kind in PATTERNS:
        docs = docs.withColumn("_rest", _blanked("_rest", kind))
    return docs.withColumns({f"_{kind}": _found(F.col("_rest"), asked.pattern) for kind, asked in KINDS.items()}).drop("_rest")


def _votes(kind: str, span: Column) -> Column:
    """Each labeler's vote on a candidate: 1 personal, -1 not, 0 none."""
    def vote(part: str, yes: str | None, no: str | None) -> Column:
        says = lambda pattern: span[part].rlike(pattern) if pattern else F.lit(False)
        return F.when(says(no), -1).when(says(yes), 1).otherwise(0)

    return F.array(*(vote(*labeler) for labeler in KINDS[kind].labelers))


def _facts(kind: str, span: Column) -> Column:
    """What the classifier sees: the answers as the bits of a number."""
    answers = (F.when(span[part].rlike(pattern), 1 << n).otherwise(0) for n, (part, pattern) in enumerate(KINDS[kind].facts))
    return sum(answers, F.lit(0))


def _inputs(facts: int, count: int) -> list[int]:
    """The bias and each of the facts."""
    return [1, *(facts >> n & 1 for n in range(count))]


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float], list[float]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the share of personal numbers, each labeler's reliability (how
    often a vote of it is right) and the probability for each pattern. A
    reliability stays between 0.55 and 0.95: labelers are taken to be better than a coin.
    """
    share, right = 0.5, [0.7] * (len(patterns[0][0]) if patterns else 0)
    chances: list[float] = []
    for _ in range(rounds):
        chances = []
        for votes, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right))
            chances.append(1 / (1 + math.exp(-odds)))
        total = sum(count for _, count in patterns)
        if not total:
            break
        share = min(0.95, max(0.05, sum(p * n for p, (_, n) in zip(chances, patterns)) / total))
        for j in range(len(right)):
            cast = [(p if votes[j] > 0 else 1 - p, n) for p, (votes, n) in zip(chances, patterns) if votes[j]]
            agreed, weight = sum(p * n for p, n in cast), sum(n for _, n in cast)
            right[j] = min(0.95, max(0.55, (agreed + 7) / (weight + 10)))
    return share, right, chances


def train(examples: list[tuple[int, float, int]], count: int, rounds: int = 500, rate: float = 0.5) -> list[float]:
    """Logistic regression on ``count`` facts, given as (facts, probability of being personal, rows); the bias comes first."""
    weights, total = [0.0] * (count + 1), sum(rows for _, _, rows in examples) or 1
    weighed = [(_inputs(facts, count), chance, rows / total) for facts, chance, rows in examples]
    for _ in range(rounds):
        slopes = [1e-3 * w for w in weights]
        for facts, chance, part in weighed:
            guess = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, facts))))
            for n, x in enumerate(facts):
                slopes[n] += part * (guess - chance) * x
        weights = [w - rate * s for w, s in zip(weights, slopes)]
    return weights


def personal_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base`` and ``candidates`` to every row: what the patterns find, and what the labelers are asked about.

    Both hold ``start``, ``kind`` as a number and ``end``; candidates also the
    ``votes`` and the ``facts`` for the classifier. Store these columns without
    the text to learn and decide from one search of the texts.
    """
    found = _candidates(_pattern_spans(docs.withColumn("_text", F.coalesce(text_col, F.lit(""))), "_text"), "_text")

    def judged(kind: str, number: int) -> Column:
        return F.transform(f"_{kind}", lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end"),
            _votes(kind, s).alias("votes"), _facts(kind, s).alias("facts")))

    candidates = F.concat(*(judged(kind, len(PATTERNS) + n) for n, kind in enumerate(KINDS)))
    return found.withColumns({"base": F.col("_base"), "candidates": candidates}).drop("_text", "_base", *(f"_{kind}" for kind in KINDS))


def fit_labelers(found: DataFrame) -> dict[str, list[float]]:
    """Learn from all ``candidates`` which ones of each kind are personal.

    What leaves Spark are counts: one for each kind, set of votes and facts. A
    kind without candidates gets weights that accept nothing.
    """
    counts = (found.select(F.inline("candidates")).groupBy("kind", "votes", "facts").count()
              .orderBy("kind", "votes", "facts").collect())
    weights = {}
    for number, (kind, asked) in enumerate(KINDS.items(), len(PATTERNS)):
        own = [row for row in counts if row["kind"] == number]
        _, _, chances = estimate([(tuple(row["votes"]), row["count"]) for row in own])
        weights[kind] = train([(row["facts"], chance, row["count"]) for row, chance in zip(own, chances)], len(asked.facts))
    return weights


def accept(found: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """Turn ``base`` and ``candidates`` into ``base_spans`` and ``spans``, as ``find_personal_data`` returns them."""
    kinds = F.array(*map(F.lit, [*PATTERNS, *KINDS]))
    named = lambda spans: F.transform(spans, lambda s: F.struct(F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    personal = F.array(*(F.array(*(F.lit(sum(w * x for w, x in zip(weights[kind], _inputs(facts, len(asked.facts)))) > 0)
                                   for facts in range(1 << len(asked.facts)))) for kind, asked in KINDS.items()))
    extra = F.transform(F.filter("candidates", lambda s: F.get(F.get(personal, s["kind"] - len(PATTERNS)), s["facts"])),
                        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return (found.withColumns({"base_spans": named(F.col("base")), "spans": named(F.sort_array(F.concat("base", extra)))})
            .drop("base", "candidates"))


def find_personal_data(docs: DataFrame, weights: dict[str, list[float]], text_col: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` to every row: arrays of ``kind``, ``start`` and ``end``.

    Places count code points, ends are exclusive, and spans are in the order
    of start, then kind. ``base_spans`` are those of the patterns; ``spans``
    also has what the classifier takes for personal among the candidates:
    ``number``, ``secret``, ``name`` and ``address``. Matches of one kind don't
    overlap; a match that fails its check is dropped. Null and empty texts have
    none. Input columns of these names are replaced, as are ``base`` and
    ``candidates``; names starting with ``_`` are reserved.
    """
    return accept(personal_candidates(docs, text_col), weights)
