"""Secrets in texts, found by a trigram index and confirmed by regular expressions.

Each rule's expression is turned into a Boolean query over trigrams: three-character strings
that any match must contain, whatever its letter case.  The index lists, for each trigram
that some rule asks for, the documents that hold it.  A rule's expression then runs only on
documents in which the postings satisfy its query.  A rule without mandatory trigrams, such
as a long run of hexadecimal digits, runs on every text.

Everything is a DataFrame operation.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.columns import put_back, set_aside


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  ``pattern`` matches are kept if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials given by name, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""",
         group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Keys and tokens with a fixed published form.
TOKEN_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + TOKEN_RULES
#: Different strings that one stretch of an expression may stand for before it is cut.
MOST_STRINGS = 64
SPANS = "array<struct<start: bigint, rule: int, end: bigint, kind: string>>"


def _strings(item) -> set[str] | None:
    """All strings that a parsed item can match, in lower case; None if there are too many."""
    op, value = item
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.IN:
        found = set()
        for kind, x in value:
            if kind is ops.LITERAL:
                found.add(chr(x).lower())
            elif kind is ops.RANGE and x[1] - x[0] < MOST_STRINGS:
                found |= {chr(c).lower() for c in range(x[0], x[1] + 1)}
            else:
                return None
        return found if len(found) <= 8 else None
    if op is ops.SUBPATTERN:
        return _joined(value[-1])
    if op is ops.BRANCH:
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and value[1] <= 1:
        once = _joined(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for item in items:
        part = _strings(item)
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What every match of ``pattern`` contains: of each list, all trigrams of one member.

    An empty result means that a match need not contain any particular trigram.
    """
    def stretches(items):
        run = {""}
        for item in items:
            part = _strings(item)
            if part is not None and len(run) * len(part) <= MOST_STRINGS:
                run = {a + b for a, b in product(run, part)}
                continue
            yield run
            run = part or {""}
            if part is None and item[0] is ops.SUBPATTERN:
                yield from stretches(item[1][-1])
            elif part is None and item[0] is ops.MAX_REPEAT and item[1][0] > 0:
                yield from stretches(item[1][2])
        yield run

    query = []
    for run in stretches(parser.parse(pattern)):
        run = {s for s in run if not any(other != s and other in s for other in run)}
        # Trigrams side by side from the end say nearly as much as overlapping ones.
        options = {frozenset(s[i - 3:i] for i in range(len(s), 2, -3)) for s in run}
        options = {x for x in options if not any(y < x for y in options)}
        if frozenset() not in options and options not in query:
            query.append(options)
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id): the documents in which each trigram occurs, in either letter case."""
    held = F.array_compact(F.array(*[F.when(F.col("folded").contains(t), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.lower("text").alias("folded")).select(
        F.explode(held).alias("trigram"), "doc_id")


def _candidates(docs: DataFrame, queries: dict[int, list]) -> DataFrame:
    """(candidate_id, rules): the rules whose trigram queries a document's postings satisfy."""
    trigrams = sorted({t for query in queries.values() for options in query for x in options for t in x})
    lists = trigram_postings(docs, trigrams).groupBy(F.col("doc_id").alias("candidate_id")).agg(
        F.collect_set("trigram").alias("held"))

    def met(query: list) -> Column:
        result = F.lit(True)
        for options in query:
            one = F.lit(False)
            for wanted in options:
                one = one | (F.size(F.array_intersect(
                    "held", F.array(*[F.lit(t) for t in sorted(wanted)]))) == len(wanted))
            result = result & one
        return result

    rules = F.array_compact(F.array(*[F.when(met(query), F.lit(i)) for i, query in queries.items()]))
    return lists.select("candidate_id", rules.alias("rules")).filter(F.size("rules") > 0)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Places of a rule's matches.  The text between matches and the matches themselves,
    taken in turn, give the offsets in characters."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    kept = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(
            F.coalesce(x["kept"] >= rule.least, F.lit(False)), F.concat(state["found"], F.array(span)))
            .otherwise(state["found"]).alias("found"))

    zipped = F.arrays_zip(between.alias("gap"), hits.alias("hit"), kept.alias("kept"))
    return F.aggregate(zipped, start, step, lambda state: state["found"])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, output: str = "secrets") -> DataFrame:
    """``docs`` (doc_id, text and any others) with the secrets of each text in ``output``.

    ``output`` is an array of (start, rule, end, kind), sorted by start and then by the rule's
    place in ``rules``; offsets count characters and the end is exclusive.  For one rule,
    matches are the leftmost that do not overlap.  Null and empty texts have an empty array.
    Every row is kept, whether its id is null, repeated or unique.  Other columns may have any
    names; an existing column ``output`` is replaced.
    """
    names = [c for c in docs.columns if c != output]
    docs = set_aside(docs)
    queries = {i: query for i, rule in enumerate(rules) if (query := trigram_query(rule.pattern))}
    candidates = _candidates(docs, queries) if queries else None
    if candidates is not None:
        docs = docs.join(candidates.withColumnRenamed("rules", "_rules").hint("shuffle_hash"),
                         docs["doc_id"].eqNullSafe(F.col("candidate_id")), "left")
    text, none = F.col("text"), F.array().cast(SPANS)
    found = []
    for number, rule in enumerate(rules):
        due = F.array_contains("_rules", number) if number in queries else text.rlike(rule.pattern)
        found.append(F.when(due, _spans(text, rule, number)).otherwise(none))
    return put_back(docs.withColumn("_found", F.array_sort(F.concat(*found))), names, "_found") \
        .withColumnRenamed("_found", output)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones by a single
    mark.  All rows and columns stay, and texts without secrets are unchanged."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"),
                          F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        apart = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_secrets", start, step, lambda state: F.concat(
        state["out"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), F.length("text"))))
    return put_back(scan_secrets(set_aside(docs), rules, "_secrets").withColumn(
        "text", F.when(F.size("_secrets") > 0, clean).otherwise(F.col("text"))), docs.columns)
