"""Finding and masking credentials with a trigram index.

Each rule is a regular expression.  From its syntax tree follows a Boolean query over
trigrams that every match must contain: an AND of clauses, each an OR of trigram sets.
A segment of documents is indexed by the trigrams that any rule asks for (trigram to
document postings, in lower case); a rule's postings are intersected and united as its
query says, and only the documents left are searched with the expression itself.  Rules
without mandatory trigrams, such as plain runs of hexadecimal digits, search every
document.  Segments are slices of a task's rows, so nothing is shuffled and a lost task is
simply run again.

Defined results: a NULL text counts as empty and has no spans; repeated rows each get
their own result; texts of any length are searched whole; other columns are ignored by
:func:`find_secrets` and passed through by :func:`mask_secrets`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from re import _constants as syntax
from re import _parser as regex_parser

from riverbed.llm.arrow_rows import map_slices
from riverbed.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_chars`` or more."""
    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", group=2, min_chars=8),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

#: Published credential formats that the base rules do not cover.
FORMAT_RULES = (
    # Up to the matching end line, whatever header lines or escaped line breaks lie between;
    # of a key that is cut off, its header lines and what can be its text.
    SecretRule("private_key", r"-----BEGIN ((?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?)-----"
                              r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1-----"
                              r"|(?:(?:\s|\\+[nr])*+[A-Za-z-]+:\x20[^\n\\]*+)*+(?:[A-Za-z0-9+/=\s]|\\+[nr])*+)"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
)

SPAN_SCHEMA = ("doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
               "base_sha256 string, spans string")

#: A clause is an OR of trigram sets; a query is an AND of clauses.
Clause = frozenset[frozenset[str]]

_MOST_STRINGS = 128
_MOST_CLASS = 8


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _clause(strings: Iterable[str]) -> list[Clause]:
    """The clause that one of ``strings`` occurs; none if one is too short to tell."""
    sets = {_trigrams(s) for s in strings}
    if frozenset() in sets:
        return []
    return [frozenset(s for s in sets if not any(other < s for other in sets))]


def _class_strings(members) -> set[str] | None:
    found = set()
    for op, arg in members:
        if op is syntax.LITERAL:
            found.add(chr(arg).lower())
        elif op is syntax.RANGE and arg[1] - arg[0] < _MOST_CLASS:
            found.update(chr(c).lower() for c in range(arg[0], arg[1] + 1))
        else:
            return None
    return found if len(found) <= _MOST_CLASS else None


def _part(op, arg) -> tuple[set[str] | None, list[Clause]]:
    """Of one syntax node: all strings it can match if they are few, and its clauses."""
    if op is syntax.LITERAL:
        return {chr(arg).lower()}, []
    if op is syntax.IN:
        return _class_strings(arg), []
    if op is syntax.SUBPATTERN:
        return _sequence(arg[-1])
    if op is syntax.BRANCH:
        parts = [_sequence(alternative) for alternative in arg[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), []
        clauses = [_clause(strings) if strings is not None else own for strings, own in parts]
        return None, [frozenset().union(*(c[0] for c in clauses))] if all(clauses) else []
    if op in (syntax.MAX_REPEAT, syntax.MIN_REPEAT):
        least, most, body = arg
        strings, clauses = _sequence(body)
        if (least, most) == (0, 1):
            return (None if strings is None else strings | {""}), []
        if least == 0:
            return None, []
        return None, clauses if strings is None else _clause(strings)
    return None, []


def _sequence(nodes) -> tuple[set[str] | None, list[Clause]]:
    run, clauses, exact = {""}, [], True
    for op, arg in nodes:
        strings, own = _part(op, arg)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, strings)}
            continue
        exact = False
        clauses += _clause(run) + own
        run = {""} if strings is None else strings
    return (run, []) if exact else (None, clauses + _clause(run))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses over lower-case trigrams that every text with a match fulfils; an empty
    list if the expression demands no trigram."""
    strings, clauses = _sequence(regex_parser.parse(pattern))
    return clauses if strings is None else _clause(strings)


class TrigramIndex:
    """Postings of chosen trigrams over a segment of texts."""

    def __init__(self, texts: Sequence[str], trigrams: Iterable[str]):
        lowered = [t.lower() for t in texts]
        self.size = len(texts)
        self.postings = {g: {i for i, t in enumerate(lowered) if g in t} for g in trigrams}

    def candidates(self, query: list[Clause]) -> Iterable[int]:
        """Rows that fulfil every clause, in order; all rows for an empty query."""
        if not query:
            return range(self.size)
        return sorted(set.intersection(*(
            set().union(*(set.intersection(*(self.postings[g] for g in grams)) for grams in clause))
            for clause in query)))


class SecretScanner:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.trigrams = {g for _, _, query in self.rules for clause in query for s in clause for g in s}

    def spans(self, texts: Sequence[str]) -> list[list[tuple[int, int, int]]]:
        """For every text its ``(start, rule number, end)`` spans, sorted."""
        index = TrigramIndex(texts, self.trigrams)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for number, (rule, regex, query) in enumerate(self.rules):
            for row in index.candidates(query):
                found[row] += [(m.start(), number, m.end()) for m in regex.finditer(texts[row])
                               if len(m[rule.group]) >= rule.min_chars]
        for spans in found:
            spans.sort()
        return found


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def find_secrets(docs: DataFrame, extra_rules: Sequence[SecretRule] = FORMAT_RULES) -> DataFrame:
    """Secrets of every document, one row per input row.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start, then in the
    order of the rules; ``base_sha256`` digests the list of the base kinds alone, and
    ``n_assign``, ``n_access`` and ``n_hex`` count them."""
    rules = (*BASE_RULES, *extra_rules)
    kinds = [r.kind for r in rules]

    def start():
        scanner = SecretScanner(rules)

        def scan(batch):
            spans = scanner.spans(_texts(batch))
            name = lambda chosen: ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in chosen)
            count = lambda kind: [sum(k == kind for _, k, _ in s) for s in spans]
            base = [name(x for x in s if x[1] < len(BASE_RULES)) for s in spans]
            return {"doc_id": batch.column("doc_id"), "n_assign": count(0), "n_access": count(1),
                    "n_hex": count(2), "spans": [name(s) for s in spans],
                    "base_sha256": [hashlib.sha256(b.encode()).hexdigest() for b in base]}
        return scan

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start, SPAN_SCHEMA)


def _merged(spans: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Spans without their kinds, overlapping ones joined."""
    first = last = None
    for a, _, b in spans:
        if last is not None and a <= last:
            last = max(last, b)
        else:
            if last is not None:
                yield first, last
            first, last = a, b
    if last is not None:
        yield first, last


def mask_secrets(docs: DataFrame, mask: str = "[secret]",
                 extra_rules: Sequence[SecretRule] = FORMAT_RULES) -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; ``n_chars``, if
    there is such a column, follows the new text.  All other columns stay."""
    rules = (*BASE_RULES, *extra_rules)

    def run(batches):
        scanner = SecretScanner(rules)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = part.column(at).to_pylist()
                for row, spans in enumerate(scanner.spans([t or "" for t in texts])):
                    for a, b in reversed(list(_merged(spans))):
                        texts[row] = texts[row][:a] + mask + texts[row][b:]
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    masked = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents of a folder."""
    return find_secrets(read_table(spark, root, "documents"))
