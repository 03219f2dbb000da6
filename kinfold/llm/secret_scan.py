"""Secret scanning: known patterns, and literals that flow into a sensitive name through assignments.

Assignments in source code and configuration files are lexed into names and operands. Constants are propagated
through variables, concatenation and interpolation, so ``a = "..."; db_password = a`` flags the literal. Its
score is the sensitivity of the name multiplied by the estimated strength of the value.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.llm.arrays import iter_text_chunks
from kinfold.llm.assignments import Assignments
from kinfold.llm.columns import sanitize_text

# Finding kinds detected by regex alone: (pattern, capture group holding the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}

# Confidence that a word in an identifier, or two adjacent words, indicates a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "accesskey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        ["token", "pwd", "credential", "credentials", "signingkey", "encryptionkey"],
        0.9,
    ),
    **dict.fromkeys(
        ["pass", "auth", "authorization", "bearer", "sessionkey", "licensekey"], 0.7
    ),
}

# Identifier suffixes that indicate metadata about a secret rather than the secret itself.
NON_SENSITIVE_SUFFIXES = frozenset(
    "count dir env field file header id label length name path prompt type uri url".split()
)

# Entropy, estimated from length and alphabet size, at which a value reaches the maximum strength.
HIGH_ENTROPY_BITS = 32

# Placeholders and flag values, which are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"""change.?(?:me|it) | (?:your|example|dummy)[\w -]* | redacted | <.*> | \$\w+ | [$#]?\{.*\} | %\w+%
      | true | false | none | null | required | optional | enabled | disabled""",
    re.VERBOSE | re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_ARROW_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A span in code points, end exclusive. Only ``literal`` findings have a ``name``: the one they flow into."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0


def scan_secrets(
    docs: DataFrame, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with every :class:`Finding` in the full text, sorted by start and then by kind.

    Kinds are ordered as in ``PATTERNS``, followed by ``literal``. Pattern findings span the whole match, and literal
    findings only the value. Spans of different kinds may overlap. Rows are scanned independently, so duplicate rows
    get identical results. Null or empty text has no findings. An existing ``secrets`` column is replaced, other
    columns are preserved, and empty input is supported.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: long, end: long, name: string, score: double>>"
    )
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [find_secrets(text, min_score) for text in texts.to_pylist()],
                pa.list_(_ARROW_FINDING_TYPE),
            )

    return docs.withColumn("secrets", scan(sanitize_text(text_col)))


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text. Runs in time linear in the text length."""
    findings = [
        Finding(kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    findings += (
        _find_exposed_literals(Assignments(text), min_score)
        if _contains_sensitive_word(text)
        else []
    )
    return sorted(findings, key=lambda finding: finding.start)


def _contains_sensitive_word(text: str) -> bool:
    normalized = (
        text.encode("ascii", "ignore")
        .lower()
        .translate(None, b"0123456789_.-")
        .decode()
    )
    return any(word in normalized for word in SENSITIVE_WORDS)


def _score_name_sensitivity(name: str) -> float:
    parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
    if not parts or parts[-1] in NON_SENSITIVE_SUFFIXES:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*parts, *map(str.__add__, parts, parts[1:])]
    )


@dataclass
class _Constant:
    """A resolved value: its literal spans, source assignments, length and alphabet."""

    literals: list[tuple[int, int]]
    sources: list[int]
    length: int = 0
    alphabet: set[str] = field(default_factory=set)

    def extend(self, length: int, alphabet: set[str]) -> None:
        self.length = min(self.length + length, HIGH_ENTROPY_BITS)
        # This many distinct characters already gives the maximum strength, so there is no need to track more.
        if len(self.alphabet) < HIGH_ENTROPY_BITS:
            self.alphabet.update(islice(alphabet, HIGH_ENTROPY_BITS))

    def strength(self) -> float:
        """Return the estimated entropy of the value, normalized to the range 0 to 1."""
        return min(
            self.length * math.log2(len(self.alphabet) or 1) / HIGH_ENTROPY_BITS, 1.0
        )


def _resolve_constants(
    assignments: Assignments, target_indices: Iterable[int]
) -> dict[int, _Constant]:
    """Resolve the target assignments and their transitive dependencies. Circular references contribute nothing."""
    constants: dict[int, _Constant] = {}
    stack = [(index, False) for index in target_indices]
    while stack:
        index, sources_resolved = stack.pop()
        if sources_resolved:
            for source in map(constants.get, constants[index].sources):
                constants[index].extend(source.length, source.alphabet)
        elif index not in constants:
            literals, sources = assignments.value(index)
            constant = constants[index] = _Constant(
                [], [source for source in sources if source != index]
            )
            for start, end in literals:
                if not _PLACEHOLDER_PATTERN.fullmatch(assignments.text, start, end):
                    constant.literals.append((start, end))
                    constant.extend(end - start, set(assignments.text[start:end]))
            stack += [(index, True), *((source, False) for source in sources)]
    return constants


def _find_exposed_literals(
    assignments: Assignments, min_score: float
) -> Iterator[Finding]:
    """Propagate scores back to source assignments, highest first, so each literal gets its maximum score."""
    weights = {
        index: weight
        for index, weight in enumerate(map(_score_name_sensitivity, assignments.names))
        if weight
    }
    constants = _resolve_constants(assignments, weights)
    scores = {
        index: weight * constants[index].strength() for index, weight in weights.items()
    }
    for index in sorted(scores, key=scores.get, reverse=True):
        stack = [index] if scores[index] >= min_score else []
        while stack:
            if constant := constants.pop(stack.pop(), None):
                stack += constant.sources
                for span in constant.literals:
                    yield Finding(
                        "literal", *span, assignments.names[index], scores[index]
                    )
