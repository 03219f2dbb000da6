"""Language-agnostic lexer for assignments in source code and configuration files, including those embedded in prose.

A first pass finds every assignment target. Values are lexed lazily, across brackets, line continuations and
indented blocks, and the names they reference are then resolved against all assignments, earlier or later. No position
is lexed twice, so the running time is linear in the length of the text.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""<(?P<tag>[A-Za-z_][\w.-]*+)>                                                      # <name>
      | (?:\#[ \t]*+define|\bENV|\bsetenv)[ \t]++(?P<macro>\w++)(?=[ \t]++[^=])           # define name
      | \b(?:define|put|setenv|setdefault|setProperty)\(["'](?P<setting>[\w.-]++)["'],    # put("name",
      | \b(?:var|const|Dim)\ ++(?P<typed>\w++)\ ++(?:As\ \w++|string|\[\]byte|any)\ *+=   # var name string =
      | (?<![\w.])(?P<several>(?:[\w.]++,\ *+){1,15}[\w.]++)[)\]]?[ \t]*+:?=(?![=>])      # one, other =
      | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)                                      # name =, "name":, name: T =
        (?:\\?["'](?:\]|\ +value)?|\[\d*+\])?[ \t]*+(?::\ [\w.&\[\]]++\ =|[:+?]=|=>|=(?!=)|:(?!:|//))""",
    re.VERBOSE | re.ASCII,
)
# Matches an opening bracket, including that of a wrapper call or a config lookup with a default; a string in any
# quote style, including escaped quotes; a `$reference`; or a bare word that is neither called nor indexed.
_VALUE_PATTERN = re.compile(
    r"""(?P<open>(?:new\ )?(?:\[\]byte|String(?:::from)?|SecretStr|bytes|str)\(
               | (?:\w{1,20}\.){0,3}(?:get|getenv|getProperty|fetch)\(["'][\w.-]++["'],
               | [(\[])
      | [bfru@]{0,2}(?P<quote>"{3}|'{3}|\\?["'`])(?P<quoted>(?:[^\\"'`]++|(?!(?P=quote))\\?+.)*+)(?P=quote)
      | \$\{?(?P<reference>[A-Za-z_][\w.]*+)\}?
      | (?P<bare>(?:[^\s"'`,;:=&?<>(){}\[\]\\]++|\\(?![\s"'`]))++=*+)(?![(\[])""",
    re.VERBOSE | re.DOTALL,
)
_NEXT_TOKEN_PATTERN = re.compile(
    r"""(?P<close>[)\]])|(?P<comma>,)|(?P<joiner>\s*+\+|\.\.?|\|\||\?\?|or\b|(?=[bfru]?["'$]))"""
)
_INLINE_WHITESPACE_PATTERN = re.compile(r"(?:[ \t]|\\\r?\n)*+")
_MULTILINE_WHITESPACE_PATTERN = re.compile(r"(?:\s|\\\r?\n|(?:#|//)[^\n]{0,200}+\n)*+")

_BLOCK_HEADER_PATTERN = re.compile(r"[ \t]*+(?P<verbatim>[|>][+-]?)?[ \t]*+\r?\n")
_BLOCK_LINE_PATTERN = re.compile(
    r"(?:[ \t]*+\r?\n)*+(?P<indent>[ \t]*+(?:- )?)(?P<body>[^\r\n]++)\r?\n?"
)
_LINE_END_PATTERN = re.compile(r"[ \t]*+(?:[\r\n#]|\Z)")
_WORD_END_PATTERN = re.compile(r"""[\s&;"'<]|\Z""")

_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{([\w.]++)\}|\$(\w++)")
_IDENTIFIER_PATTERN = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+[.!]*+")


class ParsedValue(NamedTuple):
    """A value's literal spans (``literals``) and the indices of the assignments it references (``sources``)."""

    literals: list[tuple[int, int]]
    sources: list[int]


class _Operand(NamedTuple):
    """One operand of a value. ``form`` is ``quoted``, ``reference``, ``bare``, or ``plain`` if quotes are optional."""

    form: str
    start: int
    end: int


class Assignments:
    """The assignments in a text, indexed in order of appearance. ``names`` holds their target names."""

    def __init__(self, text: str):
        self.text, self.names = text, []
        self._targets: list[tuple[re.Match, int]] = []
        self._numbers: dict[str, list[int]] = defaultdict(list)
        for target in _TARGET_PATTERN.finditer(text):
            for tuple_index, name in enumerate(
                map(str.strip, target[target.lastgroup].split(","))
            ):
                self._numbers[name].append(len(self.names))
                self._targets.append((target, tuple_index))
                self.names.append(name)
        self._target_starts = {target.start() for target, _ in self._targets}
        self._operands: dict[int, list[list[_Operand]]] = {}
        self._lexed: set[int] = set()

    def value(self, index: int) -> ParsedValue:
        """Parse an assignment's value. A name resolves to its latest preceding assignment, or else to its first."""
        target, tuple_index = self._targets[index]
        if target.end() not in self._operands:
            self._operands[target.end()] = self._lex(target)
        literals, referenced_names = [], (
            [self.names[index]] if target[0].endswith("+=") else []
        )
        for operand in self._operands[target.end()][tuple_index]:
            lexeme = self.text[operand.start : operand.end]
            referenced_names += (
                map("".join, _INTERPOLATION_PATTERN.findall(lexeme))
                if operand.form == "quoted"
                else [lexeme]
            )
            if self._is_literal(operand):
                literals.append((operand.start, operand.end))
        candidates = (
            self._numbers[name] for name in referenced_names if name in self._numbers
        )
        return ParsedValue(
            literals,
            [
                indices[max(bisect_left(indices, index - tuple_index) - 1, 0)]
                for indices in candidates
            ],
        )

    def _is_literal(self, operand: _Operand) -> bool:
        """Check for a literal. Unquoted alphabetic words count as variables or prose unless quotes are optional."""
        lexeme = self.text[operand.start : operand.end]
        if operand.form in ("quoted", "reference"):
            return operand.form == "quoted" and bool(lexeme)
        is_plain_text = operand.form == "plain" and lexeme.replace("-", "").isalpha()
        return lexeme not in self._numbers and (
            is_plain_text or not _IDENTIFIER_PATTERN.fullmatch(lexeme)
        )

    def _lex(self, target: re.Match) -> list[list[_Operand]]:
        """Return the operands assigned to each name in a target."""
        if target[0].endswith(":") and (
            header := _BLOCK_HEADER_PATTERN.match(self.text, target.end())
        ):
            return [list(self._block(target, header))]
        num_names = target[target.lastgroup].count(",") + 1
        allows_unquoted = self.text[target.end(target.lastgroup) : target.end()] in (
            "=",
            ">",
        )
        items = self._items(
            target.end(), num_names > 1, _WORD_END_PATTERN if allows_unquoted else None
        )
        if len(items) == num_names and any(
            self._is_meant(operand) for operand in items[-1]
        ):
            return items
        # Assign only to the last name: earlier ones may be unrelated, as in `connect(host, password=...)`.
        return [*[[]] * (num_names - 1), items[0]]

    def _is_meant(self, operand: _Operand) -> bool:
        return (
            self._is_literal(operand)
            or self.text[operand.start : operand.end] in self._numbers
        )

    def _items(
        self, start: int, is_tuple: bool, plain_end: re.Pattern | None
    ) -> list[list[_Operand]]:
        """Lex the operands of a value or of each tuple element. A word from ``start`` to ``plain_end`` is ``plain``."""
        items = [[]]
        depth = 0
        position = start
        last_kind = "start"
        while True:
            expects_value = last_kind in ("start", "open", "comma", "joiner")
            skip_pattern = (
                _MULTILINE_WHITESPACE_PATTERN
                if depth or last_kind in ("comma", "joiner")
                else _INLINE_WHITESPACE_PATTERN
            )
            position = skip_pattern.match(self.text, position).end()
            if expects_value and (
                position in self._lexed
                or (last_kind != "start" and position in self._target_starts)
            ):
                return items
            if not (
                token := (
                    _VALUE_PATTERN if expects_value else _NEXT_TOKEN_PATTERN
                ).match(self.text, position)
            ):
                return items
            if expects_value:
                self._lexed.add(position)
            last_kind, position = token.lastgroup, token.end()
            depth += (last_kind == "open") - (last_kind == "close")
            if depth < 0 or (last_kind == "comma" and not depth and not is_tuple):
                return items
            if last_kind == "comma" and is_tuple:
                items.append([])
            elif last_kind in ("quoted", "reference", "bare"):
                is_standalone = (
                    token.start() == start
                    and plain_end
                    and plain_end.match(self.text, position)
                )
                items[-1].append(
                    _Operand(
                        "plain" if last_kind == "bare" and is_standalone else last_kind,
                        *token.span(last_kind),
                    )
                )

    def _block(self, target: re.Match, header: re.Match) -> Iterator[_Operand]:
        """Yield the operands of a YAML-style indented block: a block scalar, a list, or a value on its own line."""
        key_indent = target.start() - self.text.rfind("\n", 0, target.start()) - 1
        position = header.end()
        while (line := _BLOCK_LINE_PATTERN.match(self.text, position)) and len(
            line["indent"]
        ) > key_indent:
            start, position = line.start("body"), line.end()
            if start in self._lexed or (
                start in self._target_starts and not header["verbatim"]
            ):
                return
            if header["verbatim"]:
                self._lexed.add(start)
                yield _Operand("quoted", start, start + len(line["body"].rstrip()))
            else:
                yield from self._items(start, False, _LINE_END_PATTERN)[0]
