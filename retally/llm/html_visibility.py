"""Determine which elements a browser would display, using only the page's own markup.

Supports default styles, the ``hidden`` attribute, ``style`` attributes, and embedded stylesheet
rules that select on the tags, classes and ids of an element and its ancestors. Scripts, external
stylesheets and at-rules are not evaluated. A hidden body and an opacity of 0 are therefore ignored,
since scripts usually revert them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from retally.llm.html_tree import Element

# Elements whose content is metadata, code, or a fallback for browsers that lack a feature.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style "
    "template title video".split()
)
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)(\s*+!\s*+important)?"
)
_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]++|\*")
_COMPOUND_SELECTOR_PATTERN = re.compile(f"(?:{_SIMPLE_SELECTOR_PATTERN.pattern})++")
_DESCENDANT, _CHILD = " ", ">"


class _Declaration(NamedTuple):
    """A CSS declaration. Fields are in cascade order, so the greater tuple takes precedence."""

    important: bool
    inline: bool
    specificity: tuple[int, ...]
    order: int
    value: str


@dataclass(eq=False, slots=True)
class _SelectorNode:
    """A selector trie node. ``longer`` maps the next simple selector or combinator to a child node."""

    longer: dict[str, _SelectorNode] = field(default_factory=dict)
    declared: dict[str, _Declaration] = field(default_factory=dict)


class AncestorMatches(NamedTuple):
    """Selectors partially matched by an element's ancestors."""

    for_descendants: frozenset[_SelectorNode] = frozenset()
    for_children: tuple[_SelectorNode, ...] = ()


class StyleResolver:
    """Resolves ``display``, ``visibility`` and ``white-space`` from a page's stylesheets and attributes.

    Selectors are stored in a trie, so an element is only tested against those with a matching prefix.
    """

    def __init__(self, stylesheets: Iterable[str]):
        self._root = _SelectorNode()
        rules = (
            rule
            for stylesheet in stylesheets
            for rule in _iter_top_level_rules(stylesheet)
        )
        for order, (selectors, block) in enumerate(rules):
            declarations = _parse_declarations(block)
            for selector in selectors.split(",") if declarations else ():
                self._add(_steps(selector), declarations, order)

    def of(
        self, element: Element, ancestry: AncestorMatches
    ) -> tuple[dict[str, str], AncestorMatches]:
        """Return the element's own declared styles and the ancestor matches to pass to its children."""
        tag, attributes = element.tag, element.attributes
        if (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or tag == "dialog"
            and "open" not in attributes
        ):
            return {"display": "none"}, ancestry
        declarations = (
            list(_parse_declarations(attributes["style"]).items())
            if "style" in attributes
            else []
        )
        if self._root.longer:
            matched, ancestry = self._match(element, ancestry)
            declarations += [
                item for selector in matched for item in selector.declared.items()
            ]
        return {
            name: declaration.value for name, declaration in sorted(declarations)
        }, ancestry

    def _add(
        self, tokens: list[str], declarations: dict[str, _Declaration], order: int
    ) -> None:
        node = self._root
        for token in tokens:
            node = node.longer.setdefault(token, _SelectorNode())
        first_chars = [token[0] for token in tokens]
        specificity = (
            first_chars.count("#"),
            first_chars.count("."),
            sum(map(str.isalpha, first_chars)),
        )
        for name, declaration in declarations.items():
            ranked = declaration._replace(
                inline=False, specificity=specificity, order=order
            )
            node.declared[name] = max(ranked, node.declared.get(name, ranked))

    def _match(
        self, element: Element, ancestry: AncestorMatches
    ) -> tuple[list[_SelectorNode], AncestorMatches]:
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        simple_selectors = {
            "*",
            element.tag,
            f"#{element.attributes.get('id', '')}",
            *classes,
        }
        matched, frontier = [], [
            self._root,
            *ancestry.for_descendants,
            *ancestry.for_children,
        ]
        while frontier := [
            node.longer[name]
            for node in frontier
            for name in node.longer.keys() & simple_selectors
        ]:
            matched += frontier

        def follow_combinator(combinator: str) -> tuple[_SelectorNode, ...]:
            return tuple(
                node.longer[combinator] for node in matched if combinator in node.longer
            )

        return matched, AncestorMatches(
            ancestry.for_descendants.union(follow_combinator(_DESCENDANT)),
            follow_combinator(_CHILD),
        )


def _steps(selector: str) -> list[str]:
    """Tokenize into simple selectors and combinators. Unsupported syntax gives no tokens and never matches."""
    tokens: list[str] = []
    for part in selector.replace(_CHILD, f" {_CHILD} ").split():
        if part == _CHILD and tokens:
            tokens[-1] = _CHILD
        elif _COMPOUND_SELECTOR_PATTERN.fullmatch(part):
            tokens += [
                *sorted(
                    {
                        name if name[0] in ".#" else name.lower()
                        for name in _SIMPLE_SELECTOR_PATTERN.findall(part)
                    }
                ),
                _DESCENDANT,
            ]
        else:
            return []
    return tokens[:-1] if tokens[-1:] == [_DESCENDANT] else []


def _parse_declarations(block: str) -> dict[str, _Declaration]:
    """Return the highest-precedence declaration of each property, ranked as an inline style."""
    matches = enumerate(_DECLARATION_PATTERN.findall(block.lower()))
    return dict(
        sorted(
            (name, _Declaration(bool(important), True, (), order, value))
            for order, (name, value, important) in matches
        )
    )


def _iter_top_level_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    tokens = re.split("([{}])", _COMMENT_PATTERN.sub("", stylesheet))
    depth, selectors = 0, ""
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
