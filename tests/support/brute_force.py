"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

from tests.support.compare import run_named_query, read_table_rows

Rule = tuple[str | None, dict[str, str]]


@dataclass
class Element:
    tag: str
    attributes: dict[str, str]
    text: str = ""

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    def matches(self, rule: Rule) -> bool:
        tag, required_attrs = rule
        actual_attrs = {
            *self.attributes.items(),
            *[("class", token) for token in self.classes],
        }
        return tag in (None, self.tag) and actual_attrs >= set(required_attrs.items())


class _ElementParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.path = [], []

    def handle_startendtag(self, tag, attrs):
        self.found.append(Element(tag, {name: value or "" for name, value in attrs}))

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(self.found[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        in_script_or_style = self.path and self.path[-1].tag in ("script", "style")
        for element in self.path[-1:] if in_script_or_style else self.path:
            element.text += data


def parse_elements(html: bytes) -> list[Element]:
    """Decode a page and extract its elements with the standard library's HTML parser."""
    charset_match = re.search(rb'<meta[^>]*charset="?([\w-]+)', html)
    if html.startswith(b"\xef\xbb\xbf"):
        encoding = "utf-8-sig"
    elif charset_match:
        encoding = charset_match[1].decode()
    else:
        encoding = (
            "utf-8" if html.decode(errors="ignore").encode() == html else "cp1252"
        )
    parser = _ElementParser()
    parser.feed(html.decode(encoding, "replace"))
    parser.close()
    return parser.found


def cleaned(text: str) -> str:
    return text.strip().replace("\n", " ")


def parse_pages(dataset_dir: str) -> list[dict]:
    """Parse captures of configured sites, adding ``elements``, per-rule ``matches`` and ``titles``."""
    rules_by_site: dict[str, dict[int, Rule]] = defaultdict(dict)
    for row in run_named_query(dataset_dir, "site_rules").to_pylist():
        _, attributes = rules_by_site[row["site"]].setdefault(
            row["rule_pos"], (row["tag"], {})
        )
        if row["attr_name"] is not None:
            attributes[row["attr_name"]] = row["attr_value"]
    pages = []
    for page in read_table_rows(dataset_dir, "page_captures"):
        if page["html"] is not None and page["site"] in rules_by_site:
            elements = parse_elements(page["html"])
            matches = [
                [element.text for element in elements if element.matches(rule)]
                for _, rule in sorted(rules_by_site[page["site"]].items())
            ]
            titles = list(
                dict.fromkeys(cleaned(text) for texts in matches for text in texts)
            )
            pages.append(
                {**page, "elements": elements, "matches": matches, "titles": titles}
            )
    return pages


def are_similar(words: Iterable[str], other_words: Iterable[str]) -> bool:
    words = frozenset(words)
    other_words = frozenset(other_words)
    return 5 * len(words & other_words) >= 3 * len(words | other_words)


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for node, neighbor in edges:
        if neighbor not in component_by_node[node]:
            merged = component_by_node[node] | component_by_node[neighbor]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def compute_page_rank(nodes: list, weights: Counter) -> dict:
    """Compute the PageRank fixed point by solving the linear system directly."""
    if not nodes:
        return {}
    transition_matrix = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores.tolist()))
