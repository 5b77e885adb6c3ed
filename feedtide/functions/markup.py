"""Element texts of HTML pages: the one step of ingest that has no built-in function.

Pages are read as they are written, without a browser's repairs: an end tag closes everything
opened since its start tag, a stray end tag is ignored, and nothing else closes before the page
ends. No tree is built, and text is kept only inside wanted elements. One regular expression splits
the page, which is several times faster than ``html.parser``; the tests compare the two.
"""

import codecs
import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit

# Ship this module with the tasks, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Page = bytes | str | None

# From the source of a start tag to its name, the keys it is wanted under, and whether it is empty.
_TagReader = Callable[[str], tuple[str, list, bool]]

# Links make most start tags unique, so only the latest tags of the latest sites are remembered.
_TAG_CACHE_SIZE = 128
_SELECTOR_CACHE_SIZE = 128

# The HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

_TAG_BODY = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN = re.compile(
    rf"""
      ((?:[^<]++|<(?![a-z!?/]))++)                       # text
    | <((script|style)(?=[\s/>]){_TAG_BODY})(?<!/)>      # an element that holds no markup,
      (.*?)(?:</\3(?=[\s/>])[^>]*>?|\Z)                  # and its content
    | <([a-z]{_TAG_BODY})>                               # start tag
    | </([a-z][^\s/>]*+)[^>]*+>                          # end tag
    | <!--.*?(?:-->|\Z) | <[!?/][^>]*+> | <.*            # comment, declaration, cut-off tag
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"[^\s/]+", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s"';]+)""", re.IGNORECASE)

# Eight significant digits are already beyond Unicode, so further ones change nothing.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_texts_by_rule(html: Column, rules: Column) -> Column:
    """For each rule, the texts of the elements it selects, in start-tag order.

    ``rules`` is a JSON array of objects with a ``tag`` and ``attributes``, either of which may be
    absent for "any". The page is read once, however many rules there are.
    """
    return arrow_udf(_select_batch, "array<array<string>>")(html, rules)


def extract_elements_with_class(html: Column, unless: Column | None = None) -> Column:
    """The ``tag``, ``class_tokens`` and ``digest`` of each element that has a class and some text.

    The digest is the SHA-256 of the text, cleaned as a title is. The texts themselves would grow
    with the square of a page's size, as every unclosed element holds all that follow it.

    ``unless`` holds rules as in `texts_by_rule`. A page that any of them matches gives no elements.
    """
    result = "array<struct<tag: string, class_tokens: array<string>, digest: binary>>"
    return arrow_udf(_classes_batch, result)(
        html, lit("[]") if unless is None else unless
    )


def _select_batch(pages: pa.Array, rule_lists: pa.Array) -> pa.Array:
    texts = (select(page) for page, select in _with_selectors(pages, rule_lists))
    return _to_arrow_array(texts, pa.list_(pa.list_(pa.string())))


def _classes_batch(pages: pa.Array, rule_lists: pa.Array) -> pa.Array:
    @_make_cached_tag_reader
    def classes(tag: str, attributes: dict[str, str]) -> list[tuple[str, list[str]]]:
        tokens = attributes.get("class", "").split()
        return [(tag, tokens)] if tokens else []

    def elements(page: Page) -> list[tuple]:
        return [
            (*key, sha256(title.encode()).digest())
            for key, text in _scan_elements(page, classes)
            if (title := text.strip().replace("\n", " "))
        ]

    fields = {
        "tag": pa.string(),
        "class_tokens": pa.list_(pa.string()),
        "digest": pa.binary(),
    }
    rows = _with_selectors(pages, rule_lists)
    found = ([] if any(select(page)) else elements(page) for page, select in rows)
    return _to_arrow_array(found, pa.list_(pa.struct(fields)))


def _with_selectors(
    pages: pa.Array, rule_lists: pa.Array
) -> Iterator[tuple[Page, Callable]]:
    """Each page with its `rule_selector`. One page at a time is copied out of the batch."""
    selector_for = lru_cache(_SELECTOR_CACHE_SIZE)(
        lambda rules: build_rule_selector(json.loads(rules))
    )
    for page, rules in zip(pages, rule_lists):
        yield page.as_py(), selector_for(rules.as_py())


def _to_arrow_array(results: Iterable[list], kind: pa.DataType) -> pa.Array:
    """Move each page's result into Arrow at once; ``pa.array`` would first gather all in Python."""
    parts = [pa.array([result], kind) for result in results]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def build_rule_selector(rules: list[dict]) -> Callable[[Page], list[list[str]]]:
    """`texts_by_rule` as a function of a single page."""

    @_make_cached_tag_reader
    def matching_rules(tag: str, attributes: dict[str, str]) -> list[int]:
        return [
            position
            for position, rule in enumerate(rules)
            if rule.get("tag", tag).lower() == tag
            and all(
                _matches_attribute(attributes, *wanted)
                for wanted in rule.get("attributes", {}).items()
            )
        ]

    def select(page: Page) -> list[list[str]]:
        texts: list[list[str]] = [[] for _ in rules]
        for position, text in _scan_elements(page, matching_rules) if rules else ():
            texts[position].append(text)
        return texts

    return select


def _matches_attribute(attributes: dict[str, str], name: str, value: str) -> bool:
    found = attributes.get(name.lower())
    if found is None:
        return False
    return found == value or (name.lower() == "class" and value in found.split())


def _make_cached_tag_reader(
    keys_of: Callable[[str, dict[str, str]], list],
) -> _TagReader:
    """Apply ``keys_of`` to start tags not seen lately: a site's pages repeat the same few."""

    @lru_cache(_TAG_CACHE_SIZE)
    def read(source: str) -> tuple[str, list, bool]:
        tag, attributes, is_empty = _parse_start_tag(source)
        return tag, keys_of(tag, attributes), is_empty

    return read


def _scan_elements(page: Page, read: _TagReader) -> Iterator[tuple]:
    """A (key, text) pair for every key that ``read`` gives an element, in start-tag order."""
    pieces: list[str] = (
        []
    )  # the texts inside wanted elements, each once however deep it lies
    found: list[tuple[list, str, list]] = (
        []
    )  # keys, raw content, and start and end in `pieces`
    open_elements: list[tuple[str, list | None]] = []
    open_tags: Counter[str] = Counter()
    open_wanted = 0

    for token in _TOKEN.finditer(decode(page)):
        text, raw_start, _, raw_content, start, end = token.groups("")
        if text:
            if open_wanted:
                pieces.append(_unescape(text))
        elif end:
            tag, closing = None, end.lower()
            while tag != closing and open_tags[closing]:
                tag, span = open_elements.pop()
                open_tags[tag] -= 1
                if span:
                    span[1] = len(pieces)
                    open_wanted -= 1
        elif start or raw_start:
            tag, keys, is_empty = read(start or raw_start)
            opens, span = start and not is_empty, None
            if keys:
                span = [len(pieces), None if opens else len(pieces)]
                found.append((keys, raw_content, span))
            if opens:
                open_elements.append((tag, span))
                open_tags[tag] += 1
                open_wanted += bool(keys)

    for keys, raw_content, span in found:
        text = raw_content + "".join(pieces[slice(*span)])
        yield from ((key, text) for key in keys)


def _unescape(text: str) -> str:
    """Decode character references, also those with more digits than Python will convert."""
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_start_tag(source: str) -> tuple[str, dict[str, str], bool]:
    """The name and attributes in a start tag's brackets, and whether its element is empty."""
    name = _TAG_NAME.match(source)
    tag = name[0].lower()
    attributes = {}
    end = name.end()
    for attribute in _ATTRIBUTE.finditer(source, end):
        key, *spellings = attribute.groups("")
        attributes[key.lower()] = _unescape("".join(spellings))
        end = attribute.end()
    return tag, attributes, tag in _VOID_TAGS or source.endswith("/", end)


def decode(page: Page) -> str:
    """Decode by byte-order mark, else declared charset, else UTF-8 if valid, else Windows-1252."""
    if not isinstance(page, bytes):
        return page or ""
    for mark, encoding in _BYTE_ORDER_MARKS.items():
        if page.startswith(mark):
            return page.decode(encoding, "replace")
    if declared := _find_declared_charset(page):
        return page.decode(declared, "replace")
    try:
        return page.decode("utf-8")
    except UnicodeDecodeError:
        return page.decode("windows-1252", "replace")


def _find_declared_charset(page: bytes) -> str | None:
    if b"charset" not in page.lower():
        return None
    for token in _TOKEN.finditer(page.decode("latin-1")):
        if token[5] and token[5][:4].lower() == "meta":
            tag, attributes, _ = _parse_start_tag(token[5])
            in_content = _CHARSET.search(attributes.get("content", ""))
            charset = attributes.get("charset") or (in_content and in_content[1])
            if tag == "meta" and charset and _is_ascii_compatible(charset):
                return charset
    return None


def _is_ascii_compatible(charset: str) -> bool:
    """A declaration that was legible as ASCII can only be true of an encoding that extends it."""
    probe = r"<meta +AGE- \u0061>"
    try:
        return probe.encode().decode(charset, "replace") == probe
    except (LookupError, ValueError):
        return False
