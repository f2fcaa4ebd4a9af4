"""Extract visible text and metadata from HTML in linear time. Malformed markup is handled as in a browser."""

import re
from html import unescape
from typing import NamedTuple

# Elements that begin and end a line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)

# Elements that link to another resource, mapped to the attribute that holds the URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "script": "src",
    "form": "action",
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template|noscript)(?![^\s/>])({_INSIDE_TAG})>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_INSIDE_TAG})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def parse_page(html: str) -> Page:
    """Extract the visible text (one line per block), first title, meta elements and links. URLs are not resolved."""
    lines, title, metas, links = [[]], None, [], []
    parts = iter(_MARKUP.split(html))
    lines[-1].append(next(parts))
    for hidden_tag, hidden_attributes, content, tag, attributes, text in zip(
        *[parts] * 6
    ):
        tag = (hidden_tag or tag or "").lower()
        attributes = hidden_attributes or attributes or ""
        if tag.lstrip("/") in BLOCK_TAGS:
            lines.append([])
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalise_text(content)
        if text:
            lines[-1].append(text)
    return Page(
        "\n".join(
            filter(None, (_normalise_text("".join(line)) for line in lines if line))
        ),
        title,
        metas,
        links,
    )


def _unescape_entities(text: str) -> str:
    # Replace oversized numeric references first: Python raises when parsing an integer with thousands of digits.
    return (
        unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _normalise_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes = {}
    for name, *value_groups in _ATTRIBUTE.findall(raw_attributes):
        attributes.setdefault(name.lower(), _unescape_entities("".join(value_groups)))
    return attributes
