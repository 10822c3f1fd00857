"""Extract visible text, title, meta tags and links from arbitrary HTML in one linear scan."""

import re
from html import unescape
from typing import NamedTuple

# Block-level elements go on separate lines; table cells are separated by a space.
_BLOCK_TAGS = """
    address article aside blockquote body br caption dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre
    section summary table tr ul
""".split()
_TAG_SEPARATORS = dict.fromkeys(_BLOCK_TAGS, "\0") | {"td": " ", "th": " "}
_TAG_SEPARATORS |= {
    f"/{name}": separator for name, separator in _TAG_SEPARATORS.items()
}

# The attribute that holds the URL for each element that links to another resource.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

_ATTRIBUTES = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
_MARKUP = re.compile(
    rf"""< (?: !-- .*? (?: --> | \Z )
             | [!?] [^>]*+ >?
             | (script|style|template|title) (?=[\s/>]) ({_ATTRIBUTES}) >? (.*?) (?= </\1 | \Z )
             | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Python rejects decimal integers with thousands of digits, and no valid code point is that large.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


class Page(NamedTuple):
    """A parsed page. ``text`` has one line per block, title first. Link URLs are not resolved."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def _unescape(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text


def _normalize_whitespace(text: str) -> str:
    text = _unescape(text)
    # Fast path: space is the only printable whitespace character, so most lines need no split.
    return (
        text.strip()
        if "  " not in text and text.isprintable()
        else " ".join(text.split())
    )


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): _unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating unclosed tags. Comments, scripts and styles produce no text."""
    leading_text, *parts = _MARKUP.split(html.replace("\0", "�"))
    fragments = [leading_text]
    title = None
    metas = []
    links = []
    open_anchor = None

    for raw_tag, raw_attributes, content, tag, attributes, tail in zip(
        *[iter(parts)] * 6
    ):
        if tag in _TAG_SEPARATORS:
            fragments.append(_TAG_SEPARATORS[tag] + tail)
            continue
        name = (tag or raw_tag or "").lower()
        if open_anchor is not None and name in ("a", "/a"):
            anchor, start = open_anchor
            anchor["text"], open_anchor = (
                _normalize_whitespace("".join(fragments[start:]).replace("\0", " ")),
                None,
            )
        if name in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or raw_attributes or "").get(
                _LINK_ATTRIBUTES[name]
            ):
                links.append(
                    {"path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}", "url": url}
                )
                open_anchor = (
                    (links[-1], len(fragments)) if name == "a" else open_anchor
                )
        elif name == "meta":
            metas.append(_parse_attributes(attributes))
        elif name == "title" and title is None:
            title = _normalize_whitespace(content or "")
        fragments.append(_TAG_SEPARATORS.get(name, "") + tail)

    lines = [
        title,
        *map(_normalize_whitespace, filter(None, "".join(fragments).split("\0"))),
    ]
    return Page("\n".join(filter(None, lines)), title, metas, links)
