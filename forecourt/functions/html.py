"""Extract scripts and links from HTML without building a DOM.

The patterns skip comments, scripts and complete tags to avoid false matches inside them.
Possessive quantifiers keep matching time linear and stack usage constant for any page size.
"""

from __future__ import annotations

import re

from forecourt.functions.literals import text_literal

_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
_UNQUOTED_VALUE = r"""["']?+((?>(?<=")[^"]*|(?<=')[^']*|[^\s>]*))["']?+"""
_REST_OF_TAG = rf"(?:[^>=]+|=\s*{_VALUE})*+"
_TAG = rf"<[a-zA-Z]{_REST_OF_TAG}>?"
_COMMENT = r"<!(?=--)(?s:.*?)(?:-->|\z)"

# Elements whose content is text, even where it looks like markup.
_TEXT_ELEMENTS = ("script", "style", "textarea", "title")
# These elements also appear in inline SVG, where they may be self-closing.
_SVG_ELEMENTS = ("style", "title")


def _opening_tag_pattern(tag: str) -> str:
    return rf"<(?i:{tag})(?=[\s/>])"


def _content_pattern(tag: str) -> str:
    return rf"(?:[^<]+|<(?!/(?i:{tag})[\s/>]))*+"


def _element_pattern(tag: str) -> str:
    not_self_closing = "(?<!/)" if tag in _SVG_ELEMENTS else ""
    return rf"{_opening_tag_pattern(tag)}{_REST_OF_TAG}{not_self_closing}>?{_content_pattern(tag)}"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a pattern that matches an opening tag up to the value of its first ``attribute``."""
    other_attribute = (
        rf"(?!(?i:{attribute})[\s/>=])[^\s/>][^\s/>=]*(?:\s*=\s*{_VALUE})?"
    )
    return rf"{_opening_tag_pattern(tag)}(?:[\s/]+|{other_attribute})*+(?i:{attribute})\s*+=\s*+"


def extract_script_text(html: str, script_id: str) -> str:
    """Extract the raw text of the first script element with this id, or ``''`` if there is none."""
    escaped_id = re.escape(script_id)
    target_tag = rf"""{_attribute_prefix_pattern("script", "id")}(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    other_markup = "|".join(
        [_COMMENT, *map(_element_pattern, _TEXT_ELEMENTS), _TAG, "<"]
    )
    pattern = rf"\A(?:[^<]+|(?!{target_tag})(?:{other_markup}))*+{target_tag}{_REST_OF_TAG}>({_content_pattern('script')})"
    return f"regexp_extract({html}, {text_literal(pattern)}, 1)"


def extract_link_tags(html: str) -> str:
    """Extract the opening ``a`` tags that contain ``//``, which covers every link that specifies a host."""
    pattern = "|".join(
        [
            _COMMENT,
            *map(_element_pattern, _TEXT_ELEMENTS),
            rf"({_opening_tag_pattern('a')}{_REST_OF_TAG})",
            _TAG,
        ]
    )
    return f"filter(regexp_extract_all({html}, {text_literal(pattern)}, 1), tag -> contains(tag, '//'))"


def extract_link_attribute(tag: str, name: str) -> str:
    """Extract an attribute value from a tag returned by :func:`extract_link_tags`, or ``''`` if it is missing."""
    return f"regexp_extract({tag}, {text_literal('^' + _attribute_prefix_pattern('a', name) + _UNQUOTED_VALUE)}, 1)"


def extract_absolute_links(html: str) -> str:
    """Extract HTTP(S) URLs from a page's ``a`` elements, decoding ``&amp;`` and removing fragments."""
    link_pattern = (
        rf"{_attribute_prefix_pattern('a', 'href')}{_UNQUOTED_VALUE}{_REST_OF_TAG}>"
    )
    pattern = "|".join([_COMMENT, _element_pattern("script"), link_pattern, _TAG])
    return f"""transform(
        filter(regexp_extract_all({html}, {text_literal(pattern)}, 1),
               href -> startswith(href, 'http://') OR startswith(href, 'https://')),
        href -> substring_index(replace(href, '&amp;', '&'), '#', 1))"""
