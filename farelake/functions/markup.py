"""Finding elements in HTML with built-in string functions.

`number_tags` writes each tag's nesting depth into it: `<p><b>x</b></p>` becomes
`<1:p><2:b>x<2:/b><1:/p>`. An element then ends at the next tag of the same depth, which a regular
expression can find however deep the nesting. Tags must be balanced and attributes quoted, as
they are in a page that a browser has serialised.

An *element* below is its numbered markup from after the opening '<' up to its closing tag.
"""

import re
from collections.abc import Sequence
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    str_to_map,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from farelake.functions.binding import ColumnOrName, as_column, let

# The HTML elements that have no closing tag.
VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
# The named character references of HTML 4 and XML, as 'name:code point' pairs.
NAMED_ENTITIES = ",".join(
    f"{name}:{number}" for name, number in (name2codepoint | {"apos": ord("'")}).items()
)

_ENTITY_PATTERN = r"^&(#\d{1,7}|#[xX]\p{XDigit}{1,6}|\w{2,8});"
# Nothing backtracks into a possessive group, so the runs inside are left greedy, which Java matches faster.
_TAG_REST = """(?:[^>"=]+|"[^"]*"|=(?:'[^']*+')?+)*+>"""
_NAME_END = r"(?=[\s/>])"
_OTHER_ATTRIBUTES = r"""(?:\s++[^\s=>]++(?:="[^"]*+"|='[^']*+')?+)*?"""
_ATTRIBUTE_VALUE = """["']((?<=")[^"]++|(?<=')[^']++)"""
_INVISIBLE = rf"(?s)<(?:!--.*?-->|(?i:(script|style){_NAME_END}.*?</\1\s*>))"
_UNPAIRED_TAG = (
    rf"</?(?i:{VOID_ELEMENTS}){_NAME_END}{_TAG_REST}|<[A-Za-z]{_TAG_REST}(?<=/>)"
)
_PAIRED_TAG_AND_TEXT = (
    rf"<(/?[A-Za-z]{_TAG_REST}(?:[^<]+|<(?!/?[A-Za-z])|{_UNPAIRED_TAG})*+)"
)
_DEPTH_RANGE = 1 << 32


def _opening_tag_pattern(
    tag: str, class_token: str | None = None, *other_tokens: str
) -> str:
    name = rf"(?i:{tag}){_NAME_END}"
    if class_token is None:
        return name
    tokens = "|".join(map(re.escape, (class_token, *other_tokens)))
    quoted = "|".join(
        rf"{quote}(?:[^{quote}]*\s)?(?:{tokens})[\s{quote}]" for quote in "\"'"
    )
    return rf"{name}{_OTHER_ATTRIBUTES}\s++(?i:class)=(?:{quoted})"


def strip_invisible(html: ColumnOrName) -> Column:
    """The page without comments, scripts and styles."""
    return regexp_replace(html, _INVISIBLE, "")


def has_element(shown: ColumnOrName, tag: str, class_token: str) -> Column:
    """Whether `visible` HTML has an element with this tag and class token. The search ends at the first."""
    return as_column(shown).rlike("<" + _opening_tag_pattern(tag, class_token))


def count_elements(html: ColumnOrName, tag: str, class_token: str) -> Column:
    """How many elements of raw, unnumbered HTML have this tag and class token."""
    return regexp_count(
        strip_invisible(html), lit("<" + _opening_tag_pattern(tag, class_token))
    )


def annotate_tag_depths(html: ColumnOrName) -> Column:
    """The page without comments, scripts and styles, and with the depth written into each paired tag."""
    return annotate_visible_tag_depths(strip_invisible(html))


def annotate_visible_tag_depths(shown: ColumnOrName) -> Column:
    """`number_tags` for HTML that `visible` has already cleared."""
    pieces = regexp_extract_all(
        concat(lit("<page>"), shown), lit(_PAIRED_TAG_AND_TEXT), 1
    )

    def with_depth(piece: Column, depth: Column) -> Column:
        return concat(lit("<"), depth.cast("string"), lit(":"), piece)

    return let(
        pieces,
        lambda tags: array_join(
            zip_with(tags, _compute_tag_depths(tags), with_depth), ""
        ),
    )


def _compute_tag_depths(tags: Column) -> Column:
    """The depth of each tag, without a running sum.

    The k-th opening tag, at position p, follows k opening and p - k closing tags, and likewise for
    closing tags. Position and depth are packed into one number, so sorting restores the page order.
    """
    positions = sequence(lit(0), size(tags) - 1)
    opening = transform(
        F.filter(positions, lambda p: ~tags[p].startswith("/")),
        lambda p, k: p * _DEPTH_RANGE + pmod(2 * k - p, _DEPTH_RANGE),
    )
    closing = transform(
        F.filter(positions, lambda p: tags[p].startswith("/")),
        lambda p, k: p * _DEPTH_RANGE + pmod(p - 2 * k - 1, _DEPTH_RANGE),
    )
    return transform(
        sort_array(concat(opening, closing)), lambda packed: packed % _DEPTH_RANGE
    )


def _element_pattern(tag: str, class_token: str | None) -> str:
    """Matches an element as group 1. It consumes only the '<', so nested matches are found too."""
    return (
        rf"<(?=((\d++):{_opening_tag_pattern(tag, class_token)}(?:[^<]+|<(?!\2:/))*+))"
    )


def _extract_first_match(markup: ColumnOrName, pattern: str) -> Column:
    """Group 1 of the first match, or null. The rest of the markup is not searched."""
    return let(
        regexp_extract(markup, pattern, 1), lambda found: when(found != "", found)
    )


def find_outermost(
    markup: ColumnOrName, tags: Sequence[str], class_tokens: Sequence[str]
) -> Column:
    """The outermost elements with any of these tags and class tokens, each as markup with both its tags."""
    opening = _opening_tag_pattern("|".join(tags), *class_tokens)
    pattern = rf"<(\d++):{opening}(?:[^<]+|<(?!\1:/))*+(?:<[^>]*>)?+"
    return regexp_extract_all(markup, lit(pattern), 0)


def concat_parts_with_class(parts: Column, class_token: str) -> Column:
    """The `outermost` parts that can hold an element with this class token, joined, as markup to search in."""
    return array_join(F.filter(parts, lambda part: part.contains(class_token)), "")


def find_all(markup: ColumnOrName, tag: str, class_token: str | None = None) -> Column:
    """All matching elements inside `markup` in page order, nested ones included."""
    return regexp_extract_all(markup, lit(_element_pattern(tag, class_token)), 1)


def find(markup: ColumnOrName, tag: str, class_token: str | None = None) -> Column:
    """The first matching element inside `markup`, or null."""
    return _extract_first_match(markup, _element_pattern(tag, class_token))


def find_last_sibling(markup: ColumnOrName, tag: str, class_token: str) -> Column:
    """The first matching element inside `markup` that has no later matching sibling, or null."""
    opening = _opening_tag_pattern(tag, class_token)
    content = r"(?:[^<]+|<(?!\2:/))*+"
    other_siblings = rf"(?:[^<]+|<(?!\d++:)|<\2:(?!{opening}){content}<\2:/)*+"
    pattern = rf"<((\d++):{opening}{content})<\2:/(?!{other_siblings}<\2:{opening})"
    return _extract_first_match(markup, pattern)


def only(markup: ColumnOrName, tag: str, class_token: str) -> Column:
    """`markup` without everything that lies outside the matching elements."""
    outermost = rf"(?s)<(\d++):{_opening_tag_pattern(tag, class_token)}.*?<\1:/.*?>"
    return array_join(regexp_extract_all(markup, lit(outermost), 0), "")


def children(element: ColumnOrName, tag: str) -> Column:
    """The elements with this tag directly inside `element`."""
    direct = regexp_extract_all(element, lit(r"(?s)<((\d++):[A-Za-z].*?)<\2:/"), 1)
    return F.filter(
        direct, lambda child: child.rlike(rf"^\d++:{_opening_tag_pattern(tag)}")
    )


def find_child(markup: ColumnOrName, parent_tag: str, tag: str) -> Column:
    """The first `tag` element inside `markup` whose parent is a `parent_tag` element, or null."""
    parent = rf"\d++:{_opening_tag_pattern(parent_tag)}{_TAG_REST}"
    other_content = (
        rf"(?:[^<]++|<(?!\d++:)|<(\d++):(?!/|{_opening_tag_pattern(tag)}).*?<\1:/)*+"
    )
    from_child_on = (
        rf"(?s)<(?={parent}{other_content}(<\d++:{_opening_tag_pattern(tag)}.*))"
    )
    tails = regexp_extract_all(markup, lit(from_child_on), 2)
    earliest = array_max(
        transform(tails, lambda tail: struct(length(tail), tail.alias("tail")))
    )
    return find(earliest["tail"], tag)


def extract_text(element: ColumnOrName) -> Column:
    """All text inside the element, entities decoded, untrimmed."""
    return _decode_entities(
        regexp_replace(element, rf"(?:^|<(?:\d++:|[A-Za-z/!])){_TAG_REST}", "")
    )


def extract_attribute(element: ColumnOrName, name: str) -> Column:
    """The decoded value of the element's attribute; empty if it has none."""
    return _decode_entities(
        regexp_extract(
            element,
            rf"^[^\s>]++{_OTHER_ATTRIBUTES}\s++(?i:{name})={_ATTRIBUTE_VALUE}",
            1,
        )
    )


def extract_attribute_values(markup: ColumnOrName, tag: str, name: str) -> Column:
    """The decoded, non-empty values of an attribute on all elements with this tag, in page order."""
    pattern = rf"<(?:\d++:)?{_opening_tag_pattern(tag)}{_OTHER_ATTRIBUTES}\s++(?i:{name})={_ATTRIBUTE_VALUE}"
    return transform(regexp_extract_all(markup, lit(pattern), 1), _decode_entities)


def _decode_entities(text: ColumnOrName) -> Column:
    """Replace each character reference once. One that names no character stays as it is."""

    def decode_all(text: Column) -> Column:
        pieces = transform(split(text, "(?=&)"), _decode_leading_entity)
        return when(text.contains("&"), array_join(pieces, "")).otherwise(text)

    # Most texts hold no other reference than this one, and then need not be cut up.
    return let(replace(text, lit("&nbsp;"), lit("\N{NO-BREAK SPACE}")), decode_all)


def _decode_leading_entity(piece: Column) -> Column:
    def code_point(name: Column) -> Column:
        numeric = when(
            name.ilike("#x%"), conv(substring(name, 3, 6), 16, 10)
        ).otherwise(substring(name, 2, 7))
        return (
            when(name.startswith("#"), numeric)
            .otherwise(str_to_map(lit(NAMED_ENTITIES))[name])
            .cast("int")
        )

    def replaced(number: Column) -> Column:
        character = decode(unhex(lpad(F.hex(number), 8, "0")), "UTF-32")
        is_valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
        return when(
            is_valid, concat(character, regexp_replace(piece, _ENTITY_PATTERN, ""))
        ).otherwise(piece)

    return let(code_point(regexp_extract(piece, _ENTITY_PATTERN, 1)), replaced)
