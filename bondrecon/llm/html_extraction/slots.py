"""Match a template against a page: validate its token classes and extract its slot content."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

from bondrecon.llm.html_extraction.page import Block, Page

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements within an article that are never selected as the main content container.
_TEXT_TAGS = HEADINGS | {"p", "blockquote", "pre", "ul", "ol", "dl", "figure"}

# Thresholds, as fractions of the slot text, for selecting any element as the main container,
# selecting an <article> as the main container, and treating a paragraph as too large to exclude.
_MAIN_SHARE = 0.6
_ARTICLE_SHARE = 0.2
_PARAGRAPH_SHARE = 0.1

# Comments and teasers appear as a repeating class of several elements. Down-weight their text.
_RECORD_WEIGHT, _RECORD_TOKENS = 0.1, 4


class TemplateMember(NamedTuple):
    """Template metadata for a token: its class, the class ``size`` in tokens, whether it
    ``repeats`` on any page, and whether its text in the main slot is from a ``copied`` article.
    """

    class_id: int
    size: int
    repeats: bool
    copied: bool


Template = Mapping[int, TemplateMember]


def article_key(page: Page) -> int:
    """Return a content hash for deduplicating articles, ignoring headings and boilerplate."""
    elements = page.elements
    boilerplate = _flag_boilerplate(page)
    content_blocks = (block for block in page.blocks if not boilerplate[block.element])
    return hash(
        tuple(
            b.token for b in content_blocks if elements[b.element].tag not in HEADINGS
        )
    )


def layout_keys(page: Page, seed: int) -> list[int]:
    """Return ``seed`` followed by a cumulative hash of the page's DOM structure at each depth.

    The hashes ignore prose elements, boilerplate, and the order and number of elements.
    """
    depths, roles_by_depth = [0], defaultdict(set)
    flagged = zip(
        page.elements[1:], _flag_text_elements(page)[1:], _flag_boilerplate(page)[1:]
    )
    for element, in_text, is_boilerplate in flagged:
        depths.append(depths[element.parent] + 1)
        if not in_text and not is_boilerplate:
            roles_by_depth[depths[-1]].add(element.role)
    levels = (sorted(roles_by_depth[depth]) for depth in sorted(roles_by_depth))
    return list(
        accumulate(levels, lambda acc, roles: hash((acc, *roles)), initial=seed)
    )


def prose_roles(page: Page) -> set[int]:
    """Return the roles of plain paragraphs, headings, lists, etc., which any article may use."""
    flagged = zip(page.elements, _flag_text_elements(page))
    return {
        element.role for element, in_text in flagged if in_text and not element.named
    }


def match_classes(
    page: Page, template: Template
) -> Iterator[tuple[int, int | None, int]]:
    """Yield the class id, token order hash and parent class id of each token class on the page.

    The hash is ``None`` unless every occurrence has the same token order and is fully nested
    between two adjacent tokens of its parent class. The outermost class has parent 0.
    """
    sequences: dict[int, list[int]] = defaultdict(list)
    sizes = {}
    parents = {}
    misnested = set()
    class_stack = [0]
    for token in page.tokens:
        member = template.get(token)
        if member is None or member.class_id in misnested:
            continue
        class_id = member.class_id
        sequence = sequences[member.class_id]
        if len(sequence) % member.size == 0:
            sizes[class_id] = member.size
            parents.setdefault(class_id, class_stack[-1])
            class_stack.append(class_id)
        while class_stack[-1] != class_id:
            misnested.add(class_stack.pop())
        sequence.append(token)
        if len(sequence) % member.size == 0:
            class_stack.pop()

    for class_id, sequence in sequences.items():
        order = sequence[: sizes[class_id]]
        is_valid = class_id not in misnested and sequence == order * (
            len(sequence) // len(order)
        )
        yield class_id, hash(tuple(order)) if is_valid else None, parents[class_id]


def main_role(page: Page, template: Template) -> int:
    """Return the role of the element containing most of the page's non-template, non-link text.

    An ``<article>`` with enough text takes priority. Otherwise, select the innermost element that
    contains most of the text, is not a repeating part of the template, and has no large sibling
    paragraph. A page whose only non-template text is headings is a duplicate article with a new
    headline, so the selected element must also contain body text.
    """
    elements, weights = page.elements, []
    for element, is_boilerplate in zip(page.elements, _flag_boilerplate(page)):
        member = template.get(element.role)
        is_record = (
            member is not None and member.repeats and member.size >= _RECORD_TOKENS
        )
        inherited = weights[element.parent] if weights else 1
        weights.append(
            0 if is_boilerplate else min(inherited, _RECORD_WEIGHT if is_record else 1)
        )

    scores = _subtree_text_lengths(
        page, [b for b in page.blocks if b.token not in template], weights
    )
    cutoff = _PARAGRAPH_SHARE * scores[0]
    prose_parents = {
        e.parent for e, s in zip(elements, scores) if e.tag == "p" and s > cutoff
    }
    main = 0
    role_counts = Counter(element.role for element in elements)
    for index, (element, score) in enumerate(zip(elements, scores)):
        if element.tag == "article" and score >= _ARTICLE_SHARE * scores[0]:
            return element.role
        if (
            element.parent == main
            and main not in prose_parents
            and score > _MAIN_SHARE * scores[0]
        ):
            member = template.get(element.role)
            repeats = member.repeats if member else role_counts[element.role] > 1
            main = main if repeats or element.tag in _TEXT_TAGS else index

    content_blocks = (block for block in page.blocks if weights[block.element])
    body_blocks = [
        block for block in content_blocks if elements[block.element].tag not in HEADINGS
    ]
    if all(block.token in template for block in body_blocks):
        lengths = _subtree_text_lengths(page, body_blocks, weights)
        while lengths[main] < _PARAGRAPH_SHARE * lengths[0]:
            main = elements[main].parent
    return elements[main].role


def find_copied_tokens(page: Page, template: Template, role: int) -> set[int]:
    """Return the template tokens that represent copied article text in the slot for ``role``.

    The result is empty unless template text makes up most of the slot. Only tokens from classes
    that contribute more than ``_PARAGRAPH_SHARE`` of the slot's text are included.
    """
    blocks = _slot_blocks(page, role)
    chars_by_class = Counter()
    for block in blocks:
        if block.token in template:
            chars_by_class[template[block.token].class_id] += len(block.text)
    total = sum(len(block.text) for block in blocks)
    if 2 * chars_by_class.total() <= total:
        return set()
    matched = (block.token for block in blocks if block.token in template)
    return {
        t
        for t in matched
        if chars_by_class[template[t].class_id] > _PARAGRAPH_SHARE * total
    }


def get_main_text(page: Page, template: Template, role: int | None) -> str:
    """Extract the slot text for ``role``, falling back to ``main_role`` if the page lacks it."""
    if not any(element.role == role for element in page.elements):
        role = main_role(page, template)
    blocks = _slot_blocks(page, role)
    content_blocks = [
        b for b in blocks if b.token not in template or template[b.token].copied
    ]
    return " ".join(block.text for block in content_blocks or blocks)


def _slot_blocks(page: Page, role: int) -> list[Block]:
    in_slot, boilerplate = [], _flag_boilerplate(page)
    for element in page.elements:
        in_slot.append(
            element.role == role or bool(in_slot) and in_slot[element.parent]
        )

    def is_slot_content(block: Block) -> bool:
        element = page.elements[block.element]
        if boilerplate[block.element]:
            return False
        if element.tag == "h1":
            return in_slot[block.element] or not has_headline
        is_link = element.tag not in _TEXT_TAGS and block.linked > 0.8 * len(block.text)
        return in_slot[block.element] and not is_link

    has_headline = any(
        e.tag == "h1" and is_inside for e, is_inside in zip(page.elements, in_slot)
    )
    return [block for block in page.blocks if is_slot_content(block)]


def _subtree_text_lengths(
    page: Page, blocks: list[Block], weights: list[float]
) -> list[float]:
    """Return the weighted length of non-link text from ``blocks`` in each element's subtree."""
    lengths = [0.0] * len(page.elements)
    for block in blocks:
        lengths[block.element] += (len(block.text) - block.linked) * weights[
            block.element
        ]
    for index in range(len(lengths) - 1, 0, -1):
        lengths[page.elements[index].parent] += lengths[index]
    return lengths


def _flag_text_elements(page: Page) -> list[bool]:
    """Flag text elements (paragraphs, headings, lists, etc.) and their descendants."""
    in_text = [False]
    for element in page.elements[1:]:
        in_text.append(in_text[element.parent] or element.tag in _TEXT_TAGS)
    return in_text


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag elements whose markup identifies them as boilerplate, and their descendants.

    Boilerplate markers are ignored for wrappers around ``<main>`` or around an ``<article>`` with
    an ``<h1>``, and for the headings in an article's own header.
    """
    elements = page.elements
    wraps_article = [False] * len(elements)
    has_headline = [False] * len(elements)
    for index in range(len(elements) - 1, 0, -1):
        tag = elements[index].tag
        parent = elements[index].parent
        has_headline[parent] |= has_headline[index] or tag == "h1"
        is_article = tag == "main" or tag == "article" and has_headline[index]
        wraps_article[parent] |= wraps_article[index] or is_article

    boilerplate = [False]
    for element, is_wrapper in zip(elements[1:], wraps_article[1:]):
        ancestor = element.parent
        if (
            element.tag == "h1"
            or element.tag in HEADINGS
            and elements[ancestor].tag == "header"
        ):
            grandparent = elements[ancestor].parent
            ancestor = (
                grandparent
                if elements[grandparent].tag in ("article", "main")
                else ancestor
            )
        boilerplate.append(
            boilerplate[ancestor] or element.furniture and not is_wrapper
        )
    return boilerplate
