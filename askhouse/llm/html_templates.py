"""Site templates, which identify the article slot and the fixed text to exclude from it."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from askhouse.llm.html_pages import HEADINGS, Block, Page

_ROOT = 0
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_RECORD_TAGS = frozenset(("div", "li"))
# The article slot is the innermost one with more than this share of its parent's variable text.
_DOMINANT_SHARE = 2 / 3
# Down-weight text in repeated records, which tend to be comments or teasers.
_RECORD_WEIGHT = 0.1


class Role(NamedTuple):
    """A token and its statistics over one or more pages. ``tag`` is null for a text block."""

    token: int
    parent: int | None
    tag: str | None
    # Position of the token's first occurrence in a page.
    position: int
    occurrences: int
    prose: int
    pages: int = 1
    class_size: int = 1


class Template(NamedTuple):
    slot: int
    fixed: list[int]

    @staticmethod
    def nest(roles: Iterable[Role]) -> Template:
        """Build the role tree and find the article slot by descending toward the most variable text.

        Roles unreachable from the root are excluded. If fixed text makes up at least half of the
        slot, it is treated as an article duplicated across pages rather than as template text.
        """
        children = defaultdict(list)
        for role in sorted(roles):
            children[role.parent].append(role)
        bfs_order = children[None].copy()
        for role in bfs_order:
            bfs_order += children[role.token]
        if not bfs_order:
            return Template(_ROOT, [])

        variable_chars, fixed_chars = Counter(), Counter()
        for role in reversed(bfs_order):
            child_roles = children[role.token]
            own_chars = role.prose - sum(child.prose for child in child_roles)
            fixed_chars[role.token] = (
                sum(fixed_chars[r.token] for r in child_roles)
                if role.tag
                else own_chars
            )
            if role.tag:
                subtree_chars = own_chars + sum(
                    variable_chars[child.token] for child in child_roles
                )
                variable_chars[role.token] = subtree_chars * (
                    _RECORD_WEIGHT if _is_record(role) else 1
                )

        slot = bfs_order[0]
        while slot.tag != "article":
            candidate = max(
                children[slot.token],
                key=lambda role: variable_chars[role.token],
                default=slot,
            )
            is_dominant = (
                variable_chars[candidate.token]
                > _DOMINANT_SHARE * variable_chars[slot.token]
            )
            has_paragraphs = any(
                r.tag == "p" and variable_chars[r.token] for r in children[slot.token]
            )
            if (
                candidate is slot
                or has_paragraphs
                or not (is_dominant and _is_single_container(candidate))
            ):
                break
            slot = candidate
        is_duplicate = 2 * fixed_chars[slot.token] >= slot.prose
        return Template(
            slot.token,
            [role.token for role in bfs_order if not (role.tag or is_duplicate)],
        )


def extract_roles(page: Page) -> list[Role]:
    """Return one role for each distinct element or text block token in the page."""
    positions = {element: position for position, element in enumerate(page.elements)}
    occurrences = [
        (
            element.token,
            element.parent and element.parent.token,
            element.tag,
            position,
            element.prose,
        )
        for element, position in positions.items()
    ]
    occurrences += [
        (
            block.token,
            element.token,
            None,
            positions[element],
            0 if is_link else len(text),
        )
        for block in page.blocks
        for element, text, is_link in [block]
    ]
    roles = {}
    for token, parent, tag, position, num_chars in occurrences:
        role = roles.get(token) or Role(token, parent, tag, position, 0, 0)
        roles[token] = Role(*role[:4], role.occurrences + 1, role.prose + num_chars)
    return list(roles.values())


def extract_article_text(page: Page, template: Template | None) -> str:
    """Return the headline and the text in the article slot.

    If there is no template or the page lacks its slot, infer the slot from this page alone.
    """
    if template is None or all(
        element.token != template.slot for element in page.elements[1:]
    ):
        page_template = Template.nest(role for role in extract_roles(page) if role.tag)
        template = Template(page_template.slot, template.fixed if template else [])

    slot_elements = set()
    for element in page.elements:
        if element.token == template.slot or element.parent in slot_elements:
            slot_elements.add(element)
    lacks_headline = not any(element.tag == "h1" for element in slot_elements)
    fixed_tokens = set(template.fixed)

    def is_article_block(block: Block) -> bool:
        element = block.element
        if element.tag == "h1":
            return (
                element in slot_elements
                or lacks_headline
                and block.token not in fixed_tokens
            )
        is_menu = block.is_link and element.tag != "p" and element.tag not in HEADINGS
        return (
            element in slot_elements
            and not is_menu
            and not (fixed_tokens and block.token in fixed_tokens)
        )

    return " ".join(block.text for block in page.blocks if is_article_block(block))


def _is_record(role: Role) -> bool:
    return (
        role.tag in _RECORD_TAGS
        and role.occurrences > role.pages
        and role.class_size > 2
    )


def _is_single_container(role: Role) -> bool:
    return role.tag in _CONTAINER_TAGS and role.occurrences == role.pages
