"""The default chat template. A template is any function that renders a list of turns as a string."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

# Control tokens of the instruction template: the conversation start, and each role's opening and closing markers.
BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
# Markers for any other role. The role name is written between the first two.
OTHER_ROLE = ("[ROLE]", "[TEXT]", "[/TEXT]")

_CONTROL_TOKEN_PATTERN = "|".join(
    map(
        re.escape,
        [BEGIN, *(marker for pair in MARKERS.values() for marker in pair), *OTHER_ROLE],
    )
)
_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_ENTITY_PATTERN = re.compile("|".join(_ENTITY_TO_CHAR))
_ESCAPE_PATTERN = re.compile(f"{_CONTROL_TOKEN_PATTERN}|{_ENTITY_PATTERN.pattern}")
_ROLE_BY_CLOSING_MARKER = {closing: role for role, (_, closing) in MARKERS.items()}


def escape(text: str) -> str:
    """Escape control tokens and existing escape sequences by replacing their first character with an entity."""
    if not any(character in text for character in _CHAR_TO_ENTITY):
        return text
    return _ESCAPE_PATTERN.sub(
        lambda match: _CHAR_TO_ENTITY[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    return _ENTITY_PATTERN.sub(lambda match: _ENTITY_TO_CHAR[match[0]], text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Wrap each turn in markers, escaping roles and text to prevent injection. Inverse of ``parse_instructions``."""
    segments = [BEGIN]
    for role, text in turns:
        opening, closing = MARKERS.get(role) or (
            OTHER_ROLE[0] + escape(role) + OTHER_ROLE[1],
            OTHER_ROLE[2],
        )
        segments += [opening, escape(text), closing]
    return "".join(segments)


# Templates known to only append each turn's output, regardless of the preceding turns.
APPEND_ONLY_TEMPLATES = (instruction_template,)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse any sequence of complete turns rendered by ``instruction_template``."""
    segments = re.split(f"({_CONTROL_TOKEN_PATTERN})", formatted)
    turns = []
    for i in range(1, len(segments), 2):
        if segments[i] in _ROLE_BY_CLOSING_MARKER:
            turns.append(
                Turn(_ROLE_BY_CLOSING_MARKER[segments[i]], unescape(segments[i - 1]))
            )
        elif segments[i] == OTHER_ROLE[2]:
            turns.append(Turn(unescape(segments[i - 3]), unescape(segments[i - 1])))
    return turns
