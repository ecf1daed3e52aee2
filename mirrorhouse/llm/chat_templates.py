"""Chat templates: functions that render a list of turns as training text."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

# Control strings of the instruction template: the BOS token, the delimiters for standard roles,
# and the delimiters around the name and text of a custom role.
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *sum(_ROLE_DELIMITERS.values(), ()),
    _ROLE,
    _ROLE_END,
    _TURN_END,
)

_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_NEEDS_ESCAPE = re.compile(rf"\\|{_CONTROL}")
_ESCAPED = re.compile(r"\\(.)")
_CONTROL_SPLITTER = re.compile(f"({_CONTROL})")


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _NEEDS_ESCAPE.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: Sequence[Turn]) -> str:
    """Render turns as ``<s>[INST]Hi[/INST][ANSWER]Hello</s>``.

    Texts and roles are escaped to prevent control string injection.
    """
    pieces = [_BOS_TOKEN]
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"{_ROLE}{escape(role)}{_ROLE_END}",
            _TURN_END,
        )
        pieces += [opening, escape(text), closing]
    return "".join(pieces)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse the output of ``instruction_template`` back into turns."""
    roles = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
    pieces = _CONTROL_SPLITTER.split(formatted)
    turns = []
    for before, control, after in zip(pieces[::2], pieces[1::2], pieces[2::2]):
        if control in roles:
            turns.append(Turn(roles[control], unescape(after)))
        elif control == _ROLE_END:
            turns.append(Turn(unescape(before), unescape(after)))
    return turns
