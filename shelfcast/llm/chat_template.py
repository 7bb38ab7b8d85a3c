"""Serialize chat turns to a single string that round-trips losslessly for any content."""

import re
from collections.abc import Iterable

ASSISTANT = "assistant"

# Opening and closing delimiters for each role.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
# Other roles are written by name, with delimiters before the role, before the text and after it.
_FALLBACK_DELIMITERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

CONTROL_STRINGS = (
    *(delim for pair in _ROLE_DELIMITERS.values() for delim in pair),
    *_FALLBACK_DELIMITERS,
)

_ROLE_BY_DELIMITERS = {
    delimiters: role for role, delimiters in _ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes, then insert one after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render ``(role, text)`` turns, returning the text and the assistant's code point spans."""
    parts, spans, position = [], [], 0
    for role, text in turns:
        opening, closing = _get_delimiters(role)
        body = escape(text)
        start = position + len(opening)
        if role == ASSISTANT:
            spans.append((start, start + len(body)))
        parts += opening, body, closing
        position = start + len(body) + len(closing)
    return "".join(parts), spans


def read(formatted: str) -> list[tuple[str, str]]:
    """Parse the output of `render` back into turns. Raises `ValueError` on malformed input."""
    segments = _CONTROL_PATTERN.split(formatted)
    delimiters = tuple(segments[1::2])
    texts = [unescape(text) for text in segments[::2]]
    turns, index = [], 0
    while not texts[index]:
        if index == len(delimiters):
            return turns
        if delimiters[index : index + 2] in _ROLE_BY_DELIMITERS:
            turns.append(
                (_ROLE_BY_DELIMITERS[delimiters[index : index + 2]], texts[index + 1])
            )
            index += 2
        elif delimiters[index : index + 3] == _FALLBACK_DELIMITERS:
            turns.append((texts[index + 1], texts[index + 2]))
            index += 3
        else:
            break
    raise ValueError(f"the text does not follow the template after {len(turns)} turns")


def _get_delimiters(role: str) -> tuple[str, str]:
    role_prefix, text_prefix, text_suffix = _FALLBACK_DELIMITERS
    return _ROLE_DELIMITERS.get(role) or (
        role_prefix + escape(role) + text_prefix,
        text_suffix,
    )
