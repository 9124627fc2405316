"""JSON of any depth, for tasks that walk documents in Python.

The standard parser calls itself for every level and gives up after about a
thousand. These functions keep their own stack and otherwise agree with it.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring
from typing import Any

_SPACE = re.compile(r"[ \t\n\r]*")
_PLAIN = re.compile(r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)|true|false|null")
_WORDS = {"true": True, "false": False, "null": None}


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def loads(text: str) -> Any:
    """The value of a JSON text; ValueError if it is none. NaN and infinite
    numbers, which Python's parser accepts, are no JSON."""
    try:
        return json.loads(text, parse_constant=_refuse)
    except RecursionError:
        return _loads_deep(text)


def _loads_deep(text: str) -> Any:
    def skip(at: int) -> int:
        return _SPACE.match(text, at).end()

    def key_at(at: int) -> tuple[str, int]:
        if text[at : at + 1] != '"':
            raise ValueError(f"no key at {at}")
        key, at = scanstring(text, at + 1, True)
        at = skip(at)
        if text[at : at + 1] != ":":
            raise ValueError(f"no colon at {at}")
        return key, skip(at + 1)

    top: list = []
    # Open containers, each with the key that its next value belongs to.
    stack: list[tuple[Any, str | None]] = [(top, None)]
    at = skip(0)
    while True:
        # A value begins here.
        opens, value = text[at : at + 1], None
        if opens in ("{", "["):
            value = {} if opens == "{" else []
            at = skip(at + 1)
        elif opens == '"':
            value, at = scanstring(text, at + 1, True)
        elif found := _PLAIN.match(text, at):
            value, at = (json.loads(found[0]) if found[1] else _WORDS[found[0]]), found.end()
        else:
            raise ValueError(f"no value at {at}")
        holder, key = stack[-1]
        if key is None:
            holder.append(value)
        else:
            holder[key] = value
        if opens in ("{", "[") and text[at : at + 1] != ("}" if opens == "{" else "]"):
            key, at = key_at(at) if opens == "{" else (None, at)
            stack.append((value, key))
            continue
        at = skip(at + 1) if opens in ("{", "[") else skip(at)
        # Close what ends here, then go on behind a comma.
        while len(stack) > 1 and text[at : at + 1] == ("]" if stack[-1][1] is None else "}"):
            stack.pop()
            at = skip(at + 1)
        if len(stack) == 1:
            if at != len(text):
                raise ValueError(f"text after the value at {at}")
            return top[0]
        if text[at : at + 1] != ",":
            raise ValueError(f"no comma at {at}")
        at = skip(at + 1)
        if stack[-1][1] is not None:
            key, at = key_at(at)
            stack[-1] = (stack[-1][0], key)


def dumps(value: Any) -> str:
    """``value`` as JSON text, written as Python's ``json.dumps`` does but with
    characters instead of escapes."""
    try:
        return json.dumps(value, ensure_ascii=False)
    except RecursionError:
        pass
    # What is still to be written, last first: values, or text as a tuple.
    parts, left = [], [value]
    while left:
        now = left.pop()
        if isinstance(now, tuple):
            parts.append(now[0])
        elif isinstance(now, dict) and now:
            left.append(("}",))
            for i, (key, item) in enumerate(reversed(now.items()), start=1):
                left += [item, (("{" if i == len(now) else ", ") + json.dumps(key, ensure_ascii=False) + ": ",)]
        elif isinstance(now, list) and now:
            left.append(("]",))
            for i, item in enumerate(reversed(now), start=1):
                left += [item, ("[" if i == len(now) else ", ",)]
        else:
            parts.append(json.dumps(now, ensure_ascii=False))
    return "".join(parts)
