"""Render chat turns as text and parse them back."""

import re
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `begin`, role, `body`, text and `end`.

    In roles and text, the first character of every marker or `reserved` string is escaped as a character
    reference such as `&#60;`, as is the `&` of a literal `&#`. This prevents marker injection and keeps the
    escaping reversible.
    """

    begin: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self):
        markers = (self.begin, self.body, self.end)
        overlapping = any(
            b.startswith(a[offset:])
            for a in markers
            for b in markers
            for offset in range(1, len(a))
        )
        nested = sum(a in b for a in markers for b in markers) > len(markers)
        if (
            overlapping
            or nested
            or any(
                re.match(r"[&#;\d]|$", control) for control in markers + self.reserved
            )
        ):
            raise ValueError(
                "Markers must not overlap, and no control string may begin like part of a reference."
            )

    def escape(self, text: str) -> str:
        """Escape all control strings in the text."""
        return self._controls.sub(lambda match: f"&#{ord(match[0])};", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return re.sub(r"&#([0-9]+);", lambda match: chr(int(match[1])), text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as a (prefix, escaped text, suffix) tuple."""
        return self.begin + self.escape(role) + self.body, self.escape(text), self.end

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse concatenated rendered turns into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.begin).split(self.body)
            for turn in formatted.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    @cached_property
    def _controls(self) -> re.Pattern:
        control_strings = (self.begin, self.body, self.end, *self.reserved, "&#")
        return re.compile(
            "|".join(
                f"{re.escape(control[0])}(?={re.escape(control[1:])})"
                for control in control_strings
            )
        )
