"""Declarative chat templates that define the allowed role order, turn formatting and loss masking."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

_ESCAPE = re.compile(r"\\([0-9a-f]+);")


class Segment(NamedTuple):
    text: str
    loss: bool


class TurnFormat(NamedTuple):
    """A turn's delimiters, and whether its text and closing delimiter are included in the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


class Transition(NamedTuple):
    """A transition from any of `states` to `target` on a turn by `role`, which is formatted with `frame`."""

    states: Sequence[str]
    role: str
    target: str
    frame: TurnFormat


class ChatTemplate:
    """A finite-state machine over roles. It begins in `start`, and a complete conversation ends in a `final` state.

    A turn with no matching transition in `moves` is out of order. It falls back to its role's first transition, so no
    data is lost and each ordering error is reported once. An unknown role leaves the state unchanged and uses the
    fallback format, `stranger`, whose opening delimiter contains a `{role}` placeholder.

    Every delimiter must start with one of the `controls`. Control strings in a turn's text are always escaped: the
    first character becomes a backslash, its hex code point and a semicolon. Backslashes are escaped the same way.
    """

    def __init__(
        self,
        start: str,
        final: Sequence[str],
        moves: Sequence[Transition],
        stranger: TurnFormat,
        controls: Sequence[str],
    ):
        self.start = start
        self.final = tuple(final)
        self.stranger = stranger
        self.states = sorted(
            {
                start,
                *(
                    state
                    for transition in moves
                    for state in (*transition.states, transition.target)
                ),
            }
        )
        self._moves = {
            (state, transition.role): transition
            for transition in moves
            for state in transition.states
        }
        self._first_moves = {
            transition.role: transition for transition in reversed(moves)
        }
        if len(self._moves) < sum(len(transition.states) for transition in moves):
            raise ValueError("A state has two moves for one role.")
        if any(
            not control or control[0] in "0123456789abcdef;" or "\\" in control
            for control in controls
        ):
            raise ValueError(
                "A control string must not be empty or look like part of an escape."
            )
        for fmt in (stranger, *(transition.frame for transition in moves)):
            if not (
                fmt.opening.startswith(tuple(controls))
                and fmt.closing.startswith(tuple(controls))
            ):
                raise ValueError(f"{fmt} must open and close with a control string.")

        prefixes = {
            re.escape(control[:size]) + r"\Z"
            for control in controls
            for size in range(1, len(control))
        }
        self._unsafe = re.compile(
            rf"\\|(?={'|'.join([*map(re.escape, controls), *sorted(prefixes)])}).",
            re.DOTALL,
        )
        self._speakers = {
            transition.frame.opening: (transition.role, transition.frame)
            for transition in moves
        }
        known_pattern = "|".join(
            map(re.escape, sorted(self._speakers, key=len, reverse=True))
        )
        fallback_pattern = "(.*?)".join(
            map(re.escape, stranger.opening.split("{role}"))
        )
        self._opening = re.compile(f"{known_pattern}|{fallback_pattern}", re.DOTALL)

    @classmethod
    def from_dict(cls, config: Mapping) -> "ChatTemplate":
        """Build a template from a plain mapping, such as parsed JSON."""
        transitions = [
            Transition(**{**spec, "frame": TurnFormat(**spec["frame"])})
            for spec in config["moves"]
        ]
        return cls(
            **{
                **config,
                "moves": transitions,
                "stranger": TurnFormat(**config["stranger"]),
            }
        )

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """Return the state after a turn by `role`, and whether that turn is in order."""
        if transition := self._moves.get((state, role)):
            return transition.target, True
        return (
            self._first_moves[role].target if role in self._first_moves else state
        ), False

    def segments(self, state: str, role: str, text: str) -> list[Segment]:
        """Format a turn as three segments: opening delimiter, escaped text and closing delimiter."""
        transition = self._moves.get((state, role)) or self._first_moves.get(role)
        fmt = transition.frame if transition else self.stranger
        opening = (
            fmt.opening
            if transition
            else fmt.opening.replace("{role}", re.sub(r"\W", _escape_match, role))
        )
        body = Segment(self.escape(text), fmt.learn_text)
        return [Segment(opening, False), body, Segment(fmt.closing, fmt.learn_closing)]

    def escape(self, text: str) -> str:
        return self._unsafe.sub(_escape_match, text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a formatted string."""
        position = 0
        while position < len(formatted):
            if not (opening := self._opening.match(formatted, position)):
                raise ValueError(f"No turn begins at position {position}.")
            role, fmt = self._speakers.get(opening[0]) or (
                unescape(opening[1]),
                self.stranger,
            )
            end = formatted.index(fmt.closing, opening.end())
            yield role, unescape(formatted[opening.end() : end])
            position = end + len(fmt.closing)


def unescape(text: str) -> str:
    return _ESCAPE.sub(lambda found: chr(int(found[1], 16)), text)


def _escape_match(found: re.Match) -> str:
    return f"\\{ord(found[0]):x};"


# An optional system turn, then alternating user and assistant turns. Only assistant text is included in the loss.
MARKDOWN_TEMPLATE = ChatTemplate(
    start="empty",
    final=["answered"],
    moves=[
        Transition(
            ["empty"], "system", "briefed", TurnFormat("### System:\n", "</turn>\n")
        ),
        Transition(
            ["empty", "briefed", "answered"],
            "user",
            "asked",
            TurnFormat("### User:\n", "</turn>\n"),
        ),
        Transition(
            ["asked"],
            "assistant",
            "answered",
            TurnFormat("### Assistant:\n", "</turn>\n", learn_text=True),
        ),
    ],
    stranger=TurnFormat("### Role {role}:\n", "</turn>\n"),
    controls=["### ", "</turn>"],
)
