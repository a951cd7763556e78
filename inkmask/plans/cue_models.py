"""Small rule-based models that match on cue words such as "Dr." and "Lake".

They are the defaults for jobs that accept a custom model, and they demonstrate the two output formats:
an entity model returns its entities under "ents", and a token tagger returns a plain list.
"""

from __future__ import annotations

import re
from itertools import pairwise

import regex

from inkmask.operators.inference import Model, ModelRecognizer

_TITLES = ("Mr.", "Ms.", "Mx.", "Dr.")
_PLACE_WORDS = ("Lake", "Mount", "Port")
_GREETINGS = ("Hi ", "X-Origin: ")
_MAX_WORDS = 512


def _regex_alternation(cues: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, cues))})"


def load_titled_names() -> Model:
    """Return an entity model that labels a title or place word plus a capitalised word as PERSON or LOC."""
    patterns = {
        label: re.compile(rf"\b{_regex_alternation(cues)}\s[A-Z][a-z]+\b")
        for label, cues in (("PERSON", _TITLES), ("LOC", _PLACE_WORDS))
    }
    return lambda text: {
        "ents": [
            (*match.span(), label)
            for label, pattern in patterns.items()
            for match in pattern.finditer(text)
        ]
    }


def load_titled_or_bare_names() -> Model:
    """Like :func:`load_titled_names`, but label an input of exactly two capitalised words as one PERSON."""
    titled_model = load_titled_names()
    name_pattern = re.compile("[A-Z][a-z]+ [A-Z][a-z]+")
    return lambda text: (
        {"ents": [(0, len(text), "PERSON")]}
        if name_pattern.fullmatch(text)
        else titled_model(text)
    )


def load_greeting_tagger() -> Model:
    """Return a token tagger for the letters that follow a greeting or the origin header."""
    pattern = regex.compile(rf"{_regex_alternation(_GREETINGS)}(?=(\p{{L}}+))")
    return lambda text: [
        {"entity": "B-PER", "start": match.start(1), "end": match.end(1)}
        for match in pattern.finditer(text)
    ]


def load_short_input_tagger() -> Model:
    """Return a token tagger for the word after a title or place word. Like a transformer, it rejects long input."""
    tags_by_cue = {
        **dict.fromkeys(_TITLES, "B-PER"),
        **dict.fromkeys(_PLACE_WORDS, "B-LOC"),
    }

    def tag_words(text: str) -> list[dict]:
        words = list(re.finditer(r"[^ \t\r\n]+", text))
        if len(words) > _MAX_WORDS:
            raise ValueError(
                f"{len(words)} words are more than the {_MAX_WORDS} that this model reads."
            )
        return [
            {"entity": tags_by_cue[cue[0]], "start": word.start(), "end": word.end()}
            for cue, word in pairwise(words)
            if cue[0] in tags_by_cue
        ]

    return tag_words


TITLED_NAMES = ModelRecognizer(load_titled_names)
TITLED_OR_BARE_NAMES = ModelRecognizer(load_titled_or_bare_names)
GREETING_TAGGER = ModelRecognizer(load_greeting_tagger)
SHORT_INPUT_TAGGER = ModelRecognizer(load_short_input_tagger, max_words=_MAX_WORDS)
