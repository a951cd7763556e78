"""The four PII categories and the span labels they map to."""

from __future__ import annotations

from collections.abc import Iterable

# Each category lists its entity labels first, then the equivalent BIO tags used by token taggers.
CATEGORY_LABELS = {
    "names": ("PERSON", "B-PER", "I-PER"),
    "dates": ("DATE",),
    "phones": ("PHONE",),
    "address": ("ADDRESS", "GPE", "FAC", "LOC", "B-LOC", "I-LOC"),
}

TAG_PREFIXES = ("B-", "I-")

ALL_LABELS = tuple(label for labels in CATEGORY_LABELS.values() for label in labels)
TOKEN_LABELS = tuple(label for label in ALL_LABELS if label.startswith(TAG_PREFIXES))
ENTITY_LABELS = tuple(label for label in ALL_LABELS if label not in TOKEN_LABELS)

PERSON = "PERSON"
PLACE_LABELS = ("GPE", "LOC", "FAC")

# Maps an entity label to the suffix that follows "B-" or "I-" in its BIO tags.
TOKEN_KINDS = {PERSON: "PER", "ADDRESS": "LOC", **dict.fromkeys(PLACE_LABELS, "LOC")}


def labels_for(
    *,
    names: bool = False,
    dates: bool = False,
    phones: bool = False,
    address: bool = False,
    extra: Iterable[str] = (),
) -> tuple[str, ...]:
    """Return the labels of the enabled categories followed by ``extra``, deduplicated."""
    enabled = {"names": names, "dates": dates, "phones": phones, "address": address}
    labels = [
        label
        for category, labels in CATEGORY_LABELS.items()
        if enabled[category]
        for label in labels
    ]
    return tuple(dict.fromkeys([*labels, *extra]))
