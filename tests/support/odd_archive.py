"""A small archive of edge-case rows. All names, numbers and corrupt bytes are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkmask.sources.archive import SCHEMAS

START = datetime(2021, 3, 13, 22, 30)
OLD, NEW = date(2022, 12, 31), date(2023, 1, 1)
INT_MAX = 2**31 - 1

LEXICON = [
    ("Ann Lee", "PERSON", 1, OLD),
    ("Ann Lee", "PERSON", 1, OLD),
    ("Lee, Ann", "PERSON", 1, None),
    ("Ann Lee & Sons", "ORG", 1, NEW),
    ("Lee Marco", "PERSON", 1, OLD),
    ("Bo Bo", "PERSON", 1, OLD),
    ("New York", "GPE", 1, OLD),
    ("York", "GPE", 1, OLD),
    ("York", "PERSON", 1, NEW),
    ("York Minster", "FAC", 1, OLD),
    ("St. Olaf", "LOC", 1, OLD),
    ("May", "PERSON", 1, OLD),
    ("Friday", "PRODUCT", 1, OLD),
    ("Friday Club", "ORG", 1, OLD),
    ("Zoë O'Neil", "PERSON", 1, NEW),
    ("Al███Bo", "PERSON", 1, NEW),
    ("𐐀𐐨𐐯", "PERSON", 2, OLD),
    ("İlker", "PERSON", 2, OLD),
    ("Οδυσσέας", "PERSON", 2, OLD),
    ("Straße", "GPE", 2, OLD),
    ("Lee", "PERSON", 2, OLD),
    ("novak", "PERSON", 2, NEW),
    ("Novak", "GPE", 2, OLD),
    ("Ann", "PERSON", 3, OLD),
    ("Marco", "PERSON", 3, OLD),
    ("Polo", "PERSON", 3, NEW),
    ("Will", "PERSON", 3, OLD),
    ("Will", "ORG", 3, OLD),
    ("Bath", "GPE", 3, OLD),
    (" Padded", "PERSON", 1, OLD),
    ("Jr.", "PERSON", 1, OLD),
    ("Jr\n", "PERSON", 1, OLD),
    ("", "PERSON", 1, OLD),
    (None, "PERSON", 1, OLD),
    ("Thanks", None, 1, OLD),
    ("call", "PERSON", None, OLD),
    ("call", "GPE", 4, OLD),
]

PHRASES = [
    *(term for term, *_ in LEXICON if term),
    *(
        "ANN LEE",
        "ann_lee",
        "Annex",
        "AnnLee",
        "MarcoPolo",
        "MarcoPoloBath",
        "Ann Lee Marco",
        "Bo Bo Bo",
        "Ann\nLee",
    ),
    *(
        "İLKER",
        "ilker",
        "ΟΔΥΣΣΈΑΣ",
        "STRASSE",
        "𐐨𐐨𐐯",
        "Lee²",
        "Lee\u0301",
        "AlAnnBo",
        "Good News",
        "Kim B. Ray",
    ),
    *(
        "202-555-0101",
        "(202) 555-0102",
        "+1 202.555.0103",
        "202\xa0555\n0104",
        "x(202)555-0105",
        "٢٠٢-٥٥٥-٠١٠٦",
    ),
    *(
        "1202-555-0101",
        "²202-555-0101",
        "e\u0301202-555-0101",
        "𐐀202-555-0101",
        "May 1-202-555-0107",
        "‿2001",
    ),
    *(
        "14 May 2001",
        "SEPT. 5, 2021",
        "Dec/13/2000",
        "10/11/01",
        "12.02.2001",
        "maybe 12",
        "Next Week",
        "_today",
    ),
    *(
        "Dr. Novak",
        "Mx.\xa0Ray",
        "Lake Erie",
        "Port Mr. Bo",
        "Hi Zoë",
        "Hi Hi Bo",
        "X-Origin: Lee-A",
        "12 Elm Street",
    ),
    *(
        "ann@mail.example",
        "0000111122223333",
        "😀",
        "███",
        "\x0e",
        "\ufeff",
        "\x00",
        "$1 \\E ${x}",
        "'quoted'",
    ),
]
SEPARATORS = [" ", " ", " ", ", ", ". ", "\n", "", "_", ": ", "\t"]

RULES = [
    (1, "ADDRESS", r"\b[0-9]{1,5} [A-Z][a-z]+ (Street|Road)\b"),
    (2, "EMAIL", r"[\w.]+@[\w.]+"),
    (3, "LONG_NUMBER", r"\b[0-9]{10,16}\b"),
    (4, "CARD", r"\b[0-9]{16}\b"),
    (5, "CARD", r"\b[0-9]{16}\b"),
    (6, "QUOTE'S ${label}", r"'.+?'"),
    (7, "SOMETIMES_EMPTY", r"(?=.)x*"),
    (8, "VERBOSE", "(?x) may \\s \\d+  # a trailing comment"),
    (9, "NEVER", "zzzz"),
    (10, "BROKEN", "(B-[0-9]{4}"),
    (11, "BROKEN", "a)(b"),
    (12, "EMPTY", "[0-9]*"),
    (13, "EMAIL", None),
    (14, None, "call"),
]

POLICIES = [
    ("ann", True, False, None, True, ["ORG", "ORG", None]),
    ("bo", False, True, True, True, None),
    ("cy", False, False, False, False, []),
    ("di", None, None, None, None, ["PERSON", "I-PER", "LOCATION"]),
]
MAILBOXES = ["ann", "ann", "ann", "bo", "cy", "di", "Ann", "", None]

REQUESTS = [
    (1, "mail/*/*/*", True, True, True, True, "out/all", "stats/all.txt"),
    (2, "mail/ann/inbox", True, None, True, None, "out/folder", None),
    (
        3,
        "mail/[!a-b]*/*/*[0-4].???",
        False,
        False,
        False,
        True,
        "out/listed",
        "stats/listed.txt",
    ),
    (4, "mail/*/*/.*", False, False, False, False, "out/hidden", "stats/hidden.txt"),
    (5, "mail/*/*/*/*", False, True, False, False, "../../out/deep", None),
    (6, "mail/ann/inbox/x.txt", True, True, True, True, "out/single", None),
    (7, "mail/[a-c]?/old mail/[]x[]*", True, True, True, True, "out/bracket", None),
    (8, "post/*.txt", True, True, True, True, "out/none", "stats/none.txt"),
    (9, "", True, True, True, True, "out/empty", None),
    (10, None, True, True, True, True, "out/null", "stats/null.txt"),
    (11, "mail/*/*/*", True, True, True, True, None, "stats/nowhere.txt"),
    (12, "mail/*/inbox", True, True, True, True, "out/folders_only", None),
]

FILE_NAMES = [
    *("x.txt", "x.md", "x.fwd.txt", "12.", ".hidden", ".a.txt"),
    *("_1.eml", "no suffix", "[1] a%20b:c.txt", "é3.TXT"),
]
BAD_CONTENTS = [
    None,
    b"",
    b"a\xffb",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"Lee \xe2\x96",
    "Ann".encode("utf-16"),
]

RESPONSES = [
    None,
    "",
    "null",
    '"[]"',
    "[]",
    '{"ents": []}',
    '{"ents": null}',
    '{"ents": "[]"}',
    '{"ents": {"label": "PERSON", "start_char": 0, "end_char": 3}}',
    '{"error": "timed out"}',
    '[{"entity": "B-PER", "start": 0, "end": 3}',
    '[{"entity": "B-PER", "start": 0, "end": 3}] tail',
    '[{"entity": "B-PER", "start": 0, "end": 3}]]',
    '[{"entity": "B-PER", "start": 0, "end": 3}], []',
    "[{'entity': 'B-PER', 'start': 0, 'end': 3}]",
    ' [null, 7, [], {"entity": 5, "start": 0, "end": 3}, {"entity": "I-LOC", "start": -2, "end": 2147483647}]\n',
    '[{"entity": "B-PER", "start": "0", "end": 3}, {"entity": "B-PER", "start": 1.0, "end": 3}]',
    '[{"entity": "B-PER", "start": true, "end": 3}, {"entity": "B-PER", "start": 0, "end": 2147483648}]',
    '[{"label": "PERSON", "start_char": 0, "end_char": 3}, {"Entity": "B-PER", "start": 0, "end": 3}]',
    '[{"word": "a", "entity": "B-PER", "start": 0, "end": 3, "word": "b"}]',
    '{"ents": [], "ents": [{"label": "GPE", "start_char": 9, "end_char": 3, "start_char": 1}]}',
]


def write_archive(folder, tables, plus=None):
    """Write every archive table as Parquet, empty unless ``tables`` has rows for it. Requires an active SparkSession.

    ``plus`` is the folder of another archive whose rows are appended, with their IDs offset to avoid collisions.
    """
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        for row in pq.read_table(f"{plus}/{name}.parquet").to_pylist() if plus else ():
            rows.append(
                {
                    column: value + 10**6 if column.endswith("_id") else value
                    for column, value in row.items()
                }
            )
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed=7):
    """Generate skewed rows for every table: one email has a third of the model rows, one mailbox a third of the emails."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \n",
        "\nFrom: late@x\nX-From: Late",
        _random_text(rng, 1500),
        *(_random_mail(rng) for _ in range(90)),
    ]
    texts += [
        texts[-1],
        *(_make_context_chain(word) for word in ("Dear", "Ask", "Cc:")),
    ]
    emails = [
        (
            i,
            rng.choice(MAILBOXES),
            f"a.b/{i}/{rng.choice(FILE_NAMES)}",
            _maybe_null(rng, _random_timestamp(rng)),
            text,
        )
        for i, text in enumerate(texts, -2)
    ]
    entities = _generate_model_rows(
        rng, emails, ["PERSON", "PERSON", "DATE", "GPE", "ORG", "TIME", "person", None]
    )
    tags = _generate_model_rows(
        rng,
        emails,
        ["B-PER", "I-PER", "I-PER", "B-LOC", "I-LOC", "I-ORG", "b-per", "B-", None],
    )
    spans = {
        i: [
            _make_span(*row[2:5])
            for row in entities
            if row[0] == i and rng.random() < 0.5
        ]
        for i, *_ in emails
    }
    return {
        "emails": emails,
        "documents": [(mail[0], mail[4]) for mail in emails],
        "lexicon": LEXICON,
        "directory_terms": [entry[:3] for entry in LEXICON[::2]]
        + [(phrase, "ADDRESS", 1) for phrase in PHRASES[::9]],
        "pattern_rules": RULES,
        "mailbox_policies": POLICIES,
        "run_requests": REQUESTS,
        "model_entities": entities,
        "token_tags": [
            (*row[:6], rng.choice([None, 0.0, 0.3, 0.7, rng.random()])) for row in tags
        ],
        "gold_labels": [
            (i, rng.choice(["train", "test"]), spans.get(i, []))
            for i in [*range(-2, 60), 999]
        ],
        "model_trials": _generate_trials(rng, entities),
        "legacy_outputs": [
            _generate_release(rng, i, rng.choice(emails)) for i in range(120)
        ],
        "mail_files": _generate_files(rng),
        "mail_feed": _generate_feed(rng),
    }


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _make_span(start, end, label):
    return {"start_char": start, "end_char": end, "label": label}


def _random_timestamp(rng):
    return START + timedelta(
        hours=rng.choice([0, 4, 12, 24, 36, 700]),
        microseconds=rng.choice([0, 0, 1, 999_999]),
    )


def _random_text(rng, n_phrases):
    return "".join(
        rng.choice(PHRASES) + rng.choice(SEPARATORS) for _ in range(n_phrases)
    ) + rng.choice(PHRASES)


def _random_mail(rng):
    sender = rng.randrange(30)
    lines = [
        f"From: {rng.choice(['', ' ', chr(9)])}{rng.choice('uUÜ')}{sender}@x.example",
        f"X-From:Name {sender + rng.randrange(2)} ",
        f"Date: {rng.choice(PHRASES)}\n\t5 Dec 2000",
        "not a field\n 14 May 2001",
        "from: lower@x.example",
        "X-From:",
    ]
    return (
        "\n".join(rng.sample(lines, rng.randint(3, 6)))
        + rng.choice(["\n\n", "\n"])
        + _random_text(rng, 14)
    )


def _make_context_chain(context):
    """Build one text in a chain where each context is trusted only after a new term is learned from the previous one."""
    words = {
        "Dear": "Ann Lee Ann Lee Quill",
        "Ask": "Quill Quill Ann Lee Rook",
        "Cc:": "Rook Rook Rook Lee Émile",
    }
    return "; ".join(f"{context} {word}" for word in words[context].split())


def _generate_model_rows(rng, emails, labels):
    rows = []
    for mail_id, mailbox, _, received_at, text in [
        *emails[:-8],
        *[emails[9]] * 45,
        (999, "bo", "", START, "unknown"),
    ]:
        text, end = text or "", 0
        for _ in range(rng.randint(0, 12) if len(text) < 2000 else 300):
            start = rng.choice([end, end + 1, rng.randint(-2, len(text) + 2)])
            end = start + rng.choice([-1, 0, 1, 3, 3, 7, 12, 40])
            surface = rng.choice(
                [text[max(start, 0) : end]] * 6
                + ["", "Ann", "Ann Lee", "██ Lee", " ANN\xa0 Lee"]
            )
            delay = rng.choice([-1, 0, 60, 3600, 3600.000001, 90_000])
            stored_end = rng.choice([end] * 20 + [INT_MAX, 5_000])
            tagged_at = (received_at or START) + timedelta(seconds=delay)
            fields = (start, stored_end, rng.choice(labels), surface, tagged_at)
            rows += [
                (mail_id, mailbox, *(_maybe_null(rng, field) for field in fields))
            ] * rng.choice([1, 1, 2])
    return rows


def _generate_trials(rng, entities):
    responses = [(rng.randrange(-2, 20), response) for response in RESPONSES]
    for mail_id in [*range(-2, 30), *range(10), 999]:
        mail_entities = [row[2:5] for row in entities if row[0] == mail_id]
        responses.append(
            (
                mail_id,
                json.dumps({"ents": [_make_span(*entity) for entity in mail_entities]}),
            )
        )
        responses.append(
            (
                mail_id,
                json.dumps(
                    [
                        {"start": s, "end": e, "entity": "B-PER"}
                        for s, e, _ in mail_entities[:3]
                    ]
                ),
            )
        )
    rng.shuffle(responses)
    return [
        (i, mail_id, rng.choice(["small", "large"]), response)
        for i, (mail_id, response) in enumerate(responses)
    ]


def _generate_release(rng, release_id, mail):
    original = mail[4] or ""
    masked = "".join(
        "█" if p // 5 % 4 == release_id % 4 else character
        for p, character in enumerate(original)
    )
    text = rng.choice(
        [masked] * 6
        + [
            original,
            masked[:-3],
            masked + "!",
            masked.replace("e", "😀"),
            "x" + masked,
            "",
            None,
        ]
    )
    lines = [
        "File: out/a b.censored",
        "File: ",
        "PERSON: 3 occurrences",
        "B-PER: 007 occurrences",
        "DATE: {'count': 2, 'indices': [(6, 17), (0107, 112)]} occurrences",
        "GPE: {'count': 9000, 'indices': ["
        + ", ".join(["(1, 2)"] * 9000)
        + "]} occurrences",
        "DATE: {'count': 0, 'indices': []} occurrences",
        "DATE: 1234567890 occurrences",
        "PHONE: 1 occurrences\r",
        "Person: 1 occurrences",
        "LOC: 2 occurr",
        "",
    ]
    report = _maybe_null(rng, "\n".join(rng.sample(lines, 4)))
    return (
        release_id,
        rng.choice([mail[0]] * 15 + [999]),
        mail[1],
        _random_timestamp(rng),
        text,
        report,
    )


def _generate_files(rng):
    folders = [
        "mail/ann/inbox",
        "mail/bo/old mail",
        "mail/cy/sent",
        "mail/cy/sent/deep",
        "mail/.trash/inbox",
    ]
    paths = [f"{folder}/{name}" for folder in folders for name in FILE_NAMES]
    line_endings = ["\n", "\r\n", "\r", "\r\r\n"]
    contents = [
        *BAD_CONTENTS,
        *(
            _random_mail(rng).replace("\n", rng.choice(line_endings)).encode()
            for _ in paths
        ),
    ]
    contents = rng.sample(contents[: len(paths)], len(paths))
    return [
        (path, _random_timestamp(rng), content)
        for path, content in zip(paths, contents, strict=True)
    ]


def _generate_feed(rng):
    deliveries = [
        (
            i,
            rng.choice([3, 3, rng.randrange(80, 120)]),
            rng.choice(MAILBOXES),
            _random_timestamp(rng),
            _random_timestamp(rng),
            text,
        )
        for i, text in enumerate(
            _maybe_null(rng, _random_text(rng, 8)) for _ in range(60)
        )
    ]
    return deliveries + rng.sample(deliveries, 15)
