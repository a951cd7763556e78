import re
from collections import defaultdict
from itertools import takewhile

from inkmask.plans import people
from tests.support.archive import assert_rows


def test_person_mention_index(spark, archive):
    mentions = {
        (e.mail_id, e.start_char, e.end_char, e.surface)
        for e in archive.model_entities
        if e.label == "PERSON"
    }
    mails_by_person = defaultdict(list)
    for mail_id, _, _, surface in mentions:
        person = re.sub("[ \t\r\n\xa0]+", " ", (surface or "").lower()).strip(" ")
        if person and mail_id in archive.mails:
            mails_by_person[person].append(archive.mails[mail_id])
    expected = []
    for person, mails in mails_by_person.items():
        days = sorted(
            mail.received_at.date() for mail in mails if mail.received_at
        ) or [None]
        n_mailboxes = len({mail.mailbox for mail in mails} - {None})
        expected.append(
            (
                person,
                len(mails),
                len({mail.mail_id for mail in mails}),
                n_mailboxes,
                days[0],
                days[-1],
            )
        )
    schema = "person string, n_mentions bigint, n_mails bigint, n_mailboxes bigint, first_day date, last_day date"
    assert_rows(people.person_mention_index(spark, archive.folder), schema, expected)


def test_link_sender_aliases(spark, archive):
    def get_header(text, prefix):
        header_lines = takewhile(bool, (text or "").split("\n"))
        return (
            next(
                (
                    line[len(prefix) :]
                    for line in header_lines
                    if line.startswith(prefix)
                ),
                "",
            )
            .lower()
            .strip(" \t")
        )

    group_by_alias = {}
    for mail in archive.emails:
        address = ("address", get_header(mail.text, "From:"))
        name = ("name", get_header(mail.text, "X-From:"))
        if address[1] and name[1]:
            group = group_by_alias.get(address, {address}) | group_by_alias.get(
                name, {name}
            )
            group_by_alias.update(dict.fromkeys(group, group))
    assert_rows(
        people.link_sender_aliases(spark, archive.folder),
        "kind string, alias string, group_address string, group_size bigint",
        [
            (*alias, min(group)[1], len(group))
            for alias, group in group_by_alias.items()
        ],
    )
